"""Removal of repeated passages with suffix arrays.

The corpus is dealt into shards of about a megabyte. A shard's suffix array,
sorted by Larsson-Sadakane refinement, puts equal passages next to each other;
Kasai's common prefixes tell which neighbours share enough bytes. That settles
what repeats inside a shard, however often.

Every passage has an anchor, the smallest of its hashed byte runs, so equal
passages have equal anchors. Text whose anchors occur once is left out of the
suffix array. Passages whose anchor occurs in several shards are sent on, each
shard sending a passage once, and are merged by binary search in the sorted
lists of the shards. An anchor can lie in many different passages, as where a
common passage begins and ends in many documents; the passages of such an anchor
are spread by their own hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlens.llm.common import n_shards, read_table
from tenderlens.llm.near_dedup import MULTIPLIER, mix

MIN_BYTES = 100
SHARD_BYTES = 1_400_000
# Bytes of text whose anchors and passages are compared in one group.
BUCKET_BYTES = 8 << 20
# Passages of one anchor that are compared in one group.
ANCHOR_PASSAGES = 1 << 20
NO_ID = (1 << 63) - 1


def refined(group: np.ndarray, following: np.ndarray, at: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
    """The three columns sorted by group, then by what follows."""
    if 3 * bits <= 64:  # all in one number, which sorts many times faster than an index
        packed = np.sort((group << (2 * bits)) | (following << bits) | at)
        mask = (1 << bits) - 1
        return packed >> (2 * bits), (packed >> bits) & mask, packed & mask
    order = np.lexsort((at, following, group))
    return group[order], following[order], at[order]


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``data`` in the order of at least their first ``depth`` bytes.

    Every round sorts what is still tied by the rank of the suffix that starts
    where the known order ends, which doubles the depth.
    """
    n = len(data)
    bits = (n + 1).bit_length()
    # Five bytes as one number, in which the end of the data is smaller than any byte.
    padded = np.append(data.astype(np.int64) + 1, np.zeros(4, np.int64))
    key = padded[:n]
    for i in range(1, 5):
        key = key * 257 + padded[i : n + i]
    if bits <= 22:
        packed = np.sort(key << 22 | np.arange(n))
        key, order = packed >> 22, packed & ((1 << 22) - 1)
    else:
        order = np.argsort(key, kind="stable")
        key = key[order]
    new = np.append(True, key[1:] != key[:-1])
    start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.zeros(n + 1, np.int64)
    rank[order] = start + 1
    known = 5
    while known < depth:
        alone = new & np.append(new[1:], True)
        tied = np.flatnonzero(~alone)
        if not len(tied):
            break
        at = order[tied]
        group, following, at = refined(rank[at], rank[np.minimum(at + known, n)], at, bits)
        order[tied] = at
        new[tied] = np.append(True, (group[1:] != group[:-1]) | (following[1:] != following[:-1]))
        start = np.maximum.accumulate(np.where(new[tied], tied, 0))
        rank[at] = start + 1
        known *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in the suffix array, the bytes shared with the place before.

    While a suffix and its neighbour both move on by one byte, they share one
    byte less; only where neighbours change are bytes compared.
    """
    n = len(data)
    neighbour = np.full(n, -1)
    neighbour[order[1:]] = order[:-1]
    moved_on = np.append(False, (neighbour[1:] == neighbour[:-1] + 1) & (neighbour[:-1] >= 0))
    moved_on[1:] &= data[:-1] == data[neighbour[1:] - 1]
    fresh = np.flatnonzero(~moved_on)
    # Eight bytes from every position as one little-endian number, without a copy of the data.
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray((n + 1,), "<u8", padded, strides=(1,))
    shared = np.zeros(n, np.int64)
    active = fresh[neighbour[fresh] >= 0]
    other = neighbour[active]
    length = 0
    while len(active):
        differing = words[np.minimum(active + length, n)] ^ words[np.minimum(other + length, n)]
        # The bits below the lowest one that differs; all 64 where none does.
        same = (np.bitwise_count(~differing & (differing - np.uint64(1))) >> 3).astype(np.int64)
        shared[active] = length + same
        length += 8
        more = (same == 8) & (np.maximum(active, other) + length < n)
        active, other = active[more], other[more]
    shared = np.minimum(shared, n - np.maximum(np.arange(n), neighbour))
    begun = fresh[np.cumsum(~moved_on) - 1]
    return (shared[begun] - (np.arange(n) - begun))[order]


def repeats_inside(data: np.ndarray, whole: np.ndarray, size: int) -> np.ndarray:
    """Which positions start ``size`` bytes that also start earlier; ``whole`` marks those inside one text."""
    repeated = np.zeros(len(data), bool)
    if len(data) < size:
        return repeated
    order = suffix_array(data, size)
    runs = np.flatnonzero(common_prefixes(data, order) < size)
    earliest = np.minimum.reduceat(np.where(whole[order], order, len(data)), runs)
    repeated[order] = order > np.repeat(earliest, np.diff(np.append(runs, len(order))))
    return repeated & whole


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from every position that has as many."""
    part = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)[data]
    total, done, length, power = None, 0, 1, np.array([MULTIPLIER])
    while True:
        if size & length:
            piece = part[done : done + len(data) - size + 1]
            total = piece.copy() if total is None else total * power + piece
            done += length
        if done == size:
            return mix(total)
        part = part[:-length] * power + part[length:]
        power, length = np.square(power, dtype=np.uint64), 2 * length


def anchors(data: np.ndarray, whole: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position in ``whole``, where its passage's anchor lies, and the hash there.

    The anchor is the smallest hash of a third of the passage's length, the
    leftmost of equal ones.
    """
    run = max(1, size // 3)
    hashed = run_hashes(data, run)
    bits = np.uint64(len(data).bit_length())
    least = (hashed >> bits << bits) | np.arange(len(hashed), dtype=np.uint64)
    window, covered = size - run + 1, 1
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    at = (least[np.flatnonzero(whole)] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return at, hashed[at]


def repeats_in_shard(data: np.ndarray, whole: np.ndarray, size: int, at: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """As ``repeats_inside``, sorting only the text around anchors (``at``, ``hashed``) that occur again."""
    places = np.append(True, at[1:] != at[:-1])
    every = np.sort(hashed[places])
    again = np.unique(every[1:][every[1:] == every[:-1]])
    repeated = np.zeros(len(data), bool)
    if not len(again):
        return repeated
    position = np.flatnonzero(whole)[again[np.minimum(np.searchsorted(again, hashed), len(again) - 1)] == hashed]
    starts = np.zeros(len(data), bool)
    starts[position] = True
    change = np.zeros(len(data) + 1, np.int64)
    change[position] += 1
    change[position + size] -= 1
    kept = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    repeated[kept] = repeats_inside(data[kept], starts[kept], size)
    return repeated


class Shard:
    """The texts of a shard laid end to end, in the order of their ids."""

    def __init__(self, rows: pd.DataFrame, size: int):
        # The order must be the same each time the shard is read, also for rows that repeat an id.
        self.rows = rows.sort_values("id" if rows["id"].is_unique else ["id", "text"], kind="stable")
        texts = [t.encode() for t in self.rows["text"]]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        end = (self.begin + self.sizes)[self.owner]
        self.whole = np.arange(len(self.data)) + size <= end
        self.size = size

    def covered(self, late: pd.DataFrame) -> np.ndarray:
        """Which bytes the passages in ``late`` (``doc``, ``start``, ``count``) cover."""
        change = np.zeros(len(self.data) + 1, np.int64)
        for row in late[["doc", "start", "count"]].itertuples(index=False):
            doc, start, count = (np.frombuffer(x, np.int64) for x in row)
            np.add.at(change, self.begin[doc] + start, 1)
            np.add.at(change, self.begin[doc] + start + count + self.size - 1, -1)
        return np.cumsum(change[:-1]) > 0

    def remainders(self, gone: np.ndarray) -> list[bytes]:
        return [self.data[b : b + s][~gone[b : b + s]].tobytes() for b, s in zip(self.begin, self.sizes, strict=True)]


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(buckets[part[0]]), part


def counted_anchors(shard: Shard, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct anchors of a shard and how many different passages each has at most.

    An anchor at one place has fewer passages than they have bytes; only where
    there are more, equal passages are told apart.
    """
    first = np.flatnonzero(np.append(True, hashed[1:] != hashed[:-1]))
    lengths = np.diff(np.append(first, len(hashed)))
    names, run = np.unique(hashed[first], return_inverse=True)
    counts = np.bincount(run, lengths).astype(np.uint32)
    many = counts > shard.size
    if many.any():
        chosen = np.flatnonzero(np.repeat(many[run], lengths))
        passages = run_hashes(shard.data, shard.size)[np.flatnonzero(shard.whole)[chosen]]
        _, different = np.unique(passages, return_index=True)
        anchor = np.repeat(run, lengths)[chosen[different]]
        counts[many] = np.bincount(anchor, minlength=len(names))[many]
    return names, counts


def shared_anchors(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Of the anchors of several shards, those that more than one shard holds, for each of these.

    ``shares`` tells over how many groups an anchor's passages are spread, so that each has about ``most``.
    """
    each = [np.frombuffer(b, np.uint64) for b in rows["anchors"]]
    every = np.sort(np.concatenate(each))
    several = np.unique(every[1:][every[1:] == every[:-1]])
    if not len(several):
        return pd.DataFrame(columns=["shard", "anchors", "shares"])
    total, found = np.zeros(len(several), np.int64), []
    for shard, own, counts in zip(rows["shard"], each, rows["counts"], strict=True):
        at = np.minimum(np.searchsorted(several, own), len(several) - 1)
        held = several[at] == own
        total[at[held]] += np.frombuffer(counts, np.uint32)[held]
        if held.any():
            found.append((shard, at[held]))
    shares = -(-total // most)
    return pd.DataFrame(
        [(shard, several[at].tobytes(), shares[at].tobytes()) for shard, at in found], columns=["shard", "anchors", "shares"]
    )


def merged(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Two sorted lists of passages in one, and the passages of either that the other holds earlier.

    A list has hash, document id, start in the document, and number of the passage.
    """
    at = np.searchsorted(a[0], b[0])
    near = np.minimum(at, len(a[0]) - 1)
    same = a[0][near] == b[0]
    mine, theirs = near[same], np.flatnonzero(same)
    earlier = (b[1][theirs] < a[1][mine]) | ((b[1][theirs] == a[1][mine]) & (b[2][theirs] < a[2][mine]))
    late = np.where(earlier, a[3][mine], b[3][theirs])
    joined = []
    for left, right in zip(a, b, strict=True):
        left = left.copy()
        left[mine[earlier]] = right[theirs[earlier]]
        joined.append(np.insert(left, at[~same], right[~same]))
    return tuple(joined), late


def later_passages(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """The runs of passages of each shard that another shard holds earlier, and those settled before."""
    settled = rows["passages"].isna()
    found = [tuple(r) for r in rows.loc[settled, ["shard", "doc", "start", "count"]].itertuples(index=False)]
    rows = rows[~settled]
    lists, shards, docs, starts = [], [], [], []
    number = 0
    for row in rows.itertuples(index=False):
        doc, start, count = (np.frombuffer(x, np.int64) for x in (row.doc, row.start, row.count_))
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        if row.hashed:
            hashed = np.frombuffer(row.passages, np.uint64)
        else:
            begin = np.cumsum(count + size - 1) - (count + size - 1)
            hashed = run_hashes(np.frombuffer(row.passages, np.uint8), size)[np.repeat(begin, count) + within]
        at = np.repeat(start, count) + within
        order = np.argsort(hashed)
        numbers = np.arange(number, number + len(at))
        lists.append((hashed[order], np.repeat(np.frombuffer(row.ids, np.int64), count)[order], at[order], numbers[order]))
        shards.append(np.full(len(at), row.shard))
        docs.append(np.repeat(doc, count))
        starts.append(at)
        number += len(at)
    late = []
    while len(lists) > 1:
        pairs = [merged(a, b) for a, b in zip(lists[::2], lists[1::2])]
        late += [x for _, x in pairs]
        lists = [x for x, _ in pairs] + lists[len(pairs) * 2 :]
    if late and len(at := np.sort(np.concatenate(late))):
        shard, doc, start = (np.concatenate(x)[at] for x in (shards, docs, starts))
        new = np.append(True, (np.diff(start) != 1) | (np.diff(doc) != 0) | (np.diff(shard) != 0))
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(at)))
        for s, part in by_bucket(shard[first]):
            found.append((s, *(x[part].tobytes() for x in (doc[first], start[first], count))))
    return pd.DataFrame(found, columns=["shard", "doc", "start", "count"])


def n_buckets(shards: int, shard_bytes: int) -> int:
    return max(1, math.ceil(shards * shard_bytes / BUCKET_BYTES))


def numbered(docs: DataFrame, id_col: str, text_col: str, shard_bytes: int) -> tuple[int, Column, Column]:
    """The number of shards, each row's shard, and its id as a number that is never null."""
    shards = n_shards(docs, F.col(text_col), shard_bytes)
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    return shards, F.pmod(F.xxhash64(number), F.lit(shards)), number


def passages_to_compare(texts: DataFrame, min_bytes: int, buckets: int) -> DataFrame:
    """The passages of (``shard``, ``id``, ``text``) that other shards may hold too, by ``bucket``.

    Equal passages of different shards are in the same bucket. Those known to
    repeat inside their shard come along without their bytes.
    """
    anchor_passages = ANCHOR_PASSAGES

    def bucket_of(hashed: np.ndarray) -> np.ndarray:
        return (mix(hashed) % np.uint64(buckets)).astype(np.int64)

    def anchors_of(rows: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(rows, min_bytes)
        found = []
        if shard.whole.any():
            _, hashed = anchors(shard.data, shard.whole, min_bytes)
            names, counts = counted_anchors(shard, hashed)
            name = rows["shard"].iloc[0]
            found = [(b, name, names[part].tobytes(), counts[part].tobytes()) for b, part in by_bucket(bucket_of(names))]
        return pd.DataFrame(found, columns=["bucket", "shard", "anchors", "counts"])

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        return shared_anchors(rows, anchor_passages)

    def passages_of(rows: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(rows, min_bytes)
        name, ids = rows["shard"].iloc[0], shard.rows["id"].to_numpy()
        columns = ["bucket", "shard", "ids", "doc", "start", "count_", "passages", "hashed"]
        if not shard.whole.any():
            return pd.DataFrame(columns=columns)
        at_anchor, hashed = anchors(shard.data, shard.whole, min_bytes)
        repeated = repeats_in_shard(shard.data, shard.whole, min_bytes, at_anchor, hashed)

        def runs(at: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, ...]:
            first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(cut) != 0)))
            doc = shard.owner[at[first]]
            return at[first], doc, at[first] - shard.begin[doc], np.diff(np.append(first, len(at)))

        found = []
        if len(at := np.flatnonzero(repeated)):
            _, doc, start, count = runs(at, shard.owner[at])
            found.append((name % buckets, name, None, doc.tobytes(), start.tobytes(), count.tobytes(), None, False))
        if len(held):
            elsewhere = np.concatenate([np.frombuffer(b, np.uint64) for b in held["anchors"]])
            order = np.argsort(elsewhere)
            elsewhere = elsewhere[order]
            shares = np.concatenate([np.frombuffer(b, np.int64) for b in held["shares"]])[order]
            near = np.minimum(np.searchsorted(elsewhere, hashed), len(elsewhere) - 1)
            position = np.flatnonzero(shard.whole)
            sent = (elsewhere[near] == hashed) & ~repeated[position]
            spread = sent & (shares[near] > 1)
            sent &= ~spread
            if spread.any():
                at = position[spread]
                doc = shard.owner[at]
                own = run_hashes(shard.data, min_bytes)[at]
                share = own % shares[near[spread]].astype(np.uint64)
                for b, part in by_bucket(bucket_of(hashed[spread] + share * MULTIPLIER)):
                    packed = (x[part].tobytes() for x in (ids[doc], doc, at - shard.begin[doc], np.ones_like(at), own))
                    found.append((b, name, *packed, True))
            if sent.any():
                first, doc, start, count = runs(position[sent], at_anchor[sent])
                for b, part in by_bucket(bucket_of(hashed[np.searchsorted(position, first)])):
                    size = count[part] + min_bytes - 1
                    take = np.repeat(first[part] - (np.cumsum(size) - size), size) + np.arange(size.sum())
                    packed = (x[part].tobytes() for x in (ids[doc], doc, start, count))
                    found.append((b, name, *packed, shard.data[take].tobytes(), False))
        return pd.DataFrame(found, columns=columns)

    named = texts.groupBy("shard").applyInPandas(anchors_of, "bucket long, shard long, anchors binary, counts binary")
    held = named.groupBy("bucket").applyInPandas(shared, "shard long, anchors binary, shares binary")
    return (
        texts.groupBy("shard")
        .cogroup(held.groupBy("shard"))
        .applyInPandas(
            passages_of,
            "bucket long, shard long, ids binary, doc binary, start binary, count_ binary, passages binary, hashed boolean",
        )
    )


def repeated_passages(texts: DataFrame, min_bytes: int, buckets: int) -> DataFrame:
    """The passages of (``shard``, ``id``, ``text``) that also start earlier, as runs for each shard.

    ``doc`` is a text's place in its ``Shard``, ``start`` the first byte and
    ``count`` how many passages start one after the other.
    """

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        return later_passages(rows.assign(count=rows["count_"]), min_bytes)

    passages = passages_to_compare(texts, min_bytes, buckets)
    return passages.groupBy("bucket").applyInPandas(settle, "shard long, doc binary, start binary, count binary")


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Every text without the passages of ``min_bytes`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one. A
    byte goes if any such passage covers it; passages are judged on the texts as
    they came. Columns: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept`` (the remaining bytes in UTF-8, which may begin or end
    inside a character). Ids are whole numbers; null ids come last. A null text
    counts as empty. Of repeated rows the first stays. Other columns are not read.
    """
    shards, shard_of, number = numbered(docs, id_col, text_col, shard_bytes)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(shard_of.alias("shard"), number.alias("id"), text.alias("text"))
    late = repeated_passages(texts, min_bytes, n_buckets(shards, shard_bytes))

    def cut(rows: pd.DataFrame, late: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(rows, min_bytes)
        gone = shard.covered(late)
        bounds = np.append(gone[:1], gone[1:] & (~gone[:-1] | (np.diff(shard.owner) != 0)))
        n = len(shard.sizes)
        return pd.DataFrame(
            {
                "id": shard.rows["id"].to_numpy(),
                "n_bytes": shard.sizes,
                "n_removed": np.bincount(shard.owner[gone], minlength=n),
                "n_spans": np.bincount(shard.owner[bounds], minlength=n),
                "kept": shard.remainders(gone),
            }
        )

    result = (
        texts.groupBy("shard")
        .cogroup(late.groupBy("shard"))
        .applyInPandas(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
    return result.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")


def cut_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts, all other columns as they were.

    Parts of characters at a cut are dropped with it, and so are documents of
    which nothing is left. Texts without a repeated passage are untouched. Every
    row is cut for itself, so ids may repeat or be null.
    """
    shards, shard_of, number = numbered(docs, id_col, text_col, shard_bytes)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(shard_of.alias("shard"), number.alias("id"), text.alias("text"))
    late = repeated_passages(texts, min_bytes, n_buckets(shards, shard_bytes))
    # Whole rows travel with their texts, under names that cannot clash.
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.select(shard_of.alias("shard"), number.alias("id"), *[F.col(c).alias(n) for c, n in zip(docs.columns, names)])
    at_text = names[docs.columns.index(text_col)]

    def cut(rows: pa.Table, late: pa.Table) -> pa.Table:
        texts = rows[at_text].to_pylist()
        shard = Shard(pd.DataFrame({"id": rows["id"].to_numpy(), "text": [t or "" for t in texts]}), min_bytes)
        gone = shard.covered(late.to_pandas())
        changed = np.bincount(shard.owner[gone], minlength=len(texts)) > 0
        for row, differs, left in zip(shard.rows.index, changed, shard.remainders(gone), strict=True):
            if differs:
                texts[row] = left.decode(errors="ignore")
        stays = np.ones(len(texts), bool)
        stays[shard.rows.index[changed]] = [texts[row] != "" for row in shard.rows.index[changed]]
        place = rows.schema.get_field_index(at_text)
        result = rows.set_column(place, rows.schema.field(place), pa.array(texts, rows.schema.field(place).type))
        return result.select(names).filter(pa.array(stays))

    schema = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, docs.schema, strict=True)])
    return rows.groupBy("shard").cogroup(late.groupBy("shard")).applyInArrow(cut, schema).toDF(*docs.columns)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages of 100 bytes leaves of every document."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
