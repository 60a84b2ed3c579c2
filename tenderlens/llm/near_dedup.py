"""Near-duplicate detection by fast similarity sketches, banding and exact verification.

A document is the set of its word shingles. Its sketch is filled in rounds:
each round hashes every shingle to one coordinate, and the later rounds aim at
one coordinate each, so every coordinate is filled whatever the set's size.
Coordinates of two sets agree as often as the sets are alike.

Bands of coordinates then form candidate groups: documents that agree on a band
hang together. Candidate groups are small parts of the corpus, and only they are
compared in full. Inside a group the links of one document are found in one pass
over the documents not yet reached, so that a thousand near copies take a few
passes, not a million comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlens.llm.bpe import PieceCodes, slices
from tenderlens.llm.common import free_name, read_table, stored
from tenderlens.llm.graph import components

COORDINATES = 252
# Chance that a pair exactly at the threshold agrees on no band.
MISSED = 1e-6
# Text bytes that are compared in one task.
BLOCK_BYTES = 12 << 20
# Documents of a block that stand for it when blocks are joined, and the part of a block's bytes they may have.
BRIDGE_DOCS = 32
BRIDGE_BLOCKS = 4

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str], n_words: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    A-Z count as a-z; words are what ASCII white space separates. A text with
    fewer than ``n_words`` words has one shingle of them all, one without words none.
    """
    words: list[bytes] = []
    code = PieceCodes(words, b"")
    coded = [np.array([code[w] for w in t.encode().lower().split()], np.int64) for t in texts]
    if not words:
        return [np.zeros(0, np.uint64)] * len(texts)
    data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8).astype(np.uint64)
    sizes = np.array([len(w) + 1 for w in words])
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(place.max()) + 1, MULTIPLIER))
    hashed = mix(np.add.reduceat(mix(data + np.uint64(1)) * powers[place], starts))
    sets = []
    for codes in coded:
        h = hashed[codes]
        n = min(n_words, len(h))
        shingles = np.full(max(0, len(h) - n + 1) if len(h) else 0, n, np.uint64)
        for i in range(n):
            shingles = mix(shingles * MULTIPLIER + h[i : i + len(shingles)])
        sets.append(np.unique(shingles))
    return sets


def sketch(shingles: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """A fast similarity sketch of a non-empty set.

    A coordinate keeps the smallest (round, hash) that fell into it. Rounds
    after the sketch is full cannot change it, so rounds are computed in groups.
    """
    found = np.full(size, np.iinfo(np.uint64).max)
    done = 0
    at_once = max(1, math.ceil(size * (math.log(size) + 3) / len(shingles)))
    while done < 2 * size and found.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(done, min(done + at_once, 2 * size), dtype=np.uint64)[:, None]
        h = mix(shingles ^ mix(rounds + np.uint64(1)))
        anywhere = ((h >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        place = np.where(rounds < size, anywhere, rounds % np.uint64(size))
        np.minimum.at(found, place.astype(np.int64).ravel(), ((rounds << np.uint64(32)) | (h & np.uint64(0xFFFFFFFF))).ravel())
        done += at_once
    return found


def band_rows(percent: int, size: int = COORDINATES) -> int:
    """The longest band with which a pair at the threshold is missed at most ``MISSED`` of the time."""
    alike = percent / 100
    fits = [r for r in range(1, size) if (1 - alike**r) ** (size // r) <= MISSED]
    return max(fits, default=1)


def bands(sketched: np.ndarray, rows: int) -> np.ndarray:
    """One number for each band of ``rows`` coordinates; bands at different places never agree."""
    n = len(sketched) // rows
    grid = sketched[: n * rows].reshape(n, rows)
    h = np.arange(n, dtype=np.uint64)
    for i in range(rows):
        h = mix(h * MULTIPLIER + grid[:, i])
    return h.view(np.int64)


def linked(shared: np.ndarray, a: int, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a + b - shared)


def links_of_group(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join every connected part of the sets: (reached, reached from)."""
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.cumsum(sizes) - sizes
    marked = np.zeros(len(flat) and int(flat.max()) + 1, bool)
    links = []
    left, left_flat, left_begin = np.arange(len(sets)), flat, begin
    waiting: list[int] = []
    while len(left):
        now = waiting.pop() if waiting else int(left[0])
        own = flat[begin[now] : begin[now] + sizes[now]]
        marked[own] = True
        reached = linked(np.add.reduceat(marked[left_flat], left_begin, dtype=np.int64), sizes[now], sizes[left], percent)
        marked[own] = False
        new = left[reached]
        links += [(int(i), now) for i in new if i != now]
        waiting += [int(i) for i in new if i != now]
        if len(new):
            left_flat = left_flat[np.repeat(~reached, sizes[left])]
            left = left[~reached]
            left_begin = np.cumsum(sizes[left]) - sizes[left]
    return links


def sketch_documents(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """``id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``bands`` of every row of (``id``, ``text``)."""
    rows = band_rows(percent)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"]):
                sets = shingle_sets(batch["text"].iloc[part].tolist(), n_words)
                keys = [
                    None if not len(s) else f"{len(s)}-{s.sum():x}-{np.bitwise_xor.reduce(s * MULTIPLIER ^ (s >> np.uint64(7))):x}"
                    for s in sets
                ]
                yield pd.DataFrame(
                    {
                        "id": batch["id"].iloc[part].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "set_key": keys,
                        "bands": [bands(sketch(s), rows) if len(s) else None for s in sets],
                    }
                )

    schema = T.StructType([docs.schema["id"]]).add("n_shingles", "long").add("set_key", "string").add("bands", T.ArrayType(T.LongType()))
    return docs.mapInPandas(work, schema)


def confirmed_links(placed: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join the connected parts of each ``part`` of ``placed`` (``id``, ``text``, ``part``, ``task``).

    Parts with the same ``task`` are compared one after the other in one call.
    """
    id_type = placed.schema["id"].dataType

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in rows.groupby("part", sort=False):
            ids = part["id"].tolist()
            found += [(ids[a], ids[b]) for a, b in links_of_group(shingle_sets(part["text"].tolist(), n_words), percent)]
        return pd.DataFrame(found, columns=["a", "b"])

    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])
    return placed.groupBy("task").applyInPandas(compare, schema)


def neighbours(heads: DataFrame, block_bytes: int) -> DataFrame:
    """``heads`` (``group``, ``block``, ``bytes``) with ``joined``, the number of the task that compares them.

    A task takes as many neighbouring blocks as fit ``block_bytes``, and two at
    least. Groups of which one block is left are done.
    """
    blocks = heads.groupBy("group", "block").agg(F.sum("bytes").alias("bytes"))
    widest = blocks.groupBy("group").agg(F.max("bytes").alias("widest"), F.max("block").alias("last"))
    at_once = F.greatest(F.lit(2), F.floor(F.lit(block_bytes) / F.greatest("widest", F.lit(1))))
    return heads.join(widest.where("last > 0"), "group").withColumn("joined", F.floor(F.col("block") / at_once)).drop("widest", "last")


def links_across_blocks(members: DataFrame, links: DataFrame, n_words: int, percent: int, block_bytes: int) -> DataFrame:
    """Links between blocks of the candidate groups that are too large for one task.

    A few documents of every block's largest part are compared first, in rounds:
    neighbouring blocks whose documents fit one task are joined and count as one
    block from then on. What is still outside its group's largest part is
    then compared with every block. Documents inside that part hang together
    already, so no link that matters is left out.
    """

    def labelled(rows: DataFrame, known: DataFrame) -> DataFrame:
        label = components(known).select(F.col("node").alias("id"), F.col("component").alias("label"))
        return rows.join(label, "id", "left").withColumn("label", F.coalesce("label", "id"))

    def heads_of(rows: DataFrame) -> DataFrame:
        """Of each block's largest part one document, and more while they are few and small."""
        parts = rows.groupBy("group", "block", "label").agg(F.count("*").alias("n"))
        main = parts.groupBy("group", "block").agg(F.max(F.struct("n", "label"))["label"].alias("label"))
        order = Window.partitionBy("group", "block").orderBy(F.xxhash64("id"), "id")
        so_far = F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, 0))
        heads = rows.join(main, ["group", "block", "label"]).withColumns({"at": F.row_number().over(order), "so_far": so_far})
        few = (F.col("at") <= BRIDGE_DOCS) & (F.col("so_far") <= block_bytes / BRIDGE_BLOCKS)
        return heads.where((F.col("at") == 1) | few).select("id", "group", "block", "bytes")

    sizes = members.select("id", "group", "block", F.octet_length("text").cast("long").alias("bytes"))
    heads = stored(heads_of(labelled(sizes, links)), "near-heads")
    while heads.agg(F.max("block")).first()[0]:
        bridge = stored(neighbours(heads, block_bytes), "near-neighbours")
        part = F.xxhash64("group", "joined")
        texts = members.select("id", "text").join(bridge.select("id", part.alias("part"), part.alias("task")), "id")
        links = stored(links.unionByName(confirmed_links(texts, n_words, percent)), "near-bridges")
        joined = bridge.select("id", "group", F.col("joined").alias("block"), "bytes")
        heads = stored(heads_of(labelled(joined, links)), "near-heads")

    now = stored(labelled(members, links), "near-labelled")
    parts = now.groupBy("group", "label").agg(F.count("*").alias("n"))
    main = parts.groupBy("group").agg(F.max(F.struct("n", "label")).alias("most"))
    rest = now.join(main, "group").where("label != most.label").select("id", "text", "group", "blocks", "block")
    shares = rest.groupBy("group").agg(F.ceil(F.sum(F.octet_length("text")) / block_bytes).alias("shares"))
    rest = rest.join(shares, "group").withColumn("share", F.pmod(F.xxhash64("id", F.lit(1)), "shares"))
    spread = rest.select("id", "text", "group", "share", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
    blocks = members.join(shares, "group").select(
        "id", "text", "group", F.explode(F.expr("sequence(0, shares - 1)")).alias("share"), "block"
    )
    both = blocks.unionByName(spread).dropDuplicates(["id", "group", "share", "block"])
    part = F.xxhash64("group", "share", "block")
    return links.unionByName(confirmed_links(both.select("id", "text", part.alias("part"), part.alias("task")), n_words, percent))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_words: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the shared shingles are at least ``percent`` of all
    their shingles, which is checked on the full sets. ``component_id`` is the
    smallest id that can be reached over links; that document is ``kept``. Null,
    empty and blank texts have no shingles and link with nothing. Ids should be
    unique: rows that repeat one share its links. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketched = stored(sketch_documents(texts, n_words, percent), "near-sketches")
    sets = sketched.where("set_key is not null and id is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands")
    )
    banded = sets.select("id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = banded.join(stored(heads, "near-bands"), "band").where("id != head")
    groups = components(candidates.select(F.col("id").alias("a"), F.col("head").alias("b")))
    groups = stored(groups.select(F.col("node").alias("id"), F.col("component").alias("group")), "near-groups")
    # Merged by sorting at every size, so that a trial run shows the shuffle that the whole corpus needs.
    members = groups.join(texts.hint("merge"), "id")
    members = stored(members, "near-members")
    sizes = members.groupBy("group").agg(F.sum(F.octet_length("text")).alias("bytes"))
    total = sizes.agg(F.sum("bytes"), F.max("bytes")).first()
    tasks = max(1, math.ceil((total[0] or 0) / block_bytes * 4))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("bytes") / block_bytes))
    members = members.join(stored(sizes, "near-sizes"), "group").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    task = F.when(F.col("blocks") > 1, F.xxhash64("group", "block")).otherwise(F.pmod(F.xxhash64("group"), F.lit(tasks)))
    placed = members.select("id", "text", F.xxhash64("group", "block").alias("part"), task.alias("task"))
    links = stored(confirmed_links(placed, n_words, percent), "near-links")
    if (total[1] or 0) > block_bytes:
        large = members.where("blocks > 1").select("id", "text", "group", "blocks", "block")
        links = links_across_blocks(large, links, n_words, percent, block_bytes)
    found = components(links).select(F.col("node").alias("first_id"), F.col("component"))
    classes = sets.select("set_key", F.col("id").alias("first_id")).join(found, "first_id", "left")
    classes = stored(classes.select("set_key", F.coalesce("component", "first_id").alias("component_id")), "near-classes")
    result = sketched.drop("bands").join(classes, "set_key", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``docs`` with one document of every component of near copies, all columns as they were.

    Documents are told apart by their id: rows that repeat a kept id all stay,
    and so do rows without an id. An empty table stays empty.
    """
    gone = free_name(docs, "gone")
    dropped = near_duplicates(docs, id_col, text_col, **options).where("not kept").select(F.col(id_col).alias(gone))
    return docs.join(stored(dropped, "near-dropped"), F.col(id_col) == F.col(gone), "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of near copies: three-word shingles, 85 per cent alike."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), n_words=3, percent=85)
