"""Compression of vectors to a few bytes: one codebook entry for each part of a vector.

Components become whole numbers and stay whole throughout. A part is compared
with all entries of its codebook after a Walsh-Hadamard transform, which keeps
squared distances up to a known factor. The squared differences are added in
sequency order, slowest waves first, and an entry is given up as soon as its
sum exceeds the distance to an entry already known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.common import read_table, stored

SCALE = 1024
# Larger whole components count as this, so that sums of squares fit 64 bits.
LIMIT = 1 << 20
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Parts that are compared with all entries at once.
BLOCK = 512


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, whose length is a power of two, in natural order."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows


def transformed(parts: np.ndarray) -> np.ndarray:
    """Zero-padded parts after the transform, by how often each wave changes its sign."""
    n, width = parts.shape
    padded = np.zeros((n, 1 << (width - 1).bit_length()), np.int64)
    padded[:, :width] = parts
    waves = hadamard(np.eye(padded.shape[1], dtype=np.int64))
    return hadamard(padded)[:, np.argsort((waves[:, 1:] != waves[:, :-1]).sum(axis=1))]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (ties: the first) and the squared distance, exactly."""
    parts, entries = transformed(parts), transformed(entries)
    width = parts.shape[1]
    if 4 * max((parts**2).sum(axis=1).max(initial=0), (entries**2).sum(axis=1).max()) < 1 << 31:
        parts, entries = parts.astype(np.int32), entries.astype(np.int32)
    found, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    by_wave = np.ascontiguousarray(entries.T)
    for start in range(0, len(parts), BLOCK):
        block = parts[start : start + BLOCK]
        sums = np.zeros((len(block), len(entries)), block.dtype)
        for wave in range(-(-width // 2)):
            apart = block[:, wave, None] - by_wave[wave]
            apart *= apart
            sums += apart
        # The entry that leads so far bounds the distance from above.
        bound = ((block - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1, dtype=np.int64)
        row, entry = np.nonzero(sums <= bound[:, None])
        left = sums[row, entry]
        for wave in range(-(-width // 2), width):
            left += (block[row, wave] - entries[entry, wave]) ** 2
            alive = left <= bound[row]
            row, entry, left = row[alive], entry[alive], left[alive]
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        least = np.minimum.reduceat(left, first)
        winner = np.flatnonzero(left == least[row])
        winner = winner[np.append(True, row[winner[1:]] != row[winner[:-1]])]
        found[start : start + BLOCK], distance[start : start + BLOCK] = entry[winner], least
    return found, distance // width


def whole_parts(vectors: pd.Series, n_parts: int, width: int) -> np.ndarray:
    """Vectors as whole numbers, cut into parts of ``width``; missing components are 0."""
    out = np.zeros((len(vectors), n_parts * width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    whole = np.clip(np.floor(out * SCALE), -LIMIT, LIMIT).astype(np.int64)
    return whole.reshape(len(vectors), n_parts, width)


def learn_codebooks(
    rows: DataFrame, id_col: str, vector_col: str, n_parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks of shape (part, entry, component), fitted to all vectors of ``rows``.

    They start from the vectors with the smallest ids (equal ids: the smaller
    vector; null ids last). In each round every task adds up the parts that
    fall to each entry, and only these sums, at most one row for each entry,
    reach the driver.
    """
    longest = rows.agg(F.max(F.size(vector_col))).first()[0] or 1
    width = -(-longest // n_parts)
    first = rows.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(n_entries).select(vector_col).toPandas()
    books = whole_parts(first[vector_col], n_parts, width).swapaxes(0, 1)

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(books.shape[:2], np.int64)
        sums = np.zeros(books.shape, np.int64)
        for batch in batches:
            parts = whole_parts(batch["_vector"], n_parts, width)
            for part in range(n_parts):
                found, _ = nearest_entries(parts[:, part], books[part])
                n[part] += np.bincount(found, minlength=len(n[part]))
                np.add.at(sums[part], found, parts[:, part])
        part, entry = np.nonzero(n)
        if len(part):
            yield pd.DataFrame({"part": part, "entry": entry, "n": n[part, entry], "sums": list(sums[part, entry])})

    vectors = rows.select(F.col(vector_col).alias("_vector"))
    for _ in range(rounds):
        total = F.array(*(F.sum(F.col("sums")[i]) for i in range(width)))
        sums = vectors.mapInPandas(added, "part int, entry int, n long, sums array<long>")
        changed = books.copy()
        for r in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), total.alias("sums")).collect():
            changed[r["part"], r["entry"]] = np.array(r["sums"]) // r["n"]
        books = changed
    return books


def coded(vector: Column, books: np.ndarray) -> Column:
    """The ``code`` of a vector, one byte for each part, and its ``error``, the squared distance to what it stands for."""
    n_parts, _, width = books.shape

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = whole_parts(batch, n_parts, width)
            found = [nearest_entries(parts[:, part], books[part]) for part in range(n_parts)]
            codes = np.stack([f for f, _ in found], axis=1).astype(np.uint8)
            yield pd.DataFrame({"code": [c.tobytes() for c in codes], "error": sum(d for _, d in found)})

    return F.pandas_udf(encode, "code binary, error long")(vector)


def compress_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks that turn codes back into vectors.

    Columns: ``id``, ``label``, ``code``, ``error`` (squared distance to what
    the code stands for, in steps of 1/1024) and ``label_error`` (the error of
    all vectors with the same label; null labels count as one). Rows whose
    vector is null or holds a null, infinite or undefined component are left
    out. Shorter vectors are filled with zeros, components beyond +-1024 count
    as that. Repeated rows are coded alike; other columns are not read. An
    empty table gives no rows.
    """
    usable = rows.where(is_usable(F.col(vector_col)))
    usable = stored(
        usable.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")),
        "vectors",
    )
    books = learn_codebooks(usable, "id", "vector")
    codes = usable.select("id", "label", coded(F.col("vector"), books).alias("coded")).select("id", "label", "coded.*")
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).drop("_label"), books


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every embedding, with a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.select(
        F.col("id").alias("vec_id"),
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
