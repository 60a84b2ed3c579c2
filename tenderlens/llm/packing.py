"""Packing documents into training sequences of several context sizes.

Every document is routed to the tier of the smallest context size that holds
it; what exceeds the largest size is first cut off as full windows. Tiers are
packed from the longest down. The gap that a tier's document leaves in its
window is filled from the shorter tiers, the largest fitting document first,
and closed with a cut of one more document, so that every window is full. The
windows are then dealt to step groups of about equally many tokens. Each task
packs its own documents and passes nothing to others.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlens.llm.bpe import Vocabulary, WordEncoder, read_tokenizer, slices
from tenderlens.llm.common import read_table

TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 1 << 17
END_ID = 1


class Piece(NamedTuple):
    """``length`` ids of document ``doc``, from its id number ``start``."""

    doc: int
    start: int
    length: int


class Pool:
    """Pieces by length, with a bit set for every length that occurs."""

    def __init__(self):
        self.of_length: dict[int, list[Piece]] = defaultdict(list)
        self.lengths = 0

    def add(self, piece: Piece) -> None:
        self.of_length[piece.length].append(piece)
        self.lengths |= 1 << piece.length

    def longest(self, limit: int) -> Piece | None:
        """Take out a longest piece of at most ``limit`` ids."""
        length = (self.lengths & ((2 << limit) - 1)).bit_length() - 1
        if length < 0:
            return None
        pieces = self.of_length[length]
        piece = pieces.pop()
        if not pieces:
            self.lengths ^= 1 << length
        return piece


def fill(window: list[Piece], size: int, pool: Pool) -> bool:
    """Fill ``window`` up to ``size`` ids from the pool; false if the pool runs out first."""
    gap = size - sum(p.length for p in window)
    while gap:
        piece = pool.longest(gap)
        if piece is None:
            longer = pool.longest(TIERS[0])
            if longer is None:
                return False
            piece = longer._replace(length=gap)
            pool.add(Piece(longer.doc, longer.start + gap, longer.length - gap))
        window.append(piece)
        gap -= piece.length
    return True


def pack(pool: Pool, last: bool) -> list[list[Piece]]:
    """Full windows from the pool, tier by tier.

    Less than a window stays in the pool, for the documents that come next.
    With ``last`` it is cut into windows of ever smaller powers of two.
    """
    windows = []
    for size in TIERS:
        while (first := pool.longest(size)) is not None:
            if first.length <= size // 2 and size != TIERS[-1]:
                pool.add(first)  # of a shorter tier
                break
            window = [first]
            if not fill(window, size, pool):
                for piece in window:
                    pool.add(piece)
                break
            windows.append(window)
    if last:
        rest = sum(length * len(pieces) for length, pieces in pool.of_length.items())
        for size in (1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1):
            window = []
            fill(window, size, pool)
            windows.append(window)
    return windows


def step_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """A group for each window, so that groups have about equally many tokens, ``step_tokens`` at most on average."""
    n = max(1, -(-sum(sizes) // step_tokens))
    load = [(0, g) for g in range(n)]
    group = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, g = load[0]
        heapq.heapreplace(load, (tokens + sizes[i], g))
        group[i] = g
    return group


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """One row per piece of a document: where it came from and where it lies.

    Columns: the id, ``start`` (ids of its document before it), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, ``context_size`` and
    ``step_group``. Every sequence is as long as its context size, a power of
    two, so nothing is padded. A null or empty text is the end id alone.
    Repeated rows are packed each. Other columns are not read.
    """

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = WordEncoder(Vocabulary(tokenizer_json)), np.array([end_id], "<u4")
        base = TaskContext.get().partitionId() << 32
        made = groups = n_docs = 0
        pool, ids, names = Pool(), {}, {}

        def placed(windows: list[list[Piece]]) -> pd.DataFrame:
            nonlocal made, groups
            sizes = [sum(p.length for p in w) for w in windows]
            rows = []
            for window, size, group in zip(windows, sizes, step_groups(sizes, step_tokens), strict=True):
                offset = 0
                for doc, start, length in window:
                    part = ids[doc][start : start + length]
                    rows.append(
                        (names[doc], start, length, part.tobytes(), len(ids[doc]), base + made, offset, size, base + groups + group)
                    )
                    offset += length
                made += 1
            groups += max((r[-1] - base - groups for r in rows), default=-1) + 1
            return pd.DataFrame(rows, columns=schema.names)

        for batch in batches:
            for part in slices(batch["_text"]):
                windows = []
                new = encoder.encode(batch["_text"].iloc[part].tolist())
                for name, text_ids in zip(batch["_id"].iloc[part].tolist(), new, strict=True):
                    doc_ids = np.append(text_ids, end)
                    ids[n_docs], names[n_docs] = doc_ids, name
                    whole = len(doc_ids) // TIERS[0] * TIERS[0]
                    windows += [[Piece(n_docs, at, TIERS[0])] for at in range(0, whole, TIERS[0])]
                    if len(doc_ids) > whole:
                        pool.add(Piece(n_docs, whole, len(doc_ids) - whole))
                    n_docs += 1
                yield placed(windows + pack(pool, last=False))
                waiting = {p.doc for pieces in pool.of_length.values() for p in pieces}
                ids, names = {d: ids[d] for d in waiting}, {d: names[d] for d in waiting}
        yield placed(pack(pool, last=True))

    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = T.StructType([rows.schema["_id"]])
    for name in ("start", "length", "token_ids", "doc_tokens", "sequence_id", "offset", "context_size", "step_group"):
        schema.add(name, T.BinaryType() if name == "token_ids" else T.LongType())
    return rows.mapInPandas(work, schema).withColumnRenamed("_id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its sequence, and a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, read_tokenizer("word_bpe_49k.json")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context_size",
        "step_group",
    )
