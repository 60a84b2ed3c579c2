"""Document fingerprints by winnowing, in Spark's built-in functions.

Every run of ``GRAM`` characters of a text is hashed, one run from each
character. Of each ``WINDOW`` consecutive hashes the smallest is selected, the
rightmost of equal ones. Two texts that share ``GRAM + WINDOW - 1`` characters in
a row therefore always share a selected hash, wherever the passage stands and
whether or not it has spaces. Selected hashes keep the position of their run.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlens.llm.common import read_table

GRAM = 8
WINDOW_DOUBLINGS = 4
WINDOW = 1 << WINDOW_DOUBLINGS
# A text shorter than a run is one run. Consuming a character moves the match to the next one.
RUNS = rf"(?s)(?=(.{{{GRAM}}}|\A.{{1,{GRAM - 1}}}\z))."
# Runs are compared by the upper bits of their hash above their position, counted down so
# that the smallest number is the rightmost of equal hashes. No text has more characters.
LAST = (1 << 31) - 1

PART_BYTES = 16 << 20
MAX_PARTS = 4096


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def smaller_of_pairs(numbers: Column, distance: int) -> Column:
    """Each number or the one ``distance`` further on, whichever is smaller."""
    return bound(numbers, lambda a: F.transform(a, lambda x, i: F.least(x, F.get(a, i + distance))))


def fingerprint(text: Column) -> Column:
    """The selected runs in text order, each with its ``hash`` and ``position``; a null or empty text has none.

    Texts with fewer runs than a window have one window.
    """

    def select(runs: Column) -> Column:
        smallest = F.transform(
            runs, lambda run, i: F.xxhash64(run).bitwiseAND(F.lit(~LAST)).bitwiseOR(F.lit(LAST) - i)
        )
        # Minima of windows twice as wide each time.
        for doubling in range(WINDOW_DOUBLINGS):
            smallest = smaller_of_pairs(smallest, 1 << doubling)
        whole_windows = F.slice(smallest, F.lit(1), F.greatest(F.size(runs) - (WINDOW - 1), F.lit(1)))
        positions = F.transform(
            F.array_distinct(whole_windows), lambda x: (F.lit(LAST) - x.bitwiseAND(F.lit(LAST))).cast("int")
        )
        return F.transform(
            positions, lambda at: F.struct(F.xxhash64(F.get(runs, at)).alias("hash"), at.alias("position"))
        )

    return bound(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(RUNS), 1), select)


def gram_hashes(selected: Column) -> Column:
    """The distinct hashes of a fingerprint, without their positions."""
    return F.array_distinct(selected["hash"])


def hash_text(hashes: Column) -> Column:
    """The hashes as hexadecimal numbers with spaces between them."""
    return F.array_join(F.transform(hashes, F.hex), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two hash sets; 1 for two empty texts."""
    shared = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - shared
    return F.when(union == 0, 1.0).otherwise(shared / union)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``hashes`` and ``positions`` (in characters, from 0) of every text's selected runs.

    Equal texts have equal fingerprints; a null or empty text has empty ones.
    Repeated rows are fingerprinted alike. Other columns are not read.
    """
    rows = docs.select(F.col(id_col), fingerprint(F.col(text_col)).alias("_selected"))
    return rows.select(
        id_col, F.col("_selected.hash").alias("hashes"), F.col("_selected.position").alias("positions")
    )


def in_id_parts(docs: DataFrame) -> DataFrame:
    """``docs`` (numeric ``doc_id``, ``text``) with ``part`` and ``guest``, so that neighbours by id meet.

    Parts are ranges of ids with about equally many rows. Each part also has,
    marked as guest, the document that follows its smallest id in descending
    order: the top of the part below, or for the lowest part the top of all.
    The number of parts follows the size of the texts, up to ``MAX_PARTS``.
    """
    size = docs.select(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    n = min(MAX_PARTS, max(1, math.ceil(size / PART_BYTES)))
    shares = F.array(*[F.lit((i + 1) / n) for i in range(n)])
    found = docs.agg(F.percentile_approx("doc_id", shares, 100 * n).alias("at"), F.max("doc_id").alias("top")).first()
    tops = sorted({*(found["at"] or []), *([] if found["top"] is None else [found["top"]])})
    if not tops:
        return docs.select("*", F.lit(0).alias("part"), F.lit(False).alias("guest"))
    bounds = F.array(*[F.lit(t) for t in tops])
    below = F.size(F.filter(bounds, lambda t: t < F.col("doc_id")))
    guests = docs.where(F.col("doc_id").isin(tops))
    return docs.select("*", below.alias("part"), F.lit(False).alias("guest")).unionByName(
        guests.select("*", ((below + 1) % len(tops)).alias("part"), F.lit(True).alias("guest"))
    )


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How fingerprints hold against an edit of half the text, for every document.

    The edited text has its second half replaced by the beginning of the next
    document (descending id, the first after the last). ``near_edited`` is the
    likeness to the edited text, ``near_next`` that to the next document, which
    should stay far below it. A null text counts as empty, and rows that repeat
    an id follow each other in any order. An empty table has no rows.
    """
    rows = in_id_parts(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    order = Window.partitionBy("part").orderBy("guest", F.desc_nulls_last("doc_id"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.char_length("text") - half),
        F.substring(F.coalesce(F.lead("text").over(order), F.lit("")), F.lit(1), half),
    )
    rows = rows.withColumn("edited", edited)
    rows = rows.withColumns({"own": fingerprint(F.col("text")), "own_edited": fingerprint(F.col("edited"))})
    rows = rows.select(
        "doc_id", "part", "guest",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        gram_hashes(F.col("own")).alias("own"),
        gram_hashes(F.col("own_edited")).alias("own_edited"),
    )
    rows = rows.withColumn("following", F.lead("own").over(order)).where(~F.col("guest"))
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        hash_text(F.col("own")).alias("fingerprint"),
        hash_text(F.col("own_edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("own_edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return edit_resistance(read_table(spark, tables_dir, "documents"))
