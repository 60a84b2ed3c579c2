"""Exact deduplication: group by a 128-bit content hash, then by the bytes themselves.

Texts are grouped by (hash, text), so two texts that share a hash but not
their bytes fall into different groups. Spark combines the copies inside each
task before the shuffle; however many copies a text has, each task sends it
once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.common import read_table


def content_hash(text: Column) -> Column:
    return F.md5(text)


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per row of ``docs``: its id and the group of identical texts it belongs to.

    Columns: the id, ``keep_id`` (the id that stays: the group's smallest, or
    its largest with ``keep="largest"``), ``group_size``, ``kept`` and
    ``text_sha256``. A null text counts as empty. A null id stays only in a
    group where every id is null. Rows that repeat an id count as rows of the
    group. An empty table gives no rows; other columns are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    pick = F.min if keep == "smallest" else F.max
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = rows.withColumn("_hash", hash_of(F.col("_text")))
    groups = (
        rows.groupBy("_hash", "_text")
        .agg(pick("_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select("_id", "_hash", F.sha2("_text", 256).alias("text_sha256"))
    return members.join(groups, ["_hash", "text_sha256"]).select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """``docs`` with one whole row of every group of identical texts, all columns as they were.

    The row with the smallest (or largest) id stays, a null id only without
    another. Of rows that repeat that id one stays. The rows travel once.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    known = F.col(id_col).isNull() if keep == "smallest" else F.col(id_col).isNotNull()
    pick = F.min_by if keep == "smallest" else F.max_by
    rest = [F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text_col]
    row = F.struct(F.col(text_col).isNull().alias("no_text"), *rest)
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = (
        docs.select(text.alias("_text"), row.alias("_row"), F.struct(known, F.col(id_col)).alias("_order"))
        .groupBy(content_hash(F.col("_text")).alias("_hash"), "_text")
        .agg(pick("_row", "_order").alias("_row"))
    )
    return kept.select(
        *[
            F.when(~F.col("_row.no_text"), F.col("_text")).alias(c) if c == text_col else F.col(f"_row.c{i}").alias(c)
            for i, c in enumerate(docs.columns)
        ]
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of identical texts; the newest copy (largest id) stays."""
    return exact_copies(read_table(spark, tables_dir, "documents"), keep="largest")


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
