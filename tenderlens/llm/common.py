"""Shared steps of the document operators: reading, shared storage, shard counts."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables, in the folder that ``spark.checkpoint.dir`` names.

    A session on one machine that names none gets a temporary folder; on a
    cluster the setting is required, because executors do not share disks.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        base = tempfile.mkdtemp(prefix="documents-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/documents/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from the written rows, wherever executors were
    lost, and Spark knows the table's size when it plans joins.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def n_shards(docs: DataFrame, text: Column, shard_bytes: int) -> int:
    """How many shards of about ``shard_bytes`` the texts fill, from their total length."""
    total = docs.select(F.sum(F.octet_length(text)).alias("n")).first()["n"]
    return max(1, math.ceil((total or 0) / shard_bytes))
