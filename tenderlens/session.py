"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)

# A dimension is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 100_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must write intermediate or output data without a path from
    the caller put it here, never in a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass an explicit output path or set it "
            "to a folder every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/tenderlens/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, with its values fixed and its size known."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checked_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, what: str = "table", required: bool = False
) -> DataFrame:
    """Broadcast hint for a small dimension, after checking its size.

    The row count is taken with one small job. Above ``max_rows`` the
    DataFrame is returned without a hint, so the planner falls back to a
    shuffle join instead of shipping a large table to every executor. With
    ``required`` (for joins that have no shuffle alternative, such as the
    non-equi view join) a table over the limit is an error instead.
    """
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    if required:
        raise ValueError(f"{what} has {n} rows, over the {max_rows} that can be broadcast; split it")
    LOG.warning("%s has %d rows (over %d); joining it with a shuffle instead of a broadcast", what, n, max_rows)
    return df


def spread_if_coarse(df: DataFrame) -> DataFrame:
    """Spread rows over every core when the scan yields fewer tasks than cores.

    Used before CPU-heavy per-row work. One large Parquet row group, say,
    is read by a single task; large inputs already scan in many tasks and
    are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
