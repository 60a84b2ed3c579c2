"""Live indicators over tender records arriving as Parquet files in a landing folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderlens.functions.cleaning import award_year
from tenderlens.operators.alerts import single_bid_predicate
from tenderlens.operators.filters import filtered
from tenderlens.operators.metrics import total_amount
from tenderlens.schema import RECORD_DDL

BATCH_COLUMN = "batch_id"

# Parts into which the tenders of a supplier are split while copies of its name are dropped.
SUPPLIER_SHARES = 16


def record_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tender records as a stream of Parquet files, oldest files first.

    ``maxFileAge`` is lifted so that late files are never skipped for age.
    """
    reader = spark.readStream.schema(RECORD_DDL).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _snapshot_writer(out_dir: str, reduced: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """Write what ``reduced`` makes of each micro-batch to its own folder, replacing a replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        reduced(batch).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def start_keyed_totals(
    totals: DataFrame, out_dir: str, checkpoint_dir: str, name: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregation, writing a snapshot of all keys per micro-batch.

    The state store holds one row per key, so a snapshot is as large as
    the key vocabulary (years, departments), not the data.
    """
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_snapshot_writer(out_dir))
        .queryName(name)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The most recent snapshot; older snapshot folders are pruned, not read."""
    snapshots = spark.read.parquet(out_dir)
    latest = snapshots.agg(F.max(BATCH_COLUMN).alias("b")).first()["b"]
    return snapshots.where(F.col(BATCH_COLUMN) == F.lit(latest)).drop(BATCH_COLUMN)


def count_by_year_totals(stream: DataFrame) -> DataFrame:
    """Running tenders per award year; late rows update their old year."""
    return (
        filtered(stream)
        .groupBy(award_year("awarded_at").alias("award_year"))
        .agg(F.count(F.lit(1)).alias("n_tenders"))
    )


def amount_by_department_totals(stream: DataFrame) -> DataFrame:
    """Running amount per department text."""
    return filtered(stream).groupBy("department").agg(total_amount().alias("total_amount"))


def kpi_additions(stream: DataFrame) -> DataFrame:
    """What arriving records add to the headline indicators: every record, and every supplier once.

    The state holds supplier names alone. Copies of a name are first dropped
    within shares of the tenders, so that the records of a supplier with a large
    part of them are spread over several tasks.
    """
    records = filtered(stream)
    share = F.crc32(F.col("tender_id").cast("binary")) % SUPPLIER_SHARES
    names = records.where(F.col("supplier").isNotNull()).select("supplier", share.alias("share"))
    first_seen = names.dropDuplicates(["supplier", "share"]).dropDuplicates(["supplier"])
    return records.select(F.lit(1).alias("n_tenders"), "amount", F.lit(0).alias("n_suppliers")).unionByName(
        first_seen.select(F.lit(0).alias("n_tenders"), F.lit(None).alias("amount"), F.lit(1).alias("n_suppliers"))
    )


def summed_additions(additions: DataFrame) -> DataFrame:
    """One row with the sums of ``kpi_additions``, or of several such rows."""
    return additions.agg(
        F.coalesce(F.sum("n_tenders"), F.lit(0)).cast("long").alias("n_tenders"),
        total_amount().alias("amount"),
        F.coalesce(F.sum("n_suppliers"), F.lit(0)).cast("long").alias("n_suppliers"),
    )


def run_count_by_year(spark, landing_dir, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    """Process every available file, then return the per-year counts so far."""
    q = start_keyed_totals(
        count_by_year_totals(record_stream(spark, landing_dir, max_files_per_trigger)),
        out_dir, checkpoint_dir, "count_by_year_stream",
    )
    q.awaitTermination()
    return latest_snapshot(spark, out_dir)


def run_amount_by_department(spark, landing_dir, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    """Process every available file, then return the department totals so far."""
    q = start_keyed_totals(
        amount_by_department_totals(record_stream(spark, landing_dir, max_files_per_trigger)),
        out_dir, checkpoint_dir, "amount_by_department_stream",
    )
    q.awaitTermination()
    return latest_snapshot(spark, out_dir)


def run_kpis(spark, landing_dir, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    """Process every available file, then return the headline indicators so far.

    Each micro-batch stores one row, what it adds to the indicators.
    """
    q = (
        kpi_additions(record_stream(spark, landing_dir, max_files_per_trigger))
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_snapshot_writer(out_dir, summed_additions))
        .queryName("kpis_stream")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return summed_additions(spark.read.parquet(out_dir)).select(
        "n_tenders",
        F.col("amount").alias("total_amount"),
        F.try_divide(F.col("amount").cast("double"), F.col("n_tenders").cast("double")).alias("avg_amount"),
        "n_suppliers",
    )


def single_bid_alerts(stream: DataFrame) -> DataFrame:
    """One alert row per arriving filtered record with exactly one bid."""
    return filtered(stream).where(single_bid_predicate()).select(
        "tender_id", "description", "amount", "supplier", "received_at"
    )


def run_single_bid_alerts(spark, landing_dir, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    """Append alerts for every available file to ``out_dir``; return all alerts so far.

    The file sink records each committed batch, so a replay never doubles an alert.
    """
    q = (
        single_bid_alerts(record_stream(spark, landing_dir, max_files_per_trigger))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", out_dir)
        .queryName("single_bid_alert_stream")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out_dir)
