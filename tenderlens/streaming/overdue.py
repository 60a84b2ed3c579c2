"""Alerts for pending tenders whose time runs out, raised without a further record of the tender.

Time is the receipt of records. Any later record of any tender moves time on, and
so does ``advance_clock`` where no records arrive. Each micro-batch puts its
records to the versions that earlier ones left undecided, appends the alerts that
are certain now, and stores what is still undecided for the next one. It writes
only folders of its own, so a replay replaces them and doubles no alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderlens.functions.cleaning import timestamp_literal
from tenderlens.operators.alerts import STALE_DAYS
from tenderlens.schema import PENDING_STATUSES
from tenderlens.streaming.records import BATCH_COLUMN, record_stream

ALERT_DDL = "tender_id string, overdue_since timestamp_ntz"
CLOCK_DDL = "received_at timestamp_ntz"
# Records may arrive this much out of order.
DELAY = dt.timedelta(hours=1)

# Time starts here while no record has been seen.
START = dt.datetime(1970, 1, 1)

# What a row of the progress says: how far time has come, a version that is still
# undecided, a tender alerted by this micro-batch, or by an earlier one.
TIME, VERSION, RAISED, ALERTED = "time", "version", "raised", "alerted"
PROGRESS_DDL = "kind string, tender_id string, since timestamp_ntz, moment timestamp_ntz"


def versions(records: DataFrame, days: int = STALE_DAYS) -> DataFrame:
    """The receipt of every record as ``since``, and the ``moment`` at which it becomes overdue, NULL for never.

    A tender without closing date is never overdue.
    """
    due = F.col("closed_at") + F.make_dt_interval(F.lit(days))
    pending = F.col("status").isin(list(PENDING_STATUSES)) & due.isNotNull()
    return records.select(
        F.lit(VERSION).alias("kind"),
        "tender_id",
        F.col("received_at").alias("since"),
        F.when(pending, F.greatest("received_at", due)).alias("moment"),
    )


def settled(progress: DataFrame, now: dt.datetime) -> DataFrame:
    """``progress`` at the time ``now``: alerted tenders, and the undecided versions of all others.

    A version ends when the next one is received. Versions received at the same
    time are current together, and repeated ones change nothing. The ``moment`` of
    an alerted tender is the first at which one of its versions was overdue; later
    records withdraw no alert.
    """
    at = timestamp_literal(now)
    # Repeated versions are dropped before a tender's rows meet.
    distinct = progress.groupBy("kind", "tender_id", "since").agg(F.min("moment").alias("moment"))
    tender = Window.partitionBy("tender_id")
    until = F.lead("since").over(tender.orderBy(F.asc_nulls_first("since")))
    timed = distinct.withColumn("until", until).withColumn("known", F.max(F.col("kind") != VERSION).over(tender))
    is_overdue = (F.col("kind") != VERSION) | (F.col("moment") < F.least("until", at))
    timed = timed.withColumn("overdue", F.min(F.when(is_overdue, F.col("moment"))).over(tender))
    alert = F.col("overdue").isNotNull()
    undecided = F.coalesce(F.col("until") > at, F.lit(True)) & (F.col("moment").isNotNull() | (F.col("since") > at))
    # Of an alerted tender, the row received last stands for all.
    return timed.where(F.when(alert, F.col("until").isNull()).otherwise(undecided)).select(
        F.when(F.col("known"), ALERTED).when(alert, RAISED).otherwise(VERSION).alias("kind"),
        "tender_id",
        F.when(~alert, F.col("since")).alias("since"),
        F.coalesce("overdue", "moment").alias("moment"),
    )


def _settle_batch(out_dir: str, progress_dir: str):
    def settle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, after = (f"{progress_dir}/{BATCH_COLUMN}={i}" for i in (batch_id - 1, batch_id))
        known = spark.read.schema(PROGRESS_DDL).parquet(before) if batch_id else spark.createDataFrame([], PROGRESS_DDL)
        then = known.where(F.col("kind") == TIME).agg(F.max("since")).first()[0] or START
        latest = batch.agg(F.max("since")).first()[0]
        now = max(then, latest - DELAY) if latest else then
        # What came too late could belong to versions that are decided and no longer kept.
        arrived = batch.where((F.col("kind") == VERSION) & (F.col("since") > timestamp_literal(then)))
        progress = settled(known.where(F.col("kind") != TIME).unionByName(arrived), now)
        progress = progress.unionByName(spark.createDataFrame([(TIME, None, now, None)], PROGRESS_DDL))
        progress.write.mode("overwrite").parquet(after)
        raised = spark.read.schema(PROGRESS_DDL).parquet(after).where(F.col("kind") == RAISED)
        alerts = raised.select("tender_id", F.col("moment").alias("overdue_since"))
        alerts.write.mode("overwrite").parquet(f"{out_dir}/{BATCH_COLUMN}={batch_id}")

    return settle


def advance_clock(spark: SparkSession, clock_dir: str, now: dt.datetime | None) -> None:
    """Tell the alerts that all records received until ``now`` have been delivered; None only creates the folder."""
    ticks = spark.createDataFrame([(now + DELAY,)] if now else [], CLOCK_DDL)
    ticks.coalesce(1).write.mode("append").parquet(clock_dir)


def start_overdue_alerts(
    spark: SparkSession,
    landing_dir: str,
    clock_dir: str,
    out_dir: str,
    progress_dir: str,
    checkpoint_dir: str,
    until: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the alerts of all records that have arrived; records received at or after ``until`` do not count."""
    records = record_stream(spark, landing_dir, max_files_per_trigger).where(F.col("received_at").isNotNull())
    if until:
        records = records.where(F.col("received_at") < timestamp_literal(until))
    clock = spark.readStream.schema(CLOCK_DDL).option("maxFileAge", "36500d").parquet(clock_dir)
    ticks = clock.select(F.lit(TIME).alias("kind"), F.col("received_at").alias("since"))
    return (
        versions(records)
        .unionByName(ticks, allowMissingColumns=True)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_settle_batch(out_dir, progress_dir))
        .queryName("overdue_alert_stream")
        .trigger(availableNow=True)
        .start()
    )


def run_overdue_alerts(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    now: dt.datetime,
    until: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every available file, move time on to ``now``, and return all alerts so far.

    ``work_dir`` keeps the clock, the alerts and the progress from one run to the next.
    """
    clock, out, progress, checkpoint = (
        f"{work_dir.rstrip('/')}/{name}" for name in ("clock", "alerts", "progress", "checkpoint")
    )
    # Time moves on only after the last record, as it would make records that follow late.
    for tick in (None, now):
        advance_clock(spark, clock, tick)
        start_overdue_alerts(
            spark, landing_dir, clock, out, progress, checkpoint, until, max_files_per_trigger
        ).awaitTermination()
    return spark.read.schema(ALERT_DDL).parquet(out).select("tender_id", "overdue_since")
