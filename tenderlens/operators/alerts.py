"""The dashboard's two alerts: single-bid tenders and stale pending tenders.

The predicates are NULL where a value is missing, which a filter and
``count_if`` treat as false; left bare, their parts reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.cleaning import timestamp_literal
from tenderlens.schema import PENDING_STATUSES

STALE_DAYS = 90


def single_bid_predicate() -> Column:
    """Exactly one bid; zero, NULL, negative and fractional counts are not flagged."""
    return F.col("bid_count") == F.lit(1.0)


def stale_pending_predicate(
    as_of: dt.datetime | str | Column,
    days: int = STALE_DAYS,
    date_col: str = "awarded_at",
) -> Column:
    """Pending status and a date strictly before ``as_of`` minus ``days``.

    The time of day is kept: exactly ``days`` before is not flagged, one
    second earlier is. 'Evaluación' and other spellings are not pending.
    """
    ref = as_of if isinstance(as_of, Column) else timestamp_literal(as_of)
    cutoff = ref - F.make_dt_interval(F.lit(days))
    return F.col("status").isin(list(PENDING_STATUSES)) & (F.col(date_col) < cutoff)


def single_bid_alert(df: DataFrame) -> DataFrame:
    """Tenders with exactly one bid, in any status."""
    return df.where(single_bid_predicate()).select("tender_id", "description", "amount", "supplier")


def stale_pending_alert(
    df: DataFrame,
    as_of: dt.datetime | str,
    days: int = STALE_DAYS,
    date_col: str = "awarded_at",
) -> DataFrame:
    """Pending tenders whose ``date_col`` lies more than ``days`` before ``as_of``.

    The dashboard tests the award date, which pending tenders rarely
    carry; ``date_col='closed_at'`` gives the useful alert.
    """
    return df.where(stale_pending_predicate(as_of, days, date_col)).select("tender_id", "status", date_col)


def alert_counts(df: DataFrame, as_of: dt.datetime | str, days: int = STALE_DAYS) -> DataFrame:
    """Sizes of both alerts in one pass, zeros included."""
    return df.agg(
        F.count_if(single_bid_predicate()).alias("n_single_bid"),
        F.count_if(stale_pending_predicate(as_of, days)).alias("n_stale_pending"),
    )
