"""Jobs that render each record's display fields and map sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlens.functions import formats as fmt
from tenderlens.plans.common import saved_views, tenders


def format_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's amount as quetzal money text."""
    return tenders(spark, tables_dir).select("tender_id", "amount", fmt.format_money("amount").alias("amount_text"))


FORMAT_MONEY_SQL = """
SELECT tender_id, amount, 'Q' || format('{:,.2f}', amount) AS amount_text FROM tender_records
"""


def format_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's bid count as a whole number."""
    return tenders(spark, tables_dir).select("tender_id", "bid_count", fmt.format_bids("bid_count").alias("bids_text"))


FORMAT_BIDS_SQL = """
SELECT tender_id, bid_count, CAST(CAST(round_even(bid_count, 0) AS BIGINT) AS VARCHAR) AS bids_text
FROM tender_records
"""


def excerpt(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Each record's description cut to ``n`` characters plus an ellipsis."""
    return tenders(spark, tables_dir).select("tender_id", fmt.excerpt("description", n).alias("excerpt"))


EXCERPT_SQL = """
SELECT tender_id,
       CASE WHEN description IS NOT NULL THEN substring(description, 1, 100) || '...' END AS excerpt
FROM tender_records
"""


def format_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's award date as day/month/year, or N/A."""
    return tenders(spark, tables_dir).select("tender_id", "awarded_at", fmt.format_date("awarded_at").alias("awarded_text"))


FORMAT_DATE_SQL = """
SELECT tender_id, awarded_at, coalesce(strftime(awarded_at, '%d/%m/%Y'), 'N/A') AS awarded_text
FROM tender_records
"""


def heat_weight(spark: SparkSession, tables_dir: str, unit: int = 100_000) -> DataFrame:
    """Each record's heat-map weight."""
    return tenders(spark, tables_dir).select("tender_id", "amount", fmt.heat_weight("amount", unit).alias("weight"))


HEAT_WEIGHT_SQL = """
SELECT tender_id, amount,
       CASE WHEN amount IS NOT NULL
            THEN CAST(greatest(1, least(CAST(floor(amount / 100000) AS BIGINT), 50)) AS BIGINT) END AS weight
FROM tender_records
"""


def bubble_radius(spark: SparkSession, tables_dir: str, unit: int = 50_000) -> DataFrame:
    """Circle radius for each record's amount."""
    return tenders(spark, tables_dir).select("tender_id", "amount", fmt.bubble_radius("amount", unit).alias("radius"))


BUBBLE_RADIUS_SQL = """
SELECT tender_id, amount,
       CASE WHEN amount IS NOT NULL
            THEN CAST(greatest(5, least(CAST(floor(amount / 50000) AS BIGINT), 40)) AS BIGINT) END AS radius
FROM tender_records
"""


def run_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export-name stamp and footer time of each saved view's reference time."""
    return saved_views(spark, tables_dir).select("selection_id", *fmt.run_stamps("as_of"))


RUN_STAMPS_SQL = """
SELECT selection_id, strftime(as_of, '%Y%m%d') AS file_stamp,
       strftime(as_of, '%Y-%m-%d %H:%M:%S') AS updated_at
FROM saved_selections
"""
