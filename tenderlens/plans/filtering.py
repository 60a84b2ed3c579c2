"""Jobs for the six filters, the text search, the detail table and the alerts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tenderlens.functions.cleaning import award_year
from tenderlens.operators import alerts, detail, filters
from tenderlens.plans.common import (
    EXAMPLE_AS_OF,
    EXAMPLE_PATTERN,
    FILTERED_SQL,
    filtered_tenders,
    searched_sql,
    tenders,
)
from tenderlens.selection import Selection

# Example selection of the apply_filters job: three years, three project
# types, two statuses and an amount range; regions and departments unset.
EXAMPLE_SELECTION = Selection(
    years=(2023, 2024, 2025),
    project_types=("Caminos Rurales", "Puentes", "Agua Potable"),
    statuses=("Adjudicado", "Finalizado"),
    amount_min=Decimal("500000.00"),
    amount_max=Decimal("20000000.00"),
)


def filter_years(spark: SparkSession, tables_dir: str, years: Sequence[int] = (2021, 2024)) -> DataFrame:
    """Records whose award year is listed."""
    out = filters.filter_years(tenders(spark, tables_dir), years)
    return out.select("tender_id", "received_at", award_year("awarded_at").alias("award_year"))


FILTER_YEARS_SQL = """
SELECT tender_id, received_at, CAST(year(awarded_at) AS INTEGER) AS award_year
FROM tender_records WHERE year(awarded_at) IN (2021, 2024)
"""


def filter_regions(
    spark: SparkSession, tables_dir: str, regions: Sequence[str] = ("Norte", "Petén")
) -> DataFrame:
    """Records whose region is listed."""
    return filters.filter_regions(tenders(spark, tables_dir), regions).select("tender_id", "received_at", "region")


FILTER_REGIONS_SQL = """
SELECT tender_id, received_at, region FROM tender_records WHERE region IN ('Norte', 'Petén')
"""


def filter_departments(
    spark: SparkSession, tables_dir: str, departments: Sequence[str] = ("Petén", "Guatemala")
) -> DataFrame:
    """Records whose department is listed."""
    out = filters.filter_departments(tenders(spark, tables_dir), departments)
    return out.select("tender_id", "received_at", "department")


FILTER_DEPARTMENTS_SQL = """
SELECT tender_id, received_at, department FROM tender_records
WHERE department IN ('Petén', 'Guatemala')
"""


def filter_project_types(
    spark: SparkSession, tables_dir: str, project_types: Sequence[str] = ("Escuelas", "Puentes")
) -> DataFrame:
    """Records whose project type is listed."""
    out = filters.filter_project_types(tenders(spark, tables_dir), project_types)
    return out.select("tender_id", "received_at", "project_type")


FILTER_PROJECT_TYPES_SQL = """
SELECT tender_id, received_at, project_type FROM tender_records
WHERE project_type IN ('Escuelas', 'Puentes')
"""


def filter_statuses(
    spark: SparkSession, tables_dir: str, statuses: Sequence[str] = ("Evaluacion", "En Proceso")
) -> DataFrame:
    """Records whose status is listed."""
    out = filters.filter_statuses(tenders(spark, tables_dir), statuses)
    return out.select("tender_id", "received_at", "status")


FILTER_STATUSES_SQL = """
SELECT tender_id, received_at, status FROM tender_records
WHERE status IN ('Evaluacion', 'En Proceso')
"""


def filter_amount(
    spark: SparkSession,
    tables_dir: str,
    lo: Decimal = Decimal("1000000.00"),
    hi: Decimal = Decimal("5000000.00"),
) -> DataFrame:
    """Records whose amount lies in [lo, hi]."""
    return filters.filter_amount(tenders(spark, tables_dir), lo, hi).select("tender_id", "received_at", "amount")


FILTER_AMOUNT_SQL = """
SELECT tender_id, received_at, amount FROM tender_records
WHERE amount BETWEEN 1000000.00 AND 5000000.00
"""


def apply_filters(spark: SparkSession, tables_dir: str, selection: Selection = EXAMPLE_SELECTION) -> DataFrame:
    """The filtered view under ``selection``."""
    out = filters.apply_filters(tenders(spark, tables_dir), selection)
    return out.select(
        "tender_id",
        "received_at",
        award_year("awarded_at").alias("award_year"),
        "region",
        "department",
        "project_type",
        "status",
        "amount",
    )


APPLY_FILTERS_SQL = """
SELECT tender_id, received_at, CAST(year(awarded_at) AS INTEGER) AS award_year,
       region, department, project_type, status, amount
FROM tender_records
WHERE year(awarded_at) IN (2023, 2024, 2025)
  AND region IS NOT NULL AND department IS NOT NULL
  AND project_type IN ('Caminos Rurales', 'Puentes', 'Agua Potable')
  AND status IN ('Adjudicado', 'Finalizado')
  AND amount BETWEEN 500000.00 AND 20000000.00
"""


def search_tenders(spark: SparkSession, tables_dir: str, pattern: str = EXAMPLE_PATTERN) -> DataFrame:
    """Filtered tenders whose description or id matches ``pattern``."""
    filters.validate_search(spark, pattern)
    out = filters.search(filtered_tenders(spark, tables_dir), pattern)
    return out.select("tender_id", "received_at", "description")


SEARCH_TENDERS_SQL = "WITH " + searched_sql(EXAMPLE_PATTERN) + """
SELECT tender_id, received_at, description FROM searched
"""


def detail_table(spark: SparkSession, tables_dir: str, pattern: str = EXAMPLE_PATTERN) -> DataFrame:
    """The eleven detail columns of the searched tenders."""
    filters.validate_search(spark, pattern)
    return detail.detail_table(filters.search(filtered_tenders(spark, tables_dir), pattern))


DETAIL_TABLE_SQL = "WITH " + searched_sql(EXAMPLE_PATTERN) + """
SELECT tender_id, description, region, department, municipality, project_type, status,
       amount, supplier, bid_count, awarded_at
FROM searched
"""


def single_bid_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered tenders with exactly one bid."""
    return alerts.single_bid_alert(filtered_tenders(spark, tables_dir))


SINGLE_BID_ALERT_SQL = "WITH " + FILTERED_SQL + """
SELECT tender_id, description, amount, supplier FROM filtered WHERE bid_count = 1.0
"""


def stale_pending_alert(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = EXAMPLE_AS_OF, days: int = 90
) -> DataFrame:
    """Filtered pending tenders whose award date is over ``days`` old."""
    return alerts.stale_pending_alert(filtered_tenders(spark, tables_dir), as_of, days)


STALE_PENDING_ALERT_SQL = "WITH " + FILTERED_SQL + """
SELECT tender_id, status, awarded_at FROM filtered
WHERE status IN ('Evaluacion', 'En Proceso')
  AND awarded_at < TIMESTAMP '2026-06-30 00:00:00' - INTERVAL 90 DAY
"""


def stale_pending_by_close_date(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = EXAMPLE_AS_OF, days: int = 90
) -> DataFrame:
    """Every pending record whose closing date is over ``days`` old, no filter applied."""
    out = tenders(spark, tables_dir).where(alerts.stale_pending_predicate(as_of, days, date_col="closed_at"))
    return out.select("tender_id", "status", "closed_at", "received_at")


STALE_PENDING_BY_CLOSE_DATE_SQL = """
SELECT tender_id, status, closed_at, received_at FROM tender_records
WHERE status IN ('Evaluacion', 'En Proceso')
  AND closed_at < TIMESTAMP '2026-06-30 00:00:00' - INTERVAL 90 DAY
"""


def alert_counts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = EXAMPLE_AS_OF) -> DataFrame:
    """Sizes of both alerts over the filtered tenders."""
    return alerts.alert_counts(filtered_tenders(spark, tables_dir), as_of)


ALERT_COUNTS_SQL = "WITH " + FILTERED_SQL + """
SELECT count(*) FILTER (WHERE bid_count = 1.0) AS n_single_bid,
       count(*) FILTER (WHERE status IN ('Evaluacion', 'En Proceso')
                          AND awarded_at < TIMESTAMP '2026-06-30 00:00:00' - INTERVAL 90 DAY)
         AS n_stale_pending
FROM filtered
"""
