"""Jobs for the filter panel, headline indicators and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlens.functions.cleaning import award_year
from tenderlens.operators import facets, metrics
from tenderlens.operators.filters import search, validate_search
from tenderlens.plans.common import (
    EXAMPLE_PATTERN,
    FILTERED_SQL,
    filtered_tenders,
    searched_sql,
    tenders,
)


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tender rows before any filter; raises ``ValueError`` when there are none."""
    report = metrics.load_report(tenders(spark, tables_dir))
    metrics.require_rows(report)
    return report


LOAD_REPORT_SQL = """
SELECT count(*) AS n_rows, count(*) = 0 AS is_empty FROM tender_records
"""


def add_award_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with the calendar year of its award date."""
    return tenders(spark, tables_dir).select(
        "tender_id", "received_at", "awarded_at", award_year("awarded_at").alias("award_year")
    )


ADD_AWARD_YEAR_SQL = """
SELECT tender_id, received_at, awarded_at, CAST(year(awarded_at) AS INTEGER) AS award_year
FROM tender_records
"""


def facet_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Options of the five cascading facets at their defaults."""
    return facets.facet_options(tenders(spark, tables_dir))


FACET_OPTIONS_SQL = """
SELECT facet, value FROM (
  SELECT DISTINCT 0 AS facet_no, 'year' AS facet,
         CAST(CAST(year(awarded_at) AS INTEGER) AS VARCHAR) AS value
  FROM tender_records WHERE awarded_at IS NOT NULL
  UNION ALL
  SELECT DISTINCT 1, 'region', region FROM tender_records
  WHERE awarded_at IS NOT NULL AND region IS NOT NULL
  UNION ALL
  SELECT DISTINCT 2, 'department', department FROM tender_records
  WHERE awarded_at IS NOT NULL AND region IS NOT NULL AND department IS NOT NULL
  UNION ALL
  SELECT DISTINCT 3, 'project_type', project_type FROM tender_records
  WHERE awarded_at IS NOT NULL AND region IS NOT NULL AND department IS NOT NULL
    AND project_type IS NOT NULL
  UNION ALL
  SELECT DISTINCT 4, 'status', status FROM tender_records
  WHERE awarded_at IS NOT NULL AND region IS NOT NULL AND department IS NOT NULL
    AND project_type IS NOT NULL AND status IS NOT NULL
) ORDER BY facet_no, CASE WHEN facet = 'year' THEN CAST(value AS INTEGER) END, value
"""


def amount_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The amount slider's range at the default list facets."""
    return facets.amount_bounds(tenders(spark, tables_dir))


AMOUNT_BOUNDS_SQL = """
SELECT CAST(coalesce(min(amount), 0) AS DECIMAL(18,2)) AS min_amount,
       CAST(coalesce(max(amount), 10000000) AS DECIMAL(18,2)) AS max_amount
FROM tender_records
WHERE awarded_at IS NOT NULL AND region IS NOT NULL AND department IS NOT NULL
  AND project_type IS NOT NULL AND status IS NOT NULL
"""


def selection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected values per facet and tenders left, for the default selection."""
    return facets.selection_summary(tenders(spark, tables_dir))


SELECTION_SUMMARY_SQL = """
SELECT
  count(DISTINCT year(awarded_at)) AS n_years,
  count(DISTINCT CASE WHEN awarded_at IS NOT NULL THEN region END) AS n_regions,
  count(DISTINCT CASE WHEN awarded_at IS NOT NULL AND region IS NOT NULL
                      THEN department END) AS n_departments,
  count(DISTINCT CASE WHEN awarded_at IS NOT NULL AND region IS NOT NULL
                       AND department IS NOT NULL THEN project_type END) AS n_project_types,
  count(DISTINCT CASE WHEN awarded_at IS NOT NULL AND region IS NOT NULL
                       AND department IS NOT NULL AND project_type IS NOT NULL
                      THEN status END) AS n_statuses,
  count(*) FILTER (WHERE awarded_at IS NOT NULL AND region IS NOT NULL
                     AND department IS NOT NULL AND project_type IS NOT NULL
                     AND status IS NOT NULL AND amount IS NOT NULL) AS n_tenders
FROM tender_records
"""


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline indicators of the filtered tenders."""
    return metrics.kpis(filtered_tenders(spark, tables_dir))


KPIS_SQL = "WITH " + FILTERED_SQL + """
SELECT count(*) AS n_tenders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount,
       count(DISTINCT supplier) AS n_suppliers
FROM filtered
"""


def count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered tenders per award year."""
    return metrics.count_by_year(filtered_tenders(spark, tables_dir))


COUNT_BY_YEAR_SQL = "WITH " + FILTERED_SQL + """
SELECT CAST(year(awarded_at) AS INTEGER) AS award_year, count(*) AS n_tenders
FROM filtered GROUP BY 1 ORDER BY 1
"""


def amount_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount per region, smallest first."""
    return metrics.amount_by_region(filtered_tenders(spark, tables_dir))


AMOUNT_BY_REGION_SQL = "WITH " + FILTERED_SQL + """
SELECT region, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM filtered GROUP BY region ORDER BY total_amount, region
"""


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenders and share per status."""
    return metrics.status_distribution(filtered_tenders(spark, tables_dir))


STATUS_DISTRIBUTION_SQL = "WITH " + FILTERED_SQL + """
SELECT status, count(*) AS n_tenders,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM filtered GROUP BY status ORDER BY n_tenders DESC, status
"""


def top_project_types(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` project types with the most filtered tenders."""
    return metrics.top_project_types(filtered_tenders(spark, tables_dir), k)


TOP_PROJECT_TYPES_SQL = "WITH " + FILTERED_SQL + """
SELECT project_type, count(*) AS n_tenders
FROM filtered GROUP BY project_type ORDER BY n_tenders DESC, project_type LIMIT 10
"""


def top_suppliers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` suppliers with the largest awarded totals."""
    return metrics.top_suppliers(filtered_tenders(spark, tables_dir), k)


TOP_SUPPLIERS_SQL = "WITH " + FILTERED_SQL + """
SELECT supplier, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM filtered WHERE supplier IS NOT NULL
GROUP BY supplier ORDER BY total_amount DESC, supplier LIMIT 10
"""


def bids_vs_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scatter points of bid count against amount."""
    return metrics.bids_vs_amount(filtered_tenders(spark, tables_dir))


BIDS_VS_AMOUNT_SQL = "WITH " + FILTERED_SQL + """
SELECT bid_count, amount, project_type, supplier, department, description
FROM filtered WHERE bid_count IS NOT NULL
"""


def approx_supplier_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct winning suppliers."""
    return metrics.approx_supplier_count(filtered_tenders(spark, tables_dir))


def overall_summary(spark: SparkSession, tables_dir: str, pattern: str = EXAMPLE_PATTERN) -> DataFrame:
    """Closing summary of the searched tenders."""
    validate_search(spark, pattern)
    return metrics.overall_summary(search(filtered_tenders(spark, tables_dir), pattern))


OVERALL_SUMMARY_SQL = "WITH " + searched_sql(EXAMPLE_PATTERN) + """
SELECT count(*) AS n_tenders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount,
       count(DISTINCT supplier) AS n_suppliers,
       count(DISTINCT department) AS n_departments,
       count(DISTINCT region) AS n_regions
FROM searched
"""



def latest_tender_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tender: its most recently received record, all columns."""
    return metrics.latest_versions(tenders(spark, tables_dir))


LATEST_TENDER_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY tender_id
    ORDER BY received_at DESC NULLS LAST, source_file DESC NULLS LAST, description DESC NULLS LAST,
             region DESC NULLS LAST, department DESC NULLS LAST, municipality DESC NULLS LAST,
             village DESC NULLS LAST, project_type DESC NULLS LAST, specialty DESC NULLS LAST,
             entity DESC NULLS LAST, buying_unit DESC NULLS LAST, method DESC NULLS LAST,
             published_at DESC NULLS LAST, submission_at DESC NULLS LAST, closed_at DESC NULLS LAST,
             awarded_at DESC NULLS LAST, amount DESC NULLS LAST, supplier DESC NULLS LAST,
             bid_count DESC NULLS LAST, status DESC NULLS LAST, bid_bond DESC NULLS LAST,
             performance_bond DESC NULLS LAST) AS rn
  FROM tender_records
) WHERE rn = 1
"""


def supplier_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier concentration (HHI, top supplier and share) per department of the filtered tenders."""
    return metrics.supplier_concentration(filtered_tenders(spark, tables_dir))


SUPPLIER_CONCENTRATION_SQL = "WITH " + FILTERED_SQL + """,
per_supplier AS (
  SELECT department, supplier, greatest(CAST(sum(amount) AS DECIMAL(28,2)), 0) AS t
  FROM filtered WHERE supplier IS NOT NULL GROUP BY 1, 2
)
SELECT department, count(*) AS n_suppliers, CAST(sum(t) AS DECIMAL(28,2)) AS total_amount,
       arg_min(supplier, (-t, supplier)) AS top_supplier,
       CAST(max(t) AS DOUBLE) / nullif(CAST(sum(t) AS DOUBLE), 0) AS top_share,
       round(sum(CAST(t AS DOUBLE) * CAST(t AS DOUBLE)) * 10000.0
         / nullif(CAST(sum(t) AS DOUBLE) * CAST(sum(t) AS DOUBLE), 0), 6) AS hhi
FROM per_supplier GROUP BY department ORDER BY hhi DESC, department
"""
