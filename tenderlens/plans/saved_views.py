"""Jobs that evaluate every saved dashboard view at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators import views as V
from tenderlens.plans.common import saved_views, tenders

_LISTS = (
    ("years", "award_year"),
    ("regions", "region"),
    ("departments", "department"),
    ("project_types", "project_type"),
    ("statuses", "status"),
)


def _facet_sql(i: int) -> str:
    lst, col = _LISTS[i]
    return (
        f"(CASE WHEN v.{lst} IS NULL THEN t.{col} IS NOT NULL "
        f"ELSE coalesce(list_contains(v.{lst}, t.{col}), false) END)"
    )


def _pass_sql(upto: int = 5, amount: bool = True) -> str:
    parts = [_facet_sql(i) for i in range(upto)] or ["true"]
    if amount:
        parts.append(
            "t.amount IS NOT NULL AND (v.amount_min IS NULL OR t.amount >= v.amount_min)"
            " AND (v.amount_max IS NULL OR t.amount <= v.amount_max)"
        )
    return " AND ".join(parts)


# Tender records with their award year, and the (view, record) pairs that
# pass each view's five lists and amount range.
_VIEW_ROWS_CTE = f"""
t AS (SELECT *, CAST(year(awarded_at) AS INTEGER) AS award_year FROM tender_records),
pass AS (SELECT v.selection_id, t.* FROM saved_selections v JOIN t ON {_pass_sql()})"""


def selection_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline indicators of every saved view."""
    return V.selection_kpis(tenders(spark, tables_dir), saved_views(spark, tables_dir))


SELECTION_KPIS_SQL = "WITH " + _VIEW_ROWS_CTE + """
SELECT v.selection_id, count(p.selection_id) AS n_tenders,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(p.amount) AS DOUBLE) / count(p.amount) AS avg_amount,
       count(DISTINCT p.supplier) AS n_suppliers
FROM saved_selections v LEFT JOIN pass p ON v.selection_id = p.selection_id
GROUP BY v.selection_id
"""


def selection_count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly tender trend of every saved view."""
    return V.selection_count_by_year(tenders(spark, tables_dir), saved_views(spark, tables_dir))


SELECTION_COUNT_BY_YEAR_SQL = "WITH " + _VIEW_ROWS_CTE + """
SELECT selection_id, award_year, count(*) AS n_tenders FROM pass GROUP BY 1, 2
"""


def selection_top_suppliers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest suppliers of every saved view."""
    return V.selection_top_suppliers(tenders(spark, tables_dir), saved_views(spark, tables_dir), k)


SELECTION_TOP_SUPPLIERS_SQL = "WITH " + _VIEW_ROWS_CTE + """,
totals AS (
  SELECT selection_id, supplier, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
  FROM pass WHERE supplier IS NOT NULL GROUP BY 1, 2
)
SELECT selection_id, CAST(supplier_rank AS INTEGER) AS supplier_rank, supplier, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY selection_id ORDER BY total_amount DESC, supplier)
         AS supplier_rank
  FROM totals
) WHERE supplier_rank <= 10
"""


def selection_amount_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount slider range of every saved view."""
    return V.selection_amount_bounds(tenders(spark, tables_dir), saved_views(spark, tables_dir))


SELECTION_AMOUNT_BOUNDS_SQL = f"""
WITH t AS (SELECT *, CAST(year(awarded_at) AS INTEGER) AS award_year FROM tender_records),
lists AS (SELECT v.selection_id, t.amount FROM saved_selections v
          JOIN t ON {_pass_sql(amount=False)})
SELECT v.selection_id,
       CAST(coalesce(min(l.amount), 0) AS DECIMAL(18,2)) AS min_amount,
       CAST(coalesce(max(l.amount), 10000000) AS DECIMAL(18,2)) AS max_amount
FROM saved_selections v LEFT JOIN lists l ON v.selection_id = l.selection_id
GROUP BY v.selection_id
"""


def selection_facet_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cascading facet options of every saved view."""
    return V.selection_facet_options(tenders(spark, tables_dir), saved_views(spark, tables_dir))


def _options_sql() -> str:
    parts = [
        "SELECT v.selection_id, 'year' AS facet, CAST(y.award_year AS VARCHAR) AS value "
        "FROM saved_selections v, (SELECT DISTINCT award_year FROM t WHERE award_year IS NOT NULL) y"
    ]
    for i, (facet, col) in enumerate(
        [("region", "region"), ("department", "department"), ("project_type", "project_type"), ("status", "status")],
        start=1,
    ):
        parts.append(
            f"SELECT DISTINCT v.selection_id, '{facet}', t.{col} FROM saved_selections v "
            f"JOIN t ON {_pass_sql(upto=i, amount=False)} WHERE t.{col} IS NOT NULL"
        )
    return "\nUNION ALL\n".join(parts)


_OPTIONS_CTE = f"""
t AS (SELECT *, CAST(year(awarded_at) AS INTEGER) AS award_year FROM tender_records),
options AS ({_options_sql()})"""

SELECTION_FACET_OPTIONS_SQL = "WITH " + _OPTIONS_CTE + """
SELECT selection_id, facet, value FROM options
"""


def selection_summary_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen-and-offered values per facet and tenders kept, for every saved view."""
    return V.selection_summary_batch(tenders(spark, tables_dir), saved_views(spark, tables_dir))


SELECTION_SUMMARY_BATCH_SQL = "WITH " + _OPTIONS_CTE + f""",
pass AS (SELECT v.selection_id FROM saved_selections v JOIN t ON {_pass_sql()}),
kept AS (SELECT selection_id, count(*) AS n FROM pass GROUP BY 1),
picked AS (
  SELECT o.selection_id, o.facet FROM options o JOIN saved_selections v USING (selection_id)
  WHERE (o.facet = 'year' AND (v.years IS NULL OR coalesce(list_contains(v.years, TRY_CAST(o.value AS INTEGER)), false)))
     OR (o.facet = 'region' AND (v.regions IS NULL OR coalesce(list_contains(v.regions, o.value), false)))
     OR (o.facet = 'department' AND (v.departments IS NULL OR coalesce(list_contains(v.departments, o.value), false)))
     OR (o.facet = 'project_type' AND (v.project_types IS NULL OR coalesce(list_contains(v.project_types, o.value), false)))
     OR (o.facet = 'status' AND (v.statuses IS NULL OR coalesce(list_contains(v.statuses, o.value), false)))
)
SELECT v.selection_id,
       (SELECT count(*) FROM picked p WHERE p.selection_id = v.selection_id AND p.facet = 'year') AS n_years,
       (SELECT count(*) FROM picked p WHERE p.selection_id = v.selection_id AND p.facet = 'region') AS n_regions,
       (SELECT count(*) FROM picked p WHERE p.selection_id = v.selection_id AND p.facet = 'department') AS n_departments,
       (SELECT count(*) FROM picked p WHERE p.selection_id = v.selection_id AND p.facet = 'project_type') AS n_project_types,
       (SELECT count(*) FROM picked p WHERE p.selection_id = v.selection_id AND p.facet = 'status') AS n_statuses,
       coalesce((SELECT n FROM kept k WHERE k.selection_id = v.selection_id), 0) AS n_tenders
FROM saved_selections v
"""


def selection_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searched tenders and both alerts of every saved view, at its own reference time."""
    return V.selection_alert_counts(tenders(spark, tables_dir), saved_views(spark, tables_dir))


def selection_filter_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tenders and how much money each filter of every saved view removes."""
    return V.selection_filter_losses(tenders(spark, tables_dir), saved_views(spark, tables_dir))


def invalid_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved views whose search pattern is not a valid regular expression."""
    return V.invalid_searches(saved_views(spark, tables_dir))
