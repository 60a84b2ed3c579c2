"""Shared pieces of the jobs: table access, example parameters and SQL fragments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators.filters import filtered
from tenderlens.sources.tables import read_gazetteer, read_saved_views, read_tender_records

# Reference time of the example runs; pass ``as_of`` for a live run.
EXAMPLE_AS_OF = dt.datetime(2026, 6, 30)

# Search pattern of the example runs.
EXAMPLE_PATTERN = "escuela"

# SQL of the filtered view at the default selection, for the reference queries.
FILTERED_SQL = """
filtered AS (
  SELECT * FROM tender_records
  WHERE awarded_at IS NOT NULL AND region IS NOT NULL AND department IS NOT NULL
    AND project_type IS NOT NULL AND status IS NOT NULL AND amount IS NOT NULL
)"""

# SQL of the located filtered view: exact department match, else the fallback point.
LOCATED_SQL = FILTERED_SQL + """,
located AS (
  SELECT f.*, coalesce(g.lat, 15.5) AS lat, coalesce(g.lon, -90.25) AS lon
  FROM filtered f LEFT JOIN department_points g ON f.department = g.department
)"""


def searched_sql(pattern: str) -> str:
    """SQL of the searched view: case-insensitive regex on description or id."""
    p = pattern.replace("'", "''")
    return FILTERED_SQL + f""",
searched AS (
  SELECT * FROM filtered
  WHERE coalesce(regexp_matches(description, '{p}', 'i'), false)
     OR regexp_matches(tender_id, '{p}', 'i')
)"""


def tenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_tender_records(spark, tables_dir)


def filtered_tenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filtered(read_tender_records(spark, tables_dir))


def gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_gazetteer(spark, tables_dir)


def saved_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_saved_views(spark, tables_dir)
