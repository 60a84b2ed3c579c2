"""Readers of the stored Parquet tables.

Each reader takes the folder that holds the tables and returns a lazy
DataFrame; column pruning and filters are pushed into the scan by the
optimizer, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TENDER_RECORDS = "tender_records"
CSV_FILES = "tender_csv_files"
GAZETTEER = "department_points"
SAVED_VIEWS = "saved_selections"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_tender_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tender record received; repeats and earlier versions included."""
    return read_table(spark, tables_dir, TENDER_RECORDS)


def read_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department points: (department, lat, lon), one row per department."""
    return read_table(spark, tables_dir, GAZETTEER).select("department", "lat", "lon")


def read_saved_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved dashboard views, one row per view."""
    return read_table(spark, tables_dir, SAVED_VIEWS)


def read_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV export files as delivered: (file_id, file_name, received_at, content)."""
    return read_table(spark, tables_dir, CSV_FILES)
