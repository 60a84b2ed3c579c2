"""Jobs for the three map tabs: markers, heat map and amounts by department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlens.functions.formats import status_color as color_of
from tenderlens.operators import geo
from tenderlens.operators.filters import drop_unlocated as keep_located
from tenderlens.plans.common import LOCATED_SQL, FILTERED_SQL, filtered_tenders, gazetteer, tenders


def located(spark: SparkSession, tables_dir: str, fold_accents: bool = False) -> DataFrame:
    """The located view: filtered tenders with coordinates."""
    return keep_located(geo.locate(filtered_tenders(spark, tables_dir), gazetteer(spark, tables_dir), fold_accents=fold_accents))


def locate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each filtered tender's point, exact department match or the fallback."""
    out = geo.locate(filtered_tenders(spark, tables_dir), gazetteer(spark, tables_dir))
    return out.select("tender_id", "received_at", "department", "lat", "lon")


LOCATE_SQL = "WITH " + LOCATED_SQL + """
SELECT tender_id, received_at, department, lat, lon FROM located
"""


def locate_accent_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``locate``, matching department names without regard to acute accents."""
    out = geo.locate(filtered_tenders(spark, tables_dir), gazetteer(spark, tables_dir), fold_accents=True)
    return out.select("tender_id", "received_at", "department", "lat", "lon")


LOCATE_ACCENT_FOLDED_SQL = "WITH " + FILTERED_SQL + """
SELECT f.tender_id, f.received_at, f.department,
       coalesce(g.lat, 15.5) AS lat, coalesce(g.lon, -90.25) AS lon
FROM filtered f LEFT JOIN department_points g
  ON translate(f.department, 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU')
   = translate(g.department, 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU')
"""


def drop_unlocated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record located without any filter, keeping those with coordinates."""
    out = keep_located(geo.locate(tenders(spark, tables_dir), gazetteer(spark, tables_dir)))
    return out.select("tender_id", "received_at", "department", "lat", "lon")


DROP_UNLOCATED_SQL = """
SELECT t.tender_id, t.received_at, t.department,
       coalesce(g.lat, 15.5) AS lat, coalesce(g.lon, -90.25) AS lon
FROM tender_records t LEFT JOIN department_points g ON t.department = g.department
WHERE t.department IS NOT NULL
"""


def status_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker colour of every status value found, NULL included."""
    return tenders(spark, tables_dir).select("status").distinct().select("status", color_of("status").alias("color"))


STATUS_COLOR_SQL = """
SELECT status,
       CASE status WHEN 'Adjudicado' THEN 'green' WHEN 'Evaluacion' THEN 'orange'
                   WHEN 'En Proceso' THEN 'blue' WHEN 'Finalizado' THEN 'purple'
                   ELSE 'gray' END AS color
FROM (SELECT DISTINCT status FROM tender_records)
"""


def map_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre of the tender map."""
    return geo.map_center(located(spark, tables_dir))


MAP_CENTER_SQL = "WITH " + LOCATED_SQL + """
SELECT CAST(sum(CAST(lat AS DECIMAL(38,12))) AS DOUBLE) / CAST(count(lat) AS DOUBLE) AS lat,
       CAST(sum(CAST(lon AS DECIMAL(38,12))) AS DOUBLE) / CAST(count(lon) AS DOUBLE) AS lon
FROM located
"""


def mapping_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered tenders with coordinates against all filtered tenders."""
    return geo.mapping_coverage(geo.locate(filtered_tenders(spark, tables_dir), gazetteer(spark, tables_dir)))


MAPPING_COVERAGE_SQL = "WITH " + LOCATED_SQL + """
SELECT count(lat) AS n_mapped, count(*) AS n_tenders FROM located
"""


def marker_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenders per map point."""
    return geo.marker_counts(located(spark, tables_dir))


MARKER_COUNTS_SQL = "WITH " + LOCATED_SQL + """
SELECT lat, lon, count(*) AS n_tenders FROM located GROUP BY lat, lon
"""


def heat_points(spark: SparkSession, tables_dir: str, unit: int = 100_000) -> DataFrame:
    """Weighted points of the money heat map."""
    return geo.heat_points(located(spark, tables_dir), unit)


HEAT_POINTS_SQL = "WITH " + LOCATED_SQL + """
SELECT lat, lon,
       CAST(sum(greatest(1, least(CAST(floor(amount / 100000) AS BIGINT), 50))) AS BIGINT) AS weight
FROM located GROUP BY lat, lon
"""


def amount_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount per department text, largest first."""
    return geo.amount_by_department(located(spark, tables_dir))


AMOUNT_BY_DEPARTMENT_SQL = "WITH " + FILTERED_SQL + """
SELECT department, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM filtered GROUP BY department ORDER BY total_amount DESC, department
"""


def top_departments(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` departments with the most located tenders."""
    return geo.top_departments(located(spark, tables_dir), k)


TOP_DEPARTMENTS_SQL = "WITH " + FILTERED_SQL + """
SELECT department, count(*) AS n_tenders
FROM filtered GROUP BY department ORDER BY n_tenders DESC, department LIMIT 10
"""


def known_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department totals that the gazetteer knows, with its point."""
    totals = geo.amount_by_department(located(spark, tables_dir))
    return geo.known_departments(totals, gazetteer(spark, tables_dir))


KNOWN_DEPARTMENTS_SQL = "WITH " + FILTERED_SQL + """
SELECT t.department, t.total_amount, g.lat, g.lon
FROM (SELECT department, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
      FROM filtered GROUP BY department) t
JOIN department_points g ON t.department = g.department
"""


def department_bubbles(spark: SparkSession, tables_dir: str, unit: int = 50_000) -> DataFrame:
    """One sized, labelled circle per known department."""
    return geo.department_bubbles(located(spark, tables_dir), gazetteer(spark, tables_dir), unit)


DEPARTMENT_BUBBLES_SQL = "WITH " + FILTERED_SQL + """
SELECT t.department, g.lat, g.lon, t.total_amount,
       CAST(greatest(5, least(CAST(floor(t.total_amount / 50000) AS BIGINT), 40)) AS BIGINT) AS radius,
       t.department || ': Q' || format('{:,.2f}', t.total_amount) AS label
FROM (SELECT department, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
      FROM filtered GROUP BY department) t
JOIN department_points g ON t.department = g.department
"""


def marker_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One marker record per located filtered tender."""
    return geo.marker_records(located(spark, tables_dir))


MARKER_RECORDS_SQL = "WITH " + LOCATED_SQL + """
SELECT tender_id, lat, lon,
       CASE status WHEN 'Adjudicado' THEN 'green' WHEN 'Evaluacion' THEN 'orange'
                   WHEN 'En Proceso' THEN 'blue' WHEN 'Finalizado' THEN 'purple'
                   ELSE 'gray' END AS color,
       CASE WHEN supplier IS NULL THEN 'NOG: ' || tender_id
            ELSE 'NOG: ' || tender_id || ' - ' || supplier END AS tooltip,
       CASE WHEN description IS NOT NULL THEN substring(description, 1, 100) || '...' END AS excerpt,
       concat_ws(', ', municipality, department) AS location,
       project_type,
       'Q' || format('{:,.2f}', amount) AS amount_text,
       supplier, bid_count, status,
       coalesce(strftime(awarded_at, '%d/%m/%Y'), 'N/A') AS awarded_text
FROM located
"""


def unmatched_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department spellings that land on the fallback point, with their share of money."""
    return geo.unmatched_departments(filtered_tenders(spark, tables_dir), gazetteer(spark, tables_dir))


UNMATCHED_DEPARTMENTS_SQL = "WITH " + FILTERED_SQL + """,
per_dept AS (
  SELECT department, count(*) AS n_tenders, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
  FROM filtered GROUP BY department
)
SELECT department, n_tenders, total_amount,
       CAST(total_amount AS DOUBLE) / CAST((SELECT sum(total_amount) FROM per_dept) AS DOUBLE) AS share
FROM per_dept
WHERE department NOT IN (SELECT department FROM department_points)
ORDER BY total_amount DESC, department
"""
