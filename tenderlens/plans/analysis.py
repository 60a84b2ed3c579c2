"""Jobs that prepare and examine the tender feed: clean table, drill-down, histories and suspicions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators import history, metrics
from tenderlens.plans.common import EXAMPLE_AS_OF, FILTERED_SQL, filtered_tenders, gazetteer, tenders
from tenderlens.session import run_dir


def tender_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which status every tender held from when to when, to find slow and reversed procedures."""
    return history.status_history(tenders(spark, tables_dir))


TENDER_STATUS_HISTORY_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN lag(status) OVER w = status THEN 0 ELSE 1 END AS changed
  FROM tender_records WHERE status IS NOT NULL
  WINDOW w AS (PARTITION BY tender_id ORDER BY received_at, status)
), numbered AS (
  SELECT *, sum(changed) OVER (PARTITION BY tender_id ORDER BY received_at, status) AS period FROM marked
), periods AS (
  SELECT tender_id, CAST(period AS INTEGER) AS period, status, min(received_at) AS valid_from, count(*) AS n
  FROM numbered GROUP BY ALL
)
SELECT tender_id, period, status, valid_from,
       lead(valid_from) OVER (PARTITION BY tender_id ORDER BY period) AS valid_to, n AS n_records
FROM periods
"""


def supplier_spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier texts of the filtered tenders that differ only in case, commas or spaces, under one firm."""
    return history.supplier_spelling_groups(filtered_tenders(spark, tables_dir))


SUPPLIER_SPELLING_GROUPS_SQL = "WITH " + FILTERED_SQL + """, texts AS (
  SELECT upper(trim(regexp_replace(replace(supplier, ',', ''), '[\\s\\x{A0}]+', ' ', 'g'))) AS firm, supplier,
         count(*) AS n_tenders, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
  FROM filtered WHERE supplier IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY firm) AS n_variants,
       CAST(sum(total_amount) OVER (PARTITION BY firm) AS DECIMAL(28,2)) AS firm_total
FROM texts
"""


def amount_outliers(spark: SparkSession, tables_dir: str, factor: float = 10) -> DataFrame:
    """Filtered tenders far above the median amount of their project type."""
    return history.amount_outliers(filtered_tenders(spark, tables_dir), factor)


AMOUNT_OUTLIERS_SQL = "WITH " + FILTERED_SQL + """, typed AS (
  -- The sum of the two middle amounts, which is exact.
  SELECT project_type, quantile_disc(amount, 0.5) - quantile_disc(-amount, 0.5) AS twice_median FROM filtered GROUP BY 1
)
SELECT tender_id, received_at, project_type, supplier, amount, CAST(twice_median AS DOUBLE) / 2 AS median_amount
FROM filtered JOIN typed USING (project_type)
WHERE twice_median > 0 AND 2 * amount > 10 * twice_median
"""


def split_purchases(spark: SparkSession, tables_dir: str, gap_days: int = 30, min_tenders: int = 3) -> DataFrame:
    """Runs of awards to one supplier that may be one purchase, split to avoid open competition."""
    return history.split_purchases(filtered_tenders(spark, tables_dir), gap_days, min_tenders)


SPLIT_PURCHASES_SQL = "WITH " + FILTERED_SQL + """, awards AS (
  SELECT DISTINCT tender_id, awarded_at, amount, entity, buying_unit, supplier FROM filtered
  WHERE entity IS NOT NULL AND buying_unit IS NOT NULL AND supplier IS NOT NULL
), gaps AS (
  SELECT *, CASE WHEN awarded_at > lag(awarded_at) OVER w + INTERVAL 30 DAY THEN 1 ELSE 0 END AS late FROM awards
  WINDOW w AS (PARTITION BY entity, buying_unit, supplier ORDER BY awarded_at)
), runs AS (
  SELECT *, sum(late) OVER (PARTITION BY entity, buying_unit, supplier ORDER BY awarded_at) AS run FROM gaps
)
SELECT entity, buying_unit, supplier, min(awarded_at) AS first_awarded_at, max(awarded_at) AS last_awarded_at,
       count(DISTINCT tender_id) AS n_tenders, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM runs GROUP BY entity, buying_unit, supplier, run HAVING count(DISTINCT tender_id) >= 3
"""


def procedure_durations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Median days from publication to bid deadline, closing and award, per method and entity.

    Records whose dates are out of order are written to ``out_dir/out_of_order``.
    """
    records = tenders(spark, tables_dir)
    out_dir = out_dir or run_dir(spark, "procedure_durations")
    records.where(history.out_of_order()).write.parquet(f"{out_dir}/out_of_order")
    return history.procedure_durations(records)


PROCEDURE_DURATIONS_SQL = """
WITH judged AS (
  SELECT *, coalesce(submission_at < published_at, false) OR coalesce(closed_at < published_at, false)
         OR coalesce(awarded_at < published_at, false) OR coalesce(closed_at < submission_at, false)
         OR coalesce(awarded_at < submission_at, false) OR coalesce(awarded_at < closed_at, false) AS disordered
  FROM tender_records WHERE method IS NOT NULL AND entity IS NOT NULL
)
SELECT method, entity, count(*) AS n_records, count(*) FILTER (WHERE disordered) AS n_out_of_order,
       median(epoch_us(submission_at) - epoch_us(published_at)) FILTER (WHERE NOT disordered) / 86400e6 AS submission_days,
       median(epoch_us(closed_at) - epoch_us(published_at)) FILTER (WHERE NOT disordered) / 86400e6 AS closing_days,
       median(epoch_us(awarded_at) - epoch_us(published_at)) FILTER (WHERE NOT disordered) / 86400e6 AS award_days
FROM judged GROUP BY method, entity
"""


def indicators_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each award year's indicators as they stood at the end of every month, to explain later changes."""
    return history.indicators_as_known(filtered_tenders(spark, tables_dir))


INDICATORS_AS_KNOWN_SQL = "WITH " + FILTERED_SQL + """, dated AS (
  SELECT CAST(year(awarded_at) AS INTEGER) AS award_year, CAST(date_trunc('month', received_at) AS DATE) AS received,
         amount, supplier
  FROM filtered WHERE received_at IS NOT NULL
), months AS (
  SELECT award_year, CAST(unnest(generate_series(min(received), (SELECT max(received) FROM dated), INTERVAL 1 MONTH))
         AS DATE) AS month
  FROM dated GROUP BY award_year
)
SELECT award_year, month, count(*) AS n_tenders, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(DISTINCT supplier) AS n_suppliers, count(*) FILTER (WHERE received = month) AS n_new
FROM months JOIN dated USING (award_year) WHERE received <= month GROUP BY award_year, month
"""


def red_flag_report(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = EXAMPLE_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """All warning signs per buying unit, for auditors.

    The flagged tenders, each with its signs, are written to ``out_dir/flagged_tenders``.
    """
    filtered = filtered_tenders(spark, tables_dir)
    path = f"{out_dir or run_dir(spark, 'red_flags')}/flagged_tenders"
    flagged = history.warning_signs(filtered, as_of)
    flagged.write.parquet(path)
    return history.red_flag_report(filtered, spark.read.schema(flagged.schema).parquet(path))


RED_FLAG_REPORT_SQL = "WITH " + FILTERED_SQL + f""", usual AS (
  SELECT project_type, quantile_disc(amount, 0.5) - quantile_disc(-amount, 0.5) AS twice_median FROM filtered GROUP BY 1
), runs AS ({SPLIT_PURCHASES_SQL}), judged AS (
  SELECT f.*, coalesce(bid_count = 1, false) AS single_bid,
         coalesce(status IN ('Evaluacion', 'En Proceso')
                  AND awarded_at < TIMESTAMP '2026-06-30' - INTERVAL 90 DAY, false) AS stale,
         twice_median > 0 AND 2 * amount > 10 * twice_median AS outlier,
         EXISTS (SELECT 1 FROM runs r WHERE r.entity = f.entity AND r.buying_unit = f.buying_unit
                 AND r.supplier = f.supplier AND f.awarded_at BETWEEN r.first_awarded_at AND r.last_awarded_at) AS split
  FROM filtered f JOIN usual USING (project_type) WHERE entity IS NOT NULL AND buying_unit IS NOT NULL
), suppliers AS (
  SELECT entity, buying_unit, count(*) AS n FROM judged WHERE supplier IS NOT NULL GROUP BY entity, buying_unit, supplier
)
SELECT entity, buying_unit, count(*) AS n_tenders, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(*) FILTER (WHERE single_bid) AS n_single_bid, count(*) FILTER (WHERE stale) AS n_stale_pending,
       count(*) FILTER (WHERE outlier) AS n_outliers,
       (SELECT count(*) FROM runs r WHERE r.entity = j.entity AND r.buying_unit = j.buying_unit) AS n_split_runs,
       count(*) FILTER (WHERE single_bid OR stale OR outlier OR split) AS n_flagged,
       coalesce((SELECT max(n) FROM suppliers s WHERE s.entity = j.entity AND s.buying_unit = j.buying_unit), 0)
         AS n_top_supplier
FROM judged j GROUP BY entity, buying_unit
"""


def top_values_of_years(
    spark: SparkSession, tables_dir: str, first: int = 2022, last: int = 2024, k: int = 10, path: str | None = None
) -> DataFrame:
    """The ten most frequent project types and departments of any range of years, from one stored sketch a year.

    ``path`` keeps the sketches; ``metrics.top_from_sketches`` answers further ranges from them.
    """
    path = path or run_dir(spark, "frequency_sketches")
    sketches = metrics.frequency_sketches(filtered_tenders(spark, tables_dir), ["project_type", "department"])
    sketches.write.parquet(path)
    return metrics.top_from_sketches(spark.read.schema(sketches.schema).parquet(path), first, last, k)


TOP_VALUES_OF_YEARS_SQL = "WITH " + FILTERED_SQL + """, counted AS (
  SELECT 'project_type' AS "column", project_type AS value, count(*) AS n_tenders FROM filtered
  WHERE year(awarded_at) BETWEEN 2022 AND 2024 GROUP BY 2
  UNION ALL
  SELECT 'department', department, count(*) FROM filtered WHERE year(awarded_at) BETWEEN 2022 AND 2024 GROUP BY 2
)
SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n_tenders DESC, value) AS place FROM counted QUALIFY place <= 10
"""


def cascade_rollup(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the drill-down behind the cascading filters, by level, and read it back."""
    path = path or run_dir(spark, "cascade_rollup")
    table = history.cascade_rollup(filtered_tenders(spark, tables_dir))
    table.write.partitionBy("level").parquet(path)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


CASCADE_ROLLUP_SQL = "WITH " + FILTERED_SQL + """, facets AS (
  SELECT CAST(year(awarded_at) AS INTEGER) AS award_year, region, department, project_type, status, amount, supplier
  FROM filtered
)
SELECT CAST(5 - grouping(award_year) - grouping(region) - grouping(department) - grouping(project_type)
            - grouping(status) AS INTEGER) AS level,
       award_year, region, department, project_type, status, count(*) AS n_tenders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount, min(amount) AS min_amount,
       max(amount) AS max_amount, count(DISTINCT supplier) AS n_suppliers
FROM facets GROUP BY ROLLUP (award_year, region, department, project_type, status)
"""


def conform_tenders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean tender table and, beside it, the impossible records with their reasons; read the clean one.

    The tables are ``out_dir/tenders`` and ``out_dir/set_aside``.
    """
    out_dir = out_dir or run_dir(spark, "conformed")
    judged = history.impossible_reasons(tenders(spark, tables_dir))
    judged.where("size(reasons) > 0").write.parquet(f"{out_dir}/set_aside")
    sound = judged.where("size(reasons) = 0").drop("reasons")
    clean = history.without_repeats(history.conform_spellings(sound, gazetteer(spark, tables_dir)))
    clean.write.parquet(f"{out_dir}/tenders")
    return spark.read.schema(clean.schema).parquet(f"{out_dir}/tenders")


CONFORM_TENDERS_SQL = """
WITH sound AS (
  SELECT * FROM tender_records
  WHERE NOT coalesce(amount < 0, false) AND NOT coalesce(bid_count < 0, false)
    AND NOT coalesce(awarded_at < published_at, false)
), names AS (
  SELECT lower(translate(trim(department), 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU')) AS k, min(department) AS name
  FROM department_points GROUP BY 1
), statuses AS (
  SELECT lower(s) AS k, s AS name FROM (VALUES ('Adjudicado'), ('Evaluacion'), ('En Proceso'), ('Finalizado')) v(s)
)
SELECT DISTINCT s.* REPLACE (coalesce(n.name, s.department) AS department, coalesce(t.name, s.status) AS status)
FROM sound s
LEFT JOIN names n ON lower(translate(trim(s.department), 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU')) = n.k
LEFT JOIN statuses t ON lower(translate(trim(s.status), 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU')) = t.k
"""
