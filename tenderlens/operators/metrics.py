"""Indicators, groupings and rankings over the filtered or searched view.

Every grouping has one key and ignores NULL keys; sums of nothing are 0
and the mean of nothing is NULL. Money is summed as a decimal, so totals
do not depend on how the data is partitioned. All aggregations run as a
partial (map-side) aggregation followed by one shuffle of partial rows,
so a key that holds a large share of the rows is combined before it
leaves its task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.schema import TOTAL_TYPE

# Values that a frequency sketch keeps count of.
TRACKED_VALUES = 4096


def total_amount(c: str | Column = "amount") -> Column:
    """Sum of the amount as decimal(28,2), 0 when there is nothing to sum."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_TYPE)


def mean_amount(c: str | Column = "amount") -> Column:
    """Exact decimal total over the count of amounts, as a double; NULL for none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def kpi_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_tenders"),
        total_amount().alias("total_amount"),
        mean_amount().alias("avg_amount"),
        F.count_distinct("supplier").alias("n_suppliers"),
    ]


def kpis(df: DataFrame) -> DataFrame:
    """One row: tenders, total and mean amount, distinct non-NULL suppliers."""
    return df.agg(*kpi_columns())


def overall_summary(df: DataFrame) -> DataFrame:
    """The closing summary: ``kpis`` plus distinct departments and regions."""
    return df.agg(
        *kpi_columns(),
        F.count_distinct("department").alias("n_departments"),
        F.count_distinct("region").alias("n_regions"),
    )


def count_by_year(df: DataFrame) -> DataFrame:
    """Tenders per award year, ascending; years without tenders are not filled in."""
    year = F.col("award_year") if "award_year" in df.columns else F.year("awarded_at")
    return (
        df.select(year.cast("int").alias("award_year"))
        .where(F.col("award_year").isNotNull())
        .groupBy("award_year")
        .agg(F.count(F.lit(1)).alias("n_tenders"))
        .orderBy("award_year")
    )


def amount_by_key(df: DataFrame, key: str) -> DataFrame:
    """Total amount per non-NULL ``key``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(total_amount().alias("total_amount"))
    )


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Row count per non-NULL ``key``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_tenders"))
    )


def amount_by_region(df: DataFrame) -> DataFrame:
    """Total amount per region, smallest first, ties by region."""
    return amount_by_key(df, "region").orderBy("total_amount", "region")


def status_distribution(df: DataFrame) -> DataFrame:
    """Tenders and their share per status, most frequent first.

    The share's denominator is a scalar subquery over the grouped rows
    (one per status), evaluated once.
    """
    grouped = count_by_key(df, "status")
    total = grouped.agg(F.sum("n_tenders").cast("double")).scalar()
    return grouped.withColumn("share", F.col("n_tenders").cast("double") / total).orderBy(
        F.desc("n_tenders"), "status"
    )


def top_by_count(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``key``, ties by value ascending."""
    return count_by_key(df, key).orderBy(F.desc("n_tenders"), key).limit(k)


def top_project_types(df: DataFrame, k: int = 10) -> DataFrame:
    return top_by_count(df, "project_type", k)


def top_departments(df: DataFrame, k: int = 10) -> DataFrame:
    return top_by_count(df, "department", k)


def top_suppliers(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` suppliers with the largest awarded total, ties by name.

    A row without supplier counts in ``kpis`` but is ranked nowhere.
    """
    return amount_by_key(df, "supplier").orderBy(F.desc("total_amount"), "supplier").limit(k)


def bids_vs_amount(df: DataFrame) -> DataFrame:
    """One scatter point per tender with both a bid count and an amount."""
    return df.where(F.col("bid_count").isNotNull() & F.col("amount").isNotNull()).select(
        "bid_count", "amount", "project_type", "supplier", "department", "description"
    )


def load_report(df: DataFrame) -> DataFrame:
    """Rows before any filter, and whether there are none."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("is_empty", F.col("n_rows") == 0)


def require_rows(report: DataFrame) -> int:
    """Run ``load_report`` output and raise when the input is empty."""
    n = report.first()["n_rows"]
    if n == 0:
        raise ValueError("no tender rows were loaded")
    return n


def approx_supplier_count(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL suppliers.

    With a relative standard deviation of 1 % the estimate stays within
    5 % of the exact count with overwhelming probability; the sketch is
    merged map-side and costs a few kilobytes per task whatever the data size.
    """
    return df.agg(F.approx_count_distinct("supplier", rsd).cast("double").alias("n_suppliers_est"))


def frequency_sketches(df: DataFrame, columns: Sequence[str], tracked: int = TRACKED_VALUES) -> DataFrame:
    """Per award year and column, a sketch of how often each value occurs: (award_year, column, sketch).

    A sketch has at most ``tracked`` values, whatever the number of rows. Sketches
    of several years can be merged; see ``top_from_sketches``. Missing values are not counted.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    rows = df.select(F.year("awarded_at").alias("award_year"), F.inline(values)).dropna()
    return rows.groupBy("award_year", "column").agg(F.expr(f"approx_top_k_accumulate(value, {tracked})").alias("sketch"))


def top_from_sketches(
    sketches: DataFrame, first: int, last: int, k: int = 10, tracked: int = TRACKED_VALUES
) -> DataFrame:
    """The ``k`` most frequent values of every column in the years ``first`` to ``last``, ties by value.

    Counts are exact while the values of a column are fewer than three quarters of
    ``tracked``. Beyond that each is off by at most 3.5 / ``tracked`` of all rows.
    """
    merged = sketches.where(F.col("award_year").between(first, last)).groupBy("column").agg(
        F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch")
    )
    values = merged.select("column", F.expr(f"inline(approx_top_k_estimate(sketch, {tracked})) AS (value, n_tenders)"))
    order = Window.partitionBy("column").orderBy(F.desc("n_tenders"), "value")
    return values.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def latest_versions(df: DataFrame) -> DataFrame:
    """One row per tender: the most recently received record.

    Ties on arrival time break on the source file, then on the remaining
    columns, so the choice is deterministic. The pick is a max over a
    struct, for which Spark sorts whole rows; they are dealt out by tender
    first, so that a task sorts its share of the tenders once and not also all
    rows of the files it reads.
    """
    rest = [c for c in df.columns if c not in ("tender_id", "received_at", "source_file")]
    key = F.struct(F.col("received_at"), F.col("source_file"), *[F.col(c) for c in rest])
    picked = df.repartition("tender_id").groupBy("tender_id").agg(F.max(key).alias("_v"))
    return picked.select("tender_id", *[F.col(f"_v.{c}").alias(c) for c in df.columns if c != "tender_id"]).select(
        *df.columns
    )


def supplier_concentration(df: DataFrame) -> DataFrame:
    """Concentration of awarded money among suppliers, per department.

    ``hhi`` is the Herfindahl-Hirschman index, the sum of squared supplier
    shares times 10,000 (10,000: one supplier takes everything). It is
    computed from per-supplier totals in one further aggregation, as
    sum(t^2) / (sum t)^2, so no window over a department is needed. A supplier
    whose corrections exceed its awards holds no share and adds nothing to the
    total, so shares stay within 0 and 1.
    """
    per_supplier = (
        df.where(F.col("supplier").isNotNull() & F.col("department").isNotNull())
        .groupBy("department", "supplier")
        .agg(F.greatest(total_amount(), F.lit(0).cast(TOTAL_TYPE)).alias("t"))
    )
    t = F.col("t")
    total = F.sum(t)
    squares = F.sum(t.cast("double") * t.cast("double"))
    top_key = F.struct(F.negative(t), F.col("supplier"))
    return (
        per_supplier.groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("n_suppliers"),
            total.cast(TOTAL_TYPE).alias("total_amount"),
            F.min_by("supplier", top_key).alias("top_supplier"),
            F.try_divide(F.max(t).cast("double"), total.cast("double")).alias("top_share"),
            # Rounded so that the order of the floating-point sum cannot show.
            F.round(F.try_divide(squares * F.lit(10_000.0), total.cast("double") * total.cast("double")), 6).alias(
                "hhi"
            ),
        )
        .orderBy(F.desc("hhi"), "department")
    )
