"""Map layers: department points, markers, heat points and amount bubbles.

The gazetteer is a small dimension (one row per department). It is joined
with a size-checked broadcast, so the tender rows are never shuffled to
find their point. Lookups are exact (case, accents and spaces matter);
``fold_accents=True`` ignores acute accents on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.formats import (
    bubble_radius,
    format_date,
    excerpt,
    heat_weight,
    format_money,
    status_color,
)
from tenderlens.operators.metrics import amount_by_key, top_by_count, total_amount
from tenderlens.schema import FALLBACK_POINT
from tenderlens.session import checked_broadcast

# Accented vowels and the plain vowels they fold to, position by position.
ACCENTED = "áéíóúÁÉÍÓÚ"
PLAIN = "aeiouAEIOU"


def department_key(c: Column | str, fold_accents: bool = False) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, ACCENTED, PLAIN) if fold_accents else c


def _points(gazetteer: DataFrame, fold_accents: bool) -> DataFrame:
    # One point per key: of names that fold to the same one, the smallest.
    first = F.min(F.struct("department", "lat", "lon"))
    points = gazetteer.groupBy(department_key("department", fold_accents).alias("_dept_key")).agg(first.alias("_point"))
    points = points.select("_dept_key", F.col("_point.lat").alias("_lat"), F.col("_point.lon").alias("_lon"))
    return checked_broadcast(points, what="gazetteer")


def locate(
    df: DataFrame,
    gazetteer: DataFrame,
    fallback: tuple[float, float] = FALLBACK_POINT,
    fold_accents: bool = False,
) -> DataFrame:
    """Add ``lat``/``lon``: the department's point, else the fallback point.

    A NULL department gets no coordinates.
    """
    keyed = df.withColumn("_dept_key", department_key("department", fold_accents))
    joined = keyed.join(_points(gazetteer, fold_accents), "_dept_key", "left")
    known = F.col("department").isNotNull()
    return joined.select(
        *df.columns,
        F.when(known, F.coalesce(F.col("_lat"), F.lit(fallback[0]))).alias("lat"),
        F.when(known, F.coalesce(F.col("_lon"), F.lit(fallback[1]))).alias("lon"),
    )


def known_departments(totals: DataFrame, gazetteer: DataFrame, fold_accents: bool = False) -> DataFrame:
    """Department totals found in the gazetteer, with its point; no fallback."""
    keyed = totals.withColumn("_dept_key", department_key("department", fold_accents))
    joined = keyed.join(_points(gazetteer, fold_accents), "_dept_key", "inner")
    return joined.select(*totals.columns, F.col("_lat").alias("lat"), F.col("_lon").alias("lon"))


def map_center(located: DataFrame) -> DataFrame:
    """Mean latitude and longitude over located rows, each tender once.

    Coordinates are summed as exact decimals so the centre does not
    depend on partitioning; NULL when there are no rows.
    """
    exact = "decimal(38,12)"

    def mean(c: str) -> Column:
        return F.try_divide(F.sum(F.col(c).cast(exact)).cast("double"), F.count(c).cast("double"))

    return located.agg(mean("lat").alias("lat"), mean("lon").alias("lon"))


def mapping_coverage(located_all: DataFrame) -> DataFrame:
    """Rows with coordinates against all rows (before ``drop_unlocated``)."""
    return located_all.agg(
        F.count("lat").alias("n_mapped"),
        F.count(F.lit(1)).alias("n_tenders"),
    )


def marker_counts(located: DataFrame) -> DataFrame:
    """Tenders per distinct map point, as the marker clusters show."""
    return (
        located.where(F.col("lat").isNotNull())
        .groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("n_tenders"))
    )


def heat_points(located: DataFrame, unit: int = 100_000) -> DataFrame:
    """Heat-map points: each distinct point once, weighted by the sum of its rows' weights.

    A tender adds its point once per whole ``unit`` in its amount, clamped
    to 1..50; the repetitions are summed instead of materialized.
    """
    return (
        located.where(F.col("lat").isNotNull() & F.col("amount").isNotNull())
        .groupBy("lat", "lon")
        .agg(F.sum(heat_weight("amount", unit)).cast("long").alias("weight"))
    )


def amount_by_department(located: DataFrame) -> DataFrame:
    """Total amount per department text, largest first, known to the gazetteer or not."""
    return amount_by_key(located, "department").orderBy(F.desc("total_amount"), "department")


def top_departments(located: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` departments with the most located tenders, ties by name."""
    return top_by_count(located, "department", k)


def department_bubbles(
    located: DataFrame,
    gazetteer: DataFrame,
    unit: int = 50_000,
    fold_accents: bool = False,
) -> DataFrame:
    """One sized, labelled circle per known department.

    The label is '<department>: <money>'; the radius is the whole ``unit``s
    in the total, clamped to 5..40.
    """
    totals = amount_by_key(located, "department")
    known = known_departments(totals, gazetteer, fold_accents)
    return known.select(
        "department",
        "lat",
        "lon",
        "total_amount",
        bubble_radius("total_amount", unit).alias("radius"),
        F.concat(F.col("department"), F.lit(": "), format_money("total_amount")).alias("label"),
    )


def marker_records(located: DataFrame) -> DataFrame:
    """One marker per located tender with its colour, tooltip and popup fields.

    Missing parts are left out of the tooltip and location text instead of
    printing a placeholder.
    """
    tooltip = F.concat_ws(" - ", F.concat(F.lit("NOG: "), F.col("tender_id")), F.col("supplier"))
    return located.where(F.col("lat").isNotNull()).select(
        "tender_id",
        "lat",
        "lon",
        status_color("status").alias("color"),
        tooltip.alias("tooltip"),
        excerpt("description").alias("excerpt"),
        F.concat_ws(", ", "municipality", "department").alias("location"),
        "project_type",
        format_money("amount").alias("amount_text"),
        "supplier",
        "bid_count",
        "status",
        format_date("awarded_at").alias("awarded_text"),
    )


def unmatched_departments(df: DataFrame, gazetteer: DataFrame, fold_accents: bool = False) -> DataFrame:
    """Department spellings the gazetteer does not know, with what lands on the fallback.

    Rows are grouped per department first, so only one row per spelling
    meets the gazetteer; the share's denominator is a scalar subquery over
    those grouped rows.
    """
    per_dept = df.where(F.col("department").isNotNull()).groupBy("department").agg(
        F.count(F.lit(1)).alias("n_tenders"),
        total_amount().alias("total_amount"),
    )
    keyed = per_dept.withColumn("_dept_key", department_key("department", fold_accents))
    flagged = keyed.join(
        _points(gazetteer, fold_accents).select("_dept_key", F.lit(True).alias("_known")),
        "_dept_key",
        "left",
    )
    grand = per_dept.agg(F.sum("total_amount").cast("double")).scalar()
    return (
        flagged.withColumn("share", F.try_divide(F.col("total_amount").cast("double"), grand))
        .where(F.col("_known").isNull())
        .select("department", "n_tenders", "total_amount", "share")
        .orderBy(F.desc("total_amount"), "department")
    )
