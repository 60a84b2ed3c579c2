"""Facet filters, the amount range, text search and the located-row filter."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.selection import DEFAULT, Selection, highest_amount, lowest_amount, year_column, years_predicate

# Java regex flags: case-insensitive with Unicode case folding and Unicode
# character classes, so 'petén' matches 'PETÉN' and \d, \w are Unicode-aware.
REGEX_FLAGS = "(?iU)"


def with_award_year(df: DataFrame) -> DataFrame:
    """Add ``award_year`` (the calendar year of the award date) if absent."""
    if "award_year" in df.columns or "awarded_at" not in df.columns:
        return df
    return df.withColumn("award_year", year_column(df.columns))


def _values_predicate(column: str, values: Sequence[str]) -> Column:
    values = list(values)
    return F.col(column).isin(sorted(set(values))) if values else F.lit(False)


def filter_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Rows whose award year is in ``years``; a NULL award date never matches."""
    return df.where(years_predicate(list(years), df.columns))


def filter_regions(df: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Rows whose region equals a listed value exactly."""
    return df.where(_values_predicate("region", regions))


def filter_departments(df: DataFrame, departments: Sequence[str]) -> DataFrame:
    """Rows whose department equals a listed value exactly (case, accents, spaces)."""
    return df.where(_values_predicate("department", departments))


def filter_project_types(df: DataFrame, project_types: Sequence[str]) -> DataFrame:
    """Rows whose project type equals a listed value exactly."""
    return df.where(_values_predicate("project_type", project_types))


def filter_statuses(df: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Rows whose status equals a listed value exactly."""
    return df.where(_values_predicate("status", statuses))


def filter_amount(df: DataFrame, lo, hi) -> DataFrame:
    """Rows with ``lo <= amount <= hi``; NULL amounts never match, ``lo > hi`` keeps nothing."""
    return df.where(F.col("amount").between(lowest_amount(Decimal(str(lo))), highest_amount(Decimal(str(hi)))))


def apply_filters(df: DataFrame, selection: Selection = DEFAULT) -> DataFrame:
    """The *filtered* view: all six filters as one predicate."""
    return selection.apply(df)


def filtered(df: DataFrame) -> DataFrame:
    """The *filtered* view at the default selection.

    Every list facet at "all offered values" and the full amount range
    keep exactly the rows whose award date, region, department, project
    type, status and amount are all non-NULL.
    """
    return DEFAULT.apply(df)


def quote_regex(text: str) -> str:
    """A Java regex that matches ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def search_pattern(pattern: str, regex: bool = True) -> str:
    return REGEX_FLAGS + (pattern if regex else quote_regex(pattern))


def match_predicate(pattern: Column | str) -> Column:
    """Description or tender id contains a match of the (flagged) Java regex.

    A NULL description is no match, but the id may still match.
    """
    p = pattern if isinstance(pattern, Column) else F.lit(pattern)
    desc = F.coalesce(F.regexp_like(F.col("description"), p), F.lit(False))
    ident = F.coalesce(F.regexp_like(F.col("tender_id").cast("string"), p), F.lit(False))
    return desc | ident


def regex_is_valid(pattern: Column) -> Column:
    """True when the text compiles as a Java regular expression."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    return pattern.isNotNull() & compiled.isNotNull()


def validate_search(spark: SparkSession, pattern: str | None, regex: bool = True) -> None:
    """Raise ``ValueError`` early when ``pattern`` is not a valid regular expression."""
    if not pattern or not regex:
        return
    ok = spark.range(1).select(regex_is_valid(F.lit(search_pattern(pattern))).alias("ok")).first()
    if not ok["ok"]:
        raise ValueError(f"invalid search pattern: {pattern!r}")


def search(df: DataFrame, pattern: str | None, regex: bool = True) -> DataFrame:
    """The *searched* view: case-insensitive, unanchored match on description or id.

    An empty or missing pattern keeps every row and adds no predicate.
    With ``regex=False`` the pattern is matched literally.
    """
    if not pattern:
        return df
    return df.where(match_predicate(search_pattern(pattern, regex)))


def drop_unlocated(df: DataFrame) -> DataFrame:
    """Rows that received coordinates."""
    return df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
