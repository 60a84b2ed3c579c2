"""The dashboard selection: five list facets, an amount range and a search.

A ``Selection`` is turned into one Spark predicate, so all six filters run
as a single ``Filter`` that Catalyst can push into the Parquet scan. An
unset list (``None``) means "every value the facet offers", which keeps
exactly the rows whose value is non-NULL; an empty list keeps nothing.
With ``keep_nulls=True`` an unset filter keeps every row instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.cleaning import award_year, timestamp_literal
from tenderlens.schema import AMOUNT_TYPE, FACETS


def year_column(columns: Iterable[str]) -> Column:
    """The award year: the stored ``award_year`` column if present, else derived."""
    return F.col("award_year") if "award_year" in set(columns) else award_year("awarded_at")


def _year_ranges(years: Sequence[int]) -> list[tuple[int, int]]:
    """Merge years into inclusive runs, e.g. [2019, 2020, 2022] -> [(2019, 2020), (2022, 2022)]."""
    runs: list[tuple[int, int]] = []
    for y in sorted(set(int(y) for y in years)):
        if runs and runs[-1][1] == y - 1:
            runs[-1] = (runs[-1][0], y)
        else:
            runs.append((y, y))
    return runs


def years_predicate(years: Sequence[int], columns: Iterable[str]) -> Column:
    """Award year in ``years``.

    On a stored ``award_year`` column this is an ``IN`` list, which prunes
    partitions. On the raw award date it becomes ranges of that date, which
    Parquet can skip row groups on, where ``year(awarded_at) IN (...)`` cannot.
    """
    if not years:
        return F.lit(False)
    if "award_year" in set(columns):
        return F.col("award_year").isin(sorted(set(int(y) for y in years)))
    awarded = F.col("awarded_at")
    out = None
    for lo, hi in _year_ranges(years):
        cond = awarded >= timestamp_literal(dt.date(lo, 1, 1))
        if hi < dt.MAXYEAR:
            cond = cond & (awarded < timestamp_literal(dt.date(hi + 1, 1, 1)))
        out = cond if out is None else (out | cond)
    return out


CENT = Decimal("0.01")


def lowest_amount(bound: Decimal) -> Column:
    """The smallest whole-cent amount not below ``bound``, in the amounts' own type, which the scan can use."""
    return F.lit(bound.quantize(CENT, ROUND_CEILING)).cast(AMOUNT_TYPE)


def highest_amount(bound: Decimal) -> Column:
    """The largest whole-cent amount not above ``bound``."""
    return F.lit(bound.quantize(CENT, ROUND_FLOOR)).cast(AMOUNT_TYPE)


def _as_tuple(values):
    if values is None:
        return None
    if isinstance(values, (str, bytes)):
        raise TypeError("a facet choice must be a list of values, not a single string")
    return tuple(values)


@dataclass(frozen=True)
class Selection:
    """One dashboard selection.

    ``years`` .. ``statuses`` are the chosen values of the five facets in
    cascade order; matching is exact (case, accents and spaces matter).
    ``amount_min``/``amount_max`` bound the amount, both ends included; an
    unset end is open but a NULL amount never passes unless ``keep_nulls``
    is set and no bound is given. ``search`` is applied separately, after
    the indicators, by ``operators.filters.search``.
    """

    years: tuple[int, ...] | None = None
    regions: tuple[str, ...] | None = None
    departments: tuple[str, ...] | None = None
    project_types: tuple[str, ...] | None = None
    statuses: tuple[str, ...] | None = None
    amount_min: Decimal | None = None
    amount_max: Decimal | None = None
    search: str | None = None
    keep_nulls: bool = False

    def __post_init__(self) -> None:
        for name in ("years", "regions", "departments", "project_types", "statuses"):
            object.__setattr__(self, name, _as_tuple(getattr(self, name)))
        for name in ("amount_min", "amount_max"):
            v = getattr(self, name)
            if v is not None and not isinstance(v, Decimal):
                object.__setattr__(self, name, Decimal(str(v)))

    @classmethod
    def from_row(cls, row, keep_nulls: bool = False) -> "Selection":
        """Build a selection from a saved-view row (or any mapping with the same keys)."""
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        names = {f.name for f in fields(cls)} - {"keep_nulls"}
        return cls(**{k: d.get(k) for k in names}, keep_nulls=keep_nulls)

    def choice(self, facet: str):
        """The chosen values of a facet ('year', 'region', ...), None when unset."""
        return {
            "year": self.years,
            "region": self.regions,
            "department": self.departments,
            "project_type": self.project_types,
            "status": self.statuses,
        }[facet]

    def facet_predicate(self, facet: str, columns: Iterable[str]) -> Column:
        """Predicate of one list facet."""
        columns = list(columns)
        chosen = self.choice(facet)
        column = dict(FACETS)[facet]
        value = year_column(columns) if facet == "year" else F.col(column)
        if chosen is None:
            return F.lit(True) if self.keep_nulls else value.isNotNull()
        if facet == "year":
            return years_predicate(chosen, columns)
        if not chosen:
            return F.lit(False)
        return value.isin(sorted(set(chosen)))

    def list_predicate(self, columns: Iterable[str], upto: int = len(FACETS)) -> Column:
        """Conjunction of the first ``upto`` list facets in cascade order."""
        columns = list(columns)
        out = F.lit(True)
        for facet, _ in FACETS[:upto]:
            out = out & self.facet_predicate(facet, columns)
        return out

    def amount_predicate(self) -> Column:
        """Amount within the range, both ends included."""
        amount = F.col("amount")
        if self.keep_nulls and self.amount_min is None and self.amount_max is None:
            return F.lit(True)
        out = amount.isNotNull()
        if self.amount_min is not None:
            out = out & (amount >= lowest_amount(self.amount_min))
        if self.amount_max is not None:
            out = out & (amount <= highest_amount(self.amount_max))
        return out

    def predicate(self, columns: Iterable[str]) -> Column:
        """All six filters as one predicate; the result does not depend on their order."""
        columns = list(columns)
        return self.list_predicate(columns) & self.amount_predicate()

    def apply(self, df: DataFrame) -> DataFrame:
        """The filtered view of ``df`` under this selection."""
        return df.where(self.predicate(df.columns))


DEFAULT = Selection()
