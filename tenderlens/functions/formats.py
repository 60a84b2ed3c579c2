"""Display formats and map sizing of the dashboard, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens.schema import DEFAULT_STATUS_COLOR, STATUS_COLORS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_money(c: Column | str, symbol: str = "Q") -> Column:
    """'Q1,234.50'; negatives read 'Q-1,234.50'; NULL stays NULL."""
    return F.concat(F.lit(symbol), F.format_number(_col(c), 2))


def format_bids(c: Column | str) -> Column:
    """Bid count rounded half-to-even, in digits with no separators or decimals."""
    return F.bround(_col(c), 0).try_cast("long").cast("string")


def excerpt(c: Column | str, n: int = 100) -> Column:
    """First ``n`` characters and '...', added even when nothing was cut."""
    c = _col(c)
    return F.when(c.isNotNull(), F.concat(F.substring(c, 1, n), F.lit("...")))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def _four(c: Column) -> Column:
    return F.lpad(c.cast("string"), 4, "0")


# Texts are built from calendar fields rather than with date_format, which
# would pass a zone-less timestamp through the session time zone (and shift
# times that fall in a daylight-saving gap there).


def format_date(c: Column | str, missing: str = "N/A") -> Column:
    """Day/month/year such as '05/03/2024', or ``missing`` for NULL."""
    c = _col(c)
    text = F.concat(_two(F.dayofmonth(c)), F.lit("/"), _two(F.month(c)), F.lit("/"), _four(F.year(c)))
    return F.coalesce(text, F.lit(missing))


def _clamped_units(c: Column, unit: int, low: int, high: int) -> Column:
    units = F.floor(c / F.lit(unit))
    # least() skips NULLs, so a NULL input must be kept out explicitly.
    clamped = F.greatest(F.lit(low), F.least(units, F.lit(high)))
    return F.when(c.isNotNull(), clamped.cast("long"))


def heat_weight(c: Column | str = "amount", unit: int = 100_000) -> Column:
    """Whole ``unit``s in the amount, clamped to 1..50; NULL for NULL."""
    return _clamped_units(_col(c), unit, 1, 50)


def bubble_radius(c: Column | str = "total_amount", unit: int = 50_000) -> Column:
    """Whole ``unit``s in the total, clamped to 5..40; NULL for NULL."""
    return _clamped_units(_col(c), unit, 5, 40)


def status_color(c: Column | str = "status") -> Column:
    """Marker colour of a status; unknown spellings and NULL are gray."""
    c = _col(c)
    out = None
    for status, color in STATUS_COLORS:
        out = F.when(c == status, color) if out is None else out.when(c == status, color)
    return out.otherwise(DEFAULT_STATUS_COLOR)


def file_stamp(c: Column | str) -> Column:
    """yyyyMMdd, the date stamp of an export name."""
    c = _col(c)
    return F.concat(_four(F.year(c)), _two(F.month(c)), _two(F.dayofmonth(c)))


def footer_stamp(c: Column | str) -> Column:
    """yyyy-MM-dd HH:mm:ss on a 24-hour clock, fractions dropped."""
    c = _col(c)
    return F.concat(
        _four(F.year(c)), F.lit("-"), _two(F.month(c)), F.lit("-"), _two(F.dayofmonth(c)), F.lit(" "),
        _two(F.hour(c)), F.lit(":"), _two(F.minute(c)), F.lit(":"), _two(F.second(c)),
    )


def run_stamps(c: Column | str = "as_of") -> list[Column]:
    """The export-name date stamp and the footer time of a run's reference time.

    The footer shows when the run happened, not how fresh the data is.
    """
    return [file_stamp(c).alias("file_stamp"), footer_stamp(c).alias("updated_at")]
