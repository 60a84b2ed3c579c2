"""Cleaning and parsing of raw text cells.

Bad values become NULL instead of failing the job, so one dirty cell never
stops a load. Parsing is strict on purpose: a number must be a plain
decimal and a date one of three ISO forms, because a guessed format
silently shifts values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens.schema import AMOUNT_TYPE, NA_TOKENS

# Optional sign, digits with an optional fraction (or a leading point),
# optional exponent; surrounding white space is removed first.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# yyyy-MM-dd, optionally followed by ' HH:mm:ss' or 'THH:mm:ss'.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# An exponent so large that only its sign matters; casting it would build a number of as many digits.
_HUGE_EXPONENT = r"[eE][+-]?0*[1-9][0-9]{4,}$"
_IS_ZERO = r"^[+-]?[0.]*[eE]"

_OUTER_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def null_if_missing(c: Column | str, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """NULL when the cell equals a missing-value token, else the cell unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def normalize_header(c: Column | str) -> Column:
    """Header name as matched across files.

    Outer white space is removed, letters are lower-cased and every inner
    space becomes one underscore. Accents are kept, so 'Región' gives
    'región'.
    """
    return F.replace(F.lower(strip_outer_space(c)), F.lit(" "), F.lit("_"))


def parse_number(c: Column | str) -> Column:
    """Double from a plain decimal text; anything else is NULL.

    Thousands separators, currency signs, words, type suffixes such as
    '1d', 'NaN' and 'inf' are rejected before the cast, since a bare cast
    would accept some of them. Numbers too large for a double are NULL.
    """
    t = strip_outer_space(c)
    number = t.try_cast("double")
    return F.when(t.rlike(PLAIN_DECIMAL) & (F.abs(number) < F.lit(float("inf"))), number)


def parse_amount(c: Column | str, data_type: str = AMOUNT_TYPE) -> Column:
    """Money from a plain decimal text, rounded half-up to cents.

    The text is cast straight to a decimal, never through a double, so
    rounding is exact. Values too large for the type become NULL.
    """
    t = strip_outer_space(c)
    vanishes = t.rlike(r"[eE]-") | t.rlike(_IS_ZERO)
    huge = F.when(vanishes, F.lit(0).cast(data_type))
    return F.when(t.rlike(PLAIN_DECIMAL), F.when(t.rlike(_HUGE_EXPONENT), huge).otherwise(t.try_cast(data_type)))


def parse_timestamp(c: Column | str, fmt: str | None = None) -> Column:
    """Zone-less timestamp from text; unreadable or impossible dates are NULL.

    Without ``fmt`` only yyyy-MM-dd, yyyy-MM-dd HH:mm:ss and
    yyyy-MM-ddTHH:mm:ss are accepted; no other format is guessed. With
    ``fmt`` the text must match that datetime pattern.
    """
    t = strip_outer_space(c)
    if fmt is not None:
        # Read the text as a UTC wall time and rebuild the zone-less value
        # from the instant's microseconds, so the session time zone (and its
        # daylight-saving gaps) never touches the value.
        instant = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(fmt + " Z"))
        micros = F.unix_micros(instant)
        day = F.lit(86_400_000_000)
        days = F.floor(micros / day)
        seconds = ((micros - days * day) / F.lit(1_000_000)).cast("decimal(18,6)")
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return epoch + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), seconds)
    return F.when(t.rlike(ISO_TIMESTAMP), t.try_cast("timestamp_ntz"))


def award_year(awarded_at: Column | str = "awarded_at") -> Column:
    """Calendar year of the award date, NULL when there is none."""
    return F.year(_col(awarded_at)).cast("int")


def timestamp_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal, used for reference times such as as_of."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")
