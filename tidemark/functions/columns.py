"""Typing, date and rounding expressions.

Each helper returns a ``Column`` made only of built-in functions so it stays
inside whole-stage code generation. None of them depends on the session time
zone: times are parsed with an explicit offset and dates are taken from epoch
microseconds.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with optional fraction and optional offset.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
# A plain decimal number with optional exponent; no words such as NaN.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_timestamp(text: Column | str) -> Column:
    """Parse ISO-8601 text into a timestamp; a time without offset is UTC.

    Anything that is not a well-formed, real date and time becomes null.
    """
    s = _col(text)
    # In text of this pattern only an offset has its sign six characters from the end.
    has_zone = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def _decimal_double(text: Column | str) -> Column:
    """Decimal text as a double, infinite where it is too large; junk is null."""
    s = _col(text)
    return F.when(s.rlike(DECIMAL_NUMBER_PATTERN), s.try_cast("double"))


def finite_double(text: Column | str) -> Column:
    """Decimal text as a double; junk, NaN, infinities and overflow are null."""
    # Infinity is the greatest but for NaN. Each mention of the number parses it again, and the JVM leaves long code uncompiled.
    d = _decimal_double(text)
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def truncated_int(text: Column | str) -> Column:
    """Decimal text truncated toward zero into a 32-bit int, else null."""
    return _decimal_double(text).try_cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def minutes_between(start: Column | str, end: Column) -> Column:
    """Whole minutes elapsed from ``start`` to ``end``, truncated."""
    delta = F.unix_micros(end) - F.unix_micros(_col(start))
    return (delta / F.lit(MICROS_PER_MINUTE)).cast("long")


def file_stem(path: Column | str) -> Column:
    """File name without folders and without a trailing '.jsonl'."""
    name = F.substring_index(_col(path), "/", -1)
    return F.regexp_replace(name, r"\.jsonl\z", "")


batch_id_of = file_stem


def half_up_mean(total: Column, n: Column) -> Column:
    """``total / n`` rounded half away from zero to 2 places, as a double.

    ``total`` is an exact decimal sum, so the quotient is rounded once, from
    the exact value, by integral division of decimals. Means too large for a
    long number of cents fall back to rounding a double quotient.
    """
    cents = F.call_function("div", F.abs(total) * F.lit(200) + n, n * F.lit(2))
    exact = F.signum(total) * cents / F.lit(100.0)
    fits = F.abs(total).cast("double") / n < F.lit(1e15)
    approx = F.round(total.cast("double") / n, 2)
    return F.when(n > 0, F.when(fits, exact).otherwise(approx))


def half_up_round(total: Column) -> Column:
    """An exact decimal rounded half away from zero to 2 places, as a double."""
    return F.round(total, 2).cast("double")


def lit_timestamp(value: datetime | Column) -> Column:
    """A timestamp literal for a Python datetime; naive values are UTC. A column stays as it is."""
    if isinstance(value, Column):
        return value
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")
