"""Strict conversion of landed text fields, and UTC time buckets.

Landed values arrive as text.  A value is valid only when, after surrounding
white space is dropped, it matches the grammar of its type:

* timestamp: ``YYYY-MM-DD HH:MM:SS`` with an optional fraction, a space or ``T``
  between date and time, naming a real calendar time, read as UTC;
* integer: an optional sign and ASCII digits within the 32-bit signed range;
* double: a decimal number with optional fraction and exponent, or ``NaN``,
  ``inf`` or ``Infinity`` in any letter case.

Spark's own casts are more lenient (``'1.5d'`` and ``'0x1p3'`` cast to double,
``'2022'`` to a timestamp), so each conversion is a grammar check followed by a
``try_cast``.  Both run inside whole-stage code generation; no Python is
involved per row.

Time buckets are computed from epoch microseconds so that they are UTC
buckets whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters dropped around a landed value before it is checked.
WHITESPACE = " \t\n\r\f\u000b"

# Grammar of each landed type, as Java regular expressions.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"
DOUBLE_PATTERN = r"(?i)^([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?)$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: Column | str) -> Column:
    """The value with surrounding white space removed."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_timestamp_utc(c: Column | str) -> Column:
    """Timestamp read as UTC, or NULL when the text is not a valid date-time.

    The zone designator is appended so the instant does not depend on the
    session time zone; impossible calendar times (Feb 30, 24:00) give NULL.
    """
    s = stripped(c)
    return F.when(s.rlike(TIMESTAMP_PATTERN), F.concat(s, F.lit("Z")).try_cast("timestamp"))


def parse_int(c: Column | str) -> Column:
    """32-bit integer, or NULL when the text is not a plain signed integer in range."""
    s = stripped(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """Double, or NULL when the text is not a decimal number, NaN or infinity."""
    s = stripped(c)
    return F.when(s.rlike(DOUBLE_PATTERN), s.try_cast("double"))


PARSERS = {
    "timestamp": parse_timestamp_utc,
    "int": parse_int,
    "double": parse_double,
}


def convert(c: Column | str, type_name: str) -> Column:
    """Convert a text column to ``type_name`` under the strict grammar."""
    try:
        parser = PARSERS[type_name]
    except KeyError as exc:
        raise ValueError(f"no strict conversion to {type_name!r}") from exc
    return parser(c)


def is_finite(c: Column | str) -> Column:
    """True for a number that is neither NaN nor infinite; NULL stays NULL."""
    x = _col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _whole(micros: Column, unit: int) -> Column:
    """How many whole units fit, rounded down; exact for every instant, as doubles are not."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(_whole(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC clock hour holding an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date (``dayofweek`` is 1 for Sunday)."""
    day = _col(d)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def date_start_utc(d: Column | str) -> Column:
    """Instant at which a date begins in UTC."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * MICROS_PER_DAY)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, fractions kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / MICROS_PER_SECOND
