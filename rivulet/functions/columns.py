"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation, and none depends on
the session time zone: dates and truncations are computed on the UTC epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A full RFC 3339 date-time: date, 'T', time, optional fraction, then 'Z' or a numeric offset.
RFC3339_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})\z"
# The usual form, in UTC and with no more digits than a timestamp pattern takes; a cast reads it as the patterns do, but faster.
PLAIN_DATE_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"
# A full date: four-digit year, month and day.
RFC3339_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_truncate(ts: Column | str, seconds: int) -> Column:
    """A timestamp cut down to an epoch-aligned multiple of ``seconds``."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / step) * step)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / 1_000_000.0


def is_blank(c: Column | str) -> Column:
    """True for a string made only of Unicode white space (the empty string included); null for null."""
    return col(c).rlike(r"^[\p{IsWhite_Space}\p{javaWhitespace}\p{Z}]*\z")


def not_blank(c: Column | str) -> Column:
    return col(c).isNotNull() & ~is_blank(c)


def parse_rfc3339(s: Column | str) -> Column:
    """A full RFC 3339 date-time string as a UTC instant; null for anything else, '2026' included."""
    s = col(s)
    norm = F.upper(s)
    return F.when(s.rlike(PLAIN_DATE_TIME), s.try_cast("timestamp")).when(
        s.rlike(RFC3339_DATE_TIME),
        F.coalesce(
            F.try_to_timestamp(norm, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")),
            F.try_to_timestamp(norm, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X")),
        ),
    )


def parse_rfc3339_date(s: Column | str) -> Column:
    """A full date string as a date; null for an impossible date such as 2026-02-30."""
    s = col(s)
    return F.when(s.rlike(RFC3339_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, where null equals only null."""
    return ~a.eqNullSafe(b)


def sorted_names(*checks: tuple[str, Column]) -> Column:
    """The sorted array of rule names whose condition is true; an unknown (null) condition does not fire."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when the divisor is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def let(value: Column, body) -> Column:
    """Evaluates ``value`` once and passes it to ``body`` as a lambda variable.

    References to the variable inside ``body`` are plain lookups, so an expensive value (a parsed JSON
    document, a struct of its members) is computed once per row no matter how often it is used, and the
    optimizer cannot copy it into pushed-down filters.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
