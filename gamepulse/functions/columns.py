"""Column expressions shared by every metric.

Each helper returns a ``Column`` made of built-in Spark SQL functions, so it is
evaluated inside whole-stage code generation and never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The value that stands for a missing country on the dashboard.
UNKNOWN_COUNTRY = "Unknown"

# The four event names the client sends; matching is exact (case and spaces count).
APP_START = "app_start"
LEVEL_STARTED = "level_started"
LEVEL_COMPLETED = "level_completed"
LEVEL_FAILED = "level_failed"
KNOWN_EVENTS = (APP_START, LEVEL_STARTED, LEVEL_COMPLETED, LEVEL_FAILED)

# Characters removed when a country is compared with the placeholder value.
COUNTRY_STRIP_CHARS = " \t\r\n"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_country(c: str | Column = "country") -> Column:
    """The country as the marts show it: NULL or empty becomes 'Unknown'.

    Nothing else changes - no trimming and no case folding - so 'US', 'us' and
    ' US' stay separate. Apply it after any join, so that players without a
    ``devices`` row (a NULL from the outer join) also land in 'Unknown'.
    """
    c = as_column(c)
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(UNKNOWN_COUNTRY))


def is_missing_country(c: str | Column = "country") -> Column:
    """True when the raw country is NULL or exactly empty (a lone space is not missing)."""
    return F.coalesce(as_column(c), F.lit("")) == F.lit("")


def is_placeholder_country(c: str | Column = "country") -> Column:
    """True when the country equals 'Unknown' once spaces, tabs and line breaks are stripped."""
    stripped = F.btrim(as_column(c), F.lit(COUNTRY_STRIP_CHARS))
    return F.coalesce(stripped == F.lit(UNKNOWN_COUNTRY), F.lit(False))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL instead of an error when dividing by zero."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator).cast("double"))


def round_percent(r: str | Column) -> Column:
    """A ratio as a percent rounded to 2 decimals, exact halves to even.

    The ratio is multiplied by 100, then scaled by 100 again and rounded to the
    nearest integer with ties to even (``rint``), then scaled back: 1/32 gives
    3.12 and 1/8 gives 12.5. ``F.round`` would round ties up instead. Whether a
    value is a half is decided on the scaled double: 1/4000 is 2.5 hundredths of a
    percent and gives 0.02, though the double nearest 0.025 lies just above it.
    """
    return F.rint(as_column(r) * F.lit(100) * F.lit(100)) / F.lit(100)


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    return round_percent(ratio(numerator, denominator))


def hundredths(p: str | Column) -> Column:
    """A 2-decimal percent as an exact integer number of hundredths."""
    return F.rint(as_column(p) * F.lit(100)).cast("long")


def exact_mean_of_percents(p: str | Column, condition: Column | None = None) -> Column:
    """Aggregate: mean of 2-decimal percents taken exactly on hundredths.

    Summing integers makes the mean independent of the order in which rows
    reach the aggregate, so equal inputs always give equal means (and equal
    ranks). Rows failing ``condition`` are ignored; NULL when no row counts.
    """
    h = hundredths(p)
    if condition is not None:
        h = F.when(condition, h)
    return F.try_divide(F.sum(h), F.count(h)) / F.lit(100)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole-second boundaries crossed from ``start`` to ``end``.

    The whole-second part of ``end`` minus that of ``start``: 00.9 s to 10.1 s
    is 10. On TIMESTAMP_NTZ values the difference ignores the session time
    zone, so a daylight-saving change does not distort it.
    """
    return F.unix_timestamp(as_column(end)) - F.unix_timestamp(as_column(start))


def week_start(d: str | Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(as_column(d), "week")


def active_on_day(day: int, dates: str = "dates", first_date: str = "first_date") -> Column:
    """True when the activity calendar holds exactly ``first_date + day``.

    A NULL array, an empty one, or a miss in an array holding a NULL element is
    false rather than NULL, so the flag can be counted or summed directly.
    """
    hit = F.array_contains(F.col(dates), F.date_add(F.col(first_date), day))
    return F.coalesce(hit, F.lit(False))


def event_is(name: str, event: str = "event") -> Column:
    """Exact, byte-for-byte match of the raw event name."""
    return F.coalesce(F.col(event) == F.lit(name), F.lit(False))
