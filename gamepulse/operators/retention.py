"""Cohort retention from the player table.

A cohort is the players sharing an install date (``first_date``) and a
normalised country. A player is retained on day N when the activity calendar
``dates`` holds exactly ``first_date + N``: a visit on day 8 does not count for
day 7. Nothing checks whether a cohort is old enough to have reached day N, so
young cohorts report 0 retained players - which lowers the most recent weeks
(``quality.cohort_maturity_audit`` flags them).

Every operator here is a single aggregation over ``devices`` with conditional
counts: partial aggregation runs map-side, so only one small row per cohort
and task crosses the shuffle, however skewed the countries are. The calendar
array is searched in place and never exploded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.columns import (
    UNKNOWN_COUNTRY,
    active_on_day,
    normalized_country,
    percent,
    ratio,
    week_start,
)

DEFAULT_DAYS = (1, 7)


def _retention_measures(days: Sequence[int]) -> list[Column]:
    return [F.count(F.lit(1)).alias("installs")] + [
        F.count_if(active_on_day(d)).alias(f"retained_d{d}") for d in days
    ]


def _with_rates(df: DataFrame, keys: Sequence[str], days: Sequence[int], with_ratio: bool = True) -> DataFrame:
    cols = [F.col(k) for k in keys] + [F.col("installs")] + [F.col(f"retained_d{d}") for d in days]
    if with_ratio:
        cols += [ratio(f"retained_d{d}", "installs").alias(f"retention_d{d}") for d in days]
    cols += [percent(f"retained_d{d}", "installs").alias(f"retention_d{d}_percent") for d in days]
    return df.select(*cols)


def cohort_retention(devices: DataFrame, days: Sequence[int] = DEFAULT_DAYS) -> DataFrame:
    """Exact-day retention of every (install date, country) cohort.

    Columns: first_date, country, installs, retained_d{N}..., retention_d{N}...
    (ratios), retention_d{N}_percent... (2 decimals, halves to even). Grouping
    is on the normalised country expression, so NULL and empty countries share
    one 'Unknown' row with any raw 'Unknown'.
    """
    agg = devices.groupBy(F.col("first_date"), normalized_country().alias("country")).agg(*_retention_measures(days))
    return _with_rates(agg, ("first_date", "country"), days)


def retention_by_country_pooled(devices: DataFrame, days: Sequence[int] = DEFAULT_DAYS) -> DataFrame:
    """Retention per normalised country, pooled over all install dates."""
    agg = devices.groupBy(normalized_country().alias("country")).agg(*_retention_measures(days))
    return _with_rates(agg, ("country",), days, with_ratio=False)


def weekly_retention_weighted(devices: DataFrame, days: Sequence[int] = DEFAULT_DAYS) -> DataFrame:
    """Pooled retention of all players installed in each Monday-based week.

    Equal to summing ``cohort_retention`` counts per week, but computed in one
    aggregation straight from the player table.
    """
    agg = devices.groupBy(week_start("first_date").alias("week_start")).agg(*_retention_measures(days))
    return _with_rates(agg, ("week_start",), days, with_ratio=False)


#: Days that one 64-bit mask holds.
MASK_DAYS = 62


def _day_mask(before: int) -> Column:
    """Bit d of the result is set when the calendar holds first_date + before + d (1 <= d <= MASK_DAYS)."""
    def offset(d: Column) -> Column:
        return F.datediff(d, F.col("first_date")) - before

    return F.aggregate(
        F.coalesce(F.col("dates"), F.array().cast("array<date>")),
        F.lit(0).cast("long"),
        lambda acc, d: F.when(
            d.isNotNull() & offset(d).between(1, MASK_DAYS),
            acc.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), offset(d))),
        ).otherwise(acc),
    )


def retention_curve(devices: DataFrame, max_day: int = 30) -> DataFrame:
    """Exact-day retention for each day 1..max_day of every cohort.

    One row per (first_date, country, day); days a cohort has not reached
    report 0. Each player's calendar is folded into bit masks of 62 days, the
    cohort aggregation counts each bit, and ``unpivot`` turns the per-day
    columns into rows - the calendar is never exploded.
    """
    if max_day < 1:
        raise ValueError("max_day must be at least 1")
    masks = [_day_mask(before).alias(f"mask{before}") for before in range(0, max_day, MASK_DAYS)]
    masked = devices.select("first_date", normalized_country().alias("country"), *masks)

    def bit(d: int) -> Column:
        before = (d - 1) // MASK_DAYS * MASK_DAYS
        return F.shiftright(F.col(f"mask{before}"), d - before).bitwiseAND(F.lit(1)) == 1

    agg = masked.groupBy("first_date", "country").agg(
        F.count(F.lit(1)).alias("installs"),
        *[F.count_if(bit(d)).alias(str(d)) for d in range(1, max_day + 1)],
    )
    long = agg.unpivot(
        ["first_date", "country", "installs"],
        [str(d) for d in range(1, max_day + 1)],
        "day",
        "retained",
    )
    return long.select(
        "first_date",
        "country",
        F.col("day").cast("int").alias("day"),
        "installs",
        F.col("retained").cast("long").alias("retained"),
        percent("retained", "installs").alias("retention_percent"),
    )


def cohort_members(
    devices: DataFrame,
    first_date: date | str,
    country: str,
    days: Sequence[int] = DEFAULT_DAYS,
) -> DataFrame:
    """Every player of one cohort with the calendar and a retained flag per day.

    ``country`` is compared with the normalised country, so 'Unknown' selects
    NULL, empty and raw 'Unknown' players. For any other value the raw column
    is also filtered, which is equivalent and lets Parquet skip row groups.
    """
    day = F.lit(str(first_date)).cast("date")
    cond = (F.col("first_date") == day) & (normalized_country() == F.lit(country))
    if country not in ("", UNKNOWN_COUNTRY):
        cond = cond & (F.col("country") == F.lit(country))
    return devices.where(cond).select(
        "device_id", "dates", *[active_on_day(d).alias(f"retained_d{d}") for d in days]
    )
