"""Lose rate by level: failures per level start.

Starts and failures are counted independently - rows named exactly
'level_started' and 'level_failed', repeats included - so a rate can exceed 1
and is never clamped. Completions play no part, level 0 is kept and a NULL
level forms its own group. Groups with no start are dropped.

Scale: only start and failure rows are read (the event filter reaches the
Parquet scan), and they are first reduced to one row per (player, level)
with map-side partial aggregation. A single very active player - one test
device sends a tenth of all rows - therefore shrinks to a few hundred rows
before the join with ``devices``, and the join never sees the skew. The join
strategy is left to Catalyst and AQE: ``devices`` grows with the player base,
so it is broadcast only when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.columns import (
    LEVEL_COMPLETED,
    LEVEL_FAILED,
    LEVEL_STARTED,
    event_is,
    normalized_country,
    percent,
    ratio,
)


def _attempt_events(events: DataFrame, min_level: int | None) -> DataFrame:
    rows = events.where(F.col("event").isin(LEVEL_STARTED, LEVEL_FAILED))
    if min_level is not None:
        rows = rows.where(F.col("level") >= F.lit(min_level))
    return rows


def with_lose_rate(grouped: DataFrame, keys: list[str]) -> DataFrame:
    """Drop groups without a start and add the unclamped rate and its rounded percent."""
    return grouped.where(F.col("level_starts") > 0).select(
        *keys,
        "level_starts",
        "level_fails",
        ratio("level_fails", "level_starts").alias("lose_rate"),
        percent("level_fails", "level_starts").alias("lose_rate_percent"),
    )


def attempts_per_player(events: DataFrame, min_level: int | None = None) -> DataFrame:
    """Starts and failures per (device_id, level): the pre-aggregate every level metric joins."""
    return (
        _attempt_events(events, min_level)
        .groupBy("device_id", "level")
        .agg(
            F.count_if(event_is(LEVEL_STARTED)).alias("starts"),
            F.count_if(event_is(LEVEL_FAILED)).alias("fails"),
        )
    )


def with_country(per_player: DataFrame, devices: DataFrame) -> DataFrame:
    """Attach the normalised country of each player; players without a row get 'Unknown'."""
    joined = per_player.join(devices.select("device_id", "country"), "device_id", "left")
    return joined.withColumn("country", normalized_country("country"))


def lose_rate_by_level(events: DataFrame, devices: DataFrame, min_level: int | None = None) -> DataFrame:
    """Lose rate per (level, normalised country).

    ``min_level=1`` keeps real levels only (level 0 and NULL dropped); the
    filter is applied before any aggregation and reaches the scan.
    """
    per_player = with_country(attempts_per_player(events, min_level), devices)
    grouped = per_player.groupBy("level", "country").agg(
        F.sum("starts").cast("long").alias("level_starts"),
        F.sum("fails").cast("long").alias("level_fails"),
    )
    return with_lose_rate(grouped, ["level", "country"])


def lose_rate_by_level_pooled(events: DataFrame, min_level: int | None = None) -> DataFrame:
    """Lose rate per level over all players and countries; needs no join."""
    grouped = (
        _attempt_events(events, min_level)
        .groupBy("level")
        .agg(
            F.count_if(event_is(LEVEL_STARTED)).alias("level_starts"),
            F.count_if(event_is(LEVEL_FAILED)).alias("level_fails"),
        )
    )
    return with_lose_rate(grouped, ["level"])


def level_time_spent(events: DataFrame) -> DataFrame:
    """Seconds spent per attempt on each level, from ``param1`` of completions and failures.

    Every positive duration counts; NULL, zero, negative and non-finite values
    are counted in ``invalid_rows``. The medians, of whole seconds, resist the
    extreme values that sway the means. A NULL level is its own row.
    """
    sec = F.col("param1")
    valid = sec.isNotNull() & (sec > 0) & (sec < F.lit(float("inf")))

    def median(condition: Column) -> Column:
        return F.percentile(F.when(condition, F.floor(sec)), 0.5)

    done, failed = event_is(LEVEL_COMPLETED), event_is(LEVEL_FAILED)
    rows = events.where(F.col("event").isin(LEVEL_COMPLETED, LEVEL_FAILED))
    return rows.groupBy("level").agg(
        F.count_if(done & valid).alias("completions"),
        F.avg(F.when(done & valid, sec)).alias("avg_complete_sec"),
        median(done & valid).alias("median_complete_sec"),
        F.count_if(failed & valid).alias("fails"),
        F.avg(F.when(failed & valid, sec)).alias("avg_fail_sec"),
        median(failed & valid).alias("median_fail_sec"),
        F.count_if(~valid).alias("invalid_rows"),
    )
