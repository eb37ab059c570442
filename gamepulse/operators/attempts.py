"""Attempts at levels, rebuilt from the raw log.

The client sends a start and then an outcome, but either can be missing, and
retries repeat rows. Exact repeats are dropped first. The rows of one player,
session and level then lie in one task, which sees them in order; a very active
player's many sessions and levels are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.columns import LEVEL_COMPLETED, LEVEL_FAILED, LEVEL_STARTED, normalized_country

#: Order of rows at equal times: an outcome belongs to an earlier start.
AT_EQUAL_TIMES = (LEVEL_COMPLETED, LEVEL_FAILED, LEVEL_STARTED)


def _distinct_rows(events: DataFrame, names: tuple[str, ...], keys: list[str]) -> DataFrame:
    """Rows of these names with a level, wholly equal ones once, laid out by ``keys`` in a single shuffle."""
    rows = events.where(F.col("event").isin(*names) & F.col("level").isNotNull())
    return rows.repartition(*keys).dropDuplicates()


def level_attempts(events: DataFrame) -> DataFrame:
    """Every attempt at a level with its start, end and result.

    A start and an outcome directly after it, in the same session and level, are
    one attempt. A start followed by another start or by nothing was 'abandoned'
    and has no ``ended_at``; an outcome without a start has no ``started_at``.
    """
    keys = ["device_id", "session", "level"]
    place = F.array_position(F.array(*map(F.lit, AT_EQUAL_TIMES)), F.col("event"))
    in_order = Window.partitionBy(*keys).orderBy("server_time", place)
    rows = _distinct_rows(events, AT_EQUAL_TIMES, keys).select(
        *keys, "event", "server_time", F.lag("event").over(in_order).alias("before"),
        F.lead("event").over(in_order).alias("after"), F.lead("server_time").over(in_order).alias("after_time"),
    )
    started, finished = F.col("event") == LEVEL_STARTED, F.col("after") != LEVEL_STARTED
    outcome = F.when(started, F.when(finished, F.col("after"))).otherwise(F.col("event"))
    result = F.when(outcome == LEVEL_COMPLETED, "completed").when(outcome == LEVEL_FAILED, "failed").otherwise("abandoned")
    return rows.where(started | F.col("before").isNull() | (F.col("before") != LEVEL_STARTED)).select(
        *keys,
        F.when(started, F.col("server_time")).alias("started_at"),
        F.when(~started, F.col("server_time")).when(finished, F.col("after_time")).alias("ended_at"),
        result.alias("result"),
    )


def level_tries_to_complete(events: DataFrame, devices: DataFrame) -> DataFrame:
    """How many tries players need until they first complete a level, per level and country.

    A player's tries are the failures before the first completion, in any session,
    and the completion itself. Players who never completed the level count in
    ``players`` only.
    """
    keys = ["device_id", "level"]
    completed = F.when(F.col("event") == LEVEL_COMPLETED, F.col("server_time"))
    rows = _distinct_rows(events, (LEVEL_COMPLETED, LEVEL_FAILED), keys).withColumn(
        "first", F.min(completed).over(Window.partitionBy(*keys))
    )
    before = (F.col("event") == LEVEL_FAILED) & (F.col("server_time") < F.col("first"))
    tries = rows.groupBy(*keys).agg(F.when(F.max("first").isNotNull(), F.count_if(before) + 1).alias("tries"))
    joined = tries.join(devices.select("device_id", "country"), "device_id", "left")
    return joined.groupBy("level", normalized_country().alias("country")).agg(
        F.count("*").alias("players"), F.count("tries").alias("completed_players"),
        F.count_if(F.col("tries") == 1).alias("first_try_players"),
        F.avg("tries").alias("mean_tries"), F.percentile("tries", 0.5).alias("median_tries"),
    )
