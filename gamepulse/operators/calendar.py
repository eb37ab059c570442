"""Activity calendars: rebuild, audit and merge players' active days from the event log.

Events are first reduced to distinct (player, day) pairs. Partial aggregation
removes repeated days before the shuffle, so even a very active player's
calendar is gathered from one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _no_null_dates(arr: Column) -> Column:
    return F.filter(F.coalesce(arr, F.array().cast("array<date>")), lambda d: d.isNotNull())


def event_calendar(events: DataFrame) -> DataFrame:
    """Per player seen in the log: earliest server_date and the ascending distinct server_dates."""
    return events.select("device_id", "server_date").distinct().groupBy("device_id").agg(
        F.min("server_date").alias("first_date"),
        F.array_sort(F.collect_list("server_date")).alias("dates"),
    )


def activity_calendar_from_events(events: DataFrame) -> DataFrame:
    """Install date and active-day calendar of every player in the event log, any event name."""
    cal = event_calendar(events)
    return cal.withColumn("active_days", F.size("dates").cast("long"))


def calendar_consistency_audit(devices: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each stored calendar with the days its player was seen in the event log.

    ``first_date_matches`` is NULL for players without events.
    """
    cal = event_calendar(events).select(
        "device_id", F.col("first_date").alias("_event_first"), F.col("dates").alias("_event_dates")
    )
    j = devices.select("device_id", "first_date", "dates").join(cal, "device_id", "left")
    stored = F.array_distinct(_no_null_dates(F.col("dates")))
    seen = F.coalesce(F.col("_event_dates"), F.array().cast("array<date>"))
    return j.select(
        "device_id",
        F.size(stored).cast("long").alias("table_days"),
        F.size(seen).cast("long").alias("event_days"),
        F.size(F.array_except(seen, stored)).cast("long").alias("only_in_events"),
        F.size(F.array_except(stored, seen)).cast("long").alias("only_in_table"),
        (F.col("first_date") == F.col("_event_first")).alias("first_date_matches"),
    )


def merge_calendars(devices: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert install dates and calendars of the player table from the event log.

    One row per player in either table. ``first_date`` is the earlier of the
    stored value and the first event day; ``dates`` is the sorted union of the
    stored non-NULL dates and the event days; ``country`` is kept as stored
    (NULL for players only in the log). Merging the same events again gives the
    same table, because every step is a set union or a minimum.
    """
    cal = event_calendar(events).select(
        "device_id", F.col("first_date").alias("_event_first"), F.col("dates").alias("_event_dates")
    )
    j = devices.select("device_id", "first_date", "dates", "country").join(cal, "device_id", "full")
    merged_dates = F.array_sort(
        F.array_distinct(
            F.concat(_no_null_dates(F.col("dates")), F.coalesce(F.col("_event_dates"), F.array().cast("array<date>")))
        )
    )
    return j.select(
        "device_id",
        F.least("first_date", "_event_first").alias("first_date"),
        merged_dates.alias("dates"),
        "country",
    )
