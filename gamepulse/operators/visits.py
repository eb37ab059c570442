"""Audit of the client's session ids against real pauses in play.

Rows of one player within the same ten minutes always belong to one visit, so the
log is first reduced to one row per player, ten minutes and session. What is left
of even the most active player is small enough to be put in order by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A visit ends when a player pauses for so long.
PAUSE = "30 minutes"
#: Minutes within which rows are joined; must divide an hour and be shorter than a pause.
SLICE_MINUTES = 10


def session_id_audit(events: DataFrame) -> DataFrame:
    """Sessions torn by long pauses, and visits cut into several sessions, per date.

    A visit is a longest run of a player's rows without a pause. A session is
    split if its rows lie in several visits, and a visit is merged if it holds rows
    of several sessions. Both belong to the date of their first ``server_time``.
    """
    part = [F.date_trunc("hour", "server_time").alias("hour"), F.floor(F.minute("server_time") / SLICE_MINUTES).alias("part")]
    times = [F.min("server_time").alias("first"), F.max("server_time").alias("last")]
    slices = events.groupBy("device_id", *part, "session").agg(*times)
    played = slices.groupBy("device_id", "hour", "part").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.collect_list(F.struct("session", F.col("first").alias("since"))).alias("sessions"),
    )
    in_order = Window.partitionBy("device_id").orderBy("first")
    pause = F.col("first") - F.lag("last").over(in_order) >= F.expr(f"INTERVAL {PAUSE}")
    visits = played.withColumn("new", F.coalesce(pause, F.lit(True)).cast("int")).withColumn("visit", F.sum("new").over(in_order))
    rows = visits.select("device_id", "visit", F.inline("sessions"))

    def per_date(key: str, other: str, count: str, mixed: str) -> DataFrame:
        found = rows.groupBy("device_id", key).agg(
            F.min("since").cast("date").alias("start_date"), (F.min(other) != F.max(other)).alias("mixed")
        )
        return found.groupBy("start_date").agg(F.count("*").alias(count), F.count_if("mixed").alias(mixed))

    sessions = per_date("session", "visit", "sessions", "split_sessions")
    both = sessions.join(per_date("visit", "session", "visits", "merged_visits"), "start_date", "full")
    return both.na.fill(0)
