"""How many players are in the game at the same moment.

A player is playing while any of their sessions lasts. Overlapping sessions of a
player are joined first, so that nobody counts twice. Every stretch of play is one
player more from its start and one less right after its end. The running sum of
these changes is formed within minutes, on top of the total of all earlier minutes
of the date, so no task has to put a whole day of all players in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.columns import normalized_country
from gamepulse.operators.sessions import is_valid_duration, session_spans


def stretches_of_play(events: DataFrame) -> DataFrame:
    """(device_id, since, until): times covered by a player's valid sessions, both ends included."""
    in_order = Window.partitionBy("device_id").orderBy("session_start", "session_end")
    spans = session_spans(events).where(is_valid_duration())
    earlier_end = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("session_start") > earlier_end, F.lit(True)).cast("int")
    numbered = spans.withColumn("new", new).withColumn("stretch", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("device_id", "stretch").agg(
        F.min("session_start").alias("since"), F.max("session_end").alias("until")
    ).drop("stretch")


def peak_concurrent_players(events: DataFrame, devices: DataFrame) -> DataFrame:
    """The most players playing at one instant of each date, per country and in all, and when that first was.

    Rows with a NULL country are for all countries together. Play across midnight
    counts on both dates.
    """
    played = stretches_of_play(events).join(devices.select("device_id", "country"), "device_id", "left")
    dates = F.explode(F.sequence(F.col("since").cast("date"), F.col("until").cast("date"))).alias("play_date")
    daily = played.select(dates, "since", "until", F.explode(F.array(normalized_country(), F.lit(None))).alias("country"))
    midnight = F.col("play_date").cast("timestamp_ntz")
    after = F.col("until") + F.expr("INTERVAL '0.000001' SECOND")
    changes = F.array(
        F.struct(F.greatest("since", midnight).alias("at"), F.lit(1).alias("by")),
        F.struct(after.alias("at"), F.lit(-1).alias("by")),
    )
    key = ["play_date", "country"]
    moments = daily.select(*key, F.inline(changes)).where(F.col("at").cast("date") == F.col("play_date"))
    moments = moments.groupBy(*key, "at").agg(F.sum("by").alias("by")).withColumn("minute", F.date_trunc("minute", "at"))
    minutes = moments.groupBy(*key, "minute").agg(F.sum("by").alias("total"))
    earlier = Window.partitionBy(*key).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select(
        *[F.col(c).alias(f"_{c}") for c in (*key, "minute")], F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*key, "minute")]
    in_minute = Window.partitionBy(*key, "minute").orderBy("at")
    playing = moments.withColumn("so_far", F.sum("by").over(in_minute)).join(minutes, same).select(
        *key, "at", (F.col("before") + F.col("so_far")).alias("players")
    )
    best = playing.groupBy(*key).agg(F.min(F.struct((-F.col("players")).alias("n"), "at")).alias("best"))
    return best.select(*key, (-F.col("best.n")).alias("peak_players"), F.col("best.at").alias("peak_at"))
