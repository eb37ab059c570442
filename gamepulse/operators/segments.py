"""Sort players into groups by how they play.

Each player is described by active days, sessions, failures and furthest level, on
a logarithmic scale and in units of the spread over all players. k-means finds the
groups; as it can settle on a poor split, it starts several times and the closest
fit is kept.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.columns import LEVEL_COMPLETED, LEVEL_FAILED, event_is
from gamepulse.sinks import storage

SEGMENTS = 5
STARTS = 6
MEASURES = ("active_days", "sessions", "failures", "furthest_level")


def playing_habits(events: DataFrame) -> DataFrame:
    """(device_id, active_days, sessions, failures, furthest_level), one row per player of the log.

    Events are reduced to one row per player, date and session first, so a very
    active player's distinct counts are taken over few rows.
    """
    reached = F.when(event_is(LEVEL_COMPLETED) & (F.col("level") > 0), F.col("level"))
    parts = events.groupBy("device_id", "server_date", "session").agg(
        F.count_if(event_is(LEVEL_FAILED)).alias("failures"), F.max(reached).alias("furthest_level")
    )
    return parts.groupBy("device_id").agg(
        F.size(F.collect_set("server_date")).cast("long").alias("active_days"),
        F.size(F.collect_set("session")).cast("long").alias("sessions"),
        F.sum("failures").alias("failures"), F.coalesce(F.max("furthest_level"), F.lit(0)).alias("furthest_level"),
    )


def player_segments(events: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Every player's habits and the number of their segment, from 0; the numbers have no order."""
    spark = events.sparkSession
    path = f"{storage.new_run_dir(spark, 'player_segments')}/habits"
    playing_habits(events).write.parquet(path)
    players = spark.read.parquet(path)
    kinds = players.select(*MEASURES).distinct().limit(segments + 1).collect()
    if len(kinds) <= segments:  # every kind of player is a segment of its own
        number = F.lit(0)
        for i, kind in enumerate(kinds):
            number = F.when(F.array(*MEASURES) == F.array(*map(F.lit, kind)), i).otherwise(number)
        return players.withColumn("segment", number)
    logs = {m: F.log1p(F.col(m).cast("double")) for m in MEASURES}
    spread = players.select(*[F.avg(x).alias(f"{m}_mean") for m, x in logs.items()], *[F.stddev_pop(x).alias(f"{m}_dev") for m, x in logs.items()]).first()
    scaled = [((x - spread[f"{m}_mean"]) / (spread[f"{m}_dev"] or 1.0)).alias(f"{m}_scaled") for m, x in logs.items()]
    assembler = VectorAssembler(inputCols=[f"{m}_scaled" for m in MEASURES], outputCol="features")
    table = assembler.transform(players.select("*", *scaled)).select("device_id", *MEASURES, "features")
    fits = [KMeans(k=segments, seed=seed, maxIter=100, tol=1e-6).fit(table) for seed in range(STARTS)]
    best = min(fits, key=lambda fit: (segments - len(fit.clusterCenters()), fit.summary.trainingCost))
    return best.transform(table).select("device_id", *MEASURES, F.col("prediction").alias("segment"))
