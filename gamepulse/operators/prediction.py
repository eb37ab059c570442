"""Chance that a player comes back a week after installing, as known when the install day ends.

A logistic regression learns from players whose seventh day has passed. Its inputs
are the country, the weekday of the install and what the player did up to the end
of that day; later events are never read. A fifth of the players, chosen by a hash
of their id, is held out, so that the predictions can be checked on them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.columns import (
    APP_START,
    LEVEL_COMPLETED,
    LEVEL_FAILED,
    LEVEL_STARTED,
    active_on_day,
    event_is,
    normalized_country,
)

RETURN_DAY = 7
#: One in so many players is held out.
HELD_OUT_ONE_IN = 5
#: Size of the feature vector. Countries are hashed into it, so any number of spellings fits.
FEATURES = 512
#: Pulls coefficients towards zero, so that rare countries stay near the average.
PENALTY = 0.01
MEASURES = ("rows", "starts", "completions", "failures", "visits", "furthest_level", "minutes")


def install_day_activity(devices: DataFrame, events: DataFrame) -> DataFrame:
    """Every player's country, install weekday and activity up to the end of the install day.

    Events are reduced to one row per player and date before they meet the player
    table, so a very active player is joined as a few rows.
    """
    level = F.when(event_is(LEVEL_COMPLETED), F.col("level"))
    seconds = F.when(F.col("param1").between(0, 3600), F.col("param1"))
    daily = events.groupBy("device_id", "server_date").agg(
        F.count("*").alias("rows"), F.count_if(event_is(LEVEL_STARTED)).alias("starts"),
        F.count_if(event_is(LEVEL_COMPLETED)).alias("completions"), F.count_if(event_is(LEVEL_FAILED)).alias("failures"),
        F.count_if(event_is(APP_START)).alias("visits"), F.max(level).alias("furthest_level"), (F.sum(seconds) / 60).alias("minutes"),
    )
    known = devices.select("device_id", "first_date").join(daily, "device_id").where("server_date <= first_date")
    combined = {m: F.max(m) if m == "furthest_level" else F.sum(m) for m in MEASURES}
    first_day = known.groupBy("device_id").agg(*[value.alias(m) for m, value in combined.items()])
    scaled = [F.log1p(F.greatest(F.coalesce(m, F.lit(0)), F.lit(0)).cast("double")).alias(m) for m in MEASURES]
    played = F.col("rows").isNotNull().cast("double").alias("played")
    return devices.join(first_day, "device_id", "left").select(
        *devices.columns, normalized_country().alias("home"), F.dayofweek("first_date").cast("string").alias("weekday"), played, *scaled
    )


def _came_back(last_date: Column) -> Column:
    return F.when(F.date_add("first_date", RETURN_DAY) <= last_date, active_on_day(RETURN_DAY))


def day7_return_prediction(devices: DataFrame, events: DataFrame) -> DataFrame:
    """One row per player: whether they came back on day 7, and the predicted chance of it.

    ``came_back`` is NULL where day 7 lies after the latest date in any player's
    calendar. Nothing was learned from players marked ``held_out``. Where there is
    nobody to learn from, every chance is a half.
    """
    last_date = devices.select(F.max(F.array_max("dates"))).scalar()
    chosen = F.pmod(F.xxhash64("device_id"), F.lit(HELD_OUT_ONE_IN)) == 0
    players = install_day_activity(devices, events).withColumn("came_back", _came_back(last_date))
    players = players.withColumn("held_out", F.col("came_back").isNotNull() & chosen)
    learned = players.where(~F.col("held_out") & F.col("came_back").isNotNull()).withColumn("label", F.col("came_back").cast("double"))
    columns = ["device_id", "came_back", "held_out"]
    if learned.isEmpty():
        return players.select(*columns, F.lit(0.5).alias("probability"))
    hasher = FeatureHasher(inputCols=["home", "weekday", "played", *MEASURES], outputCol="features", numFeatures=FEATURES)
    model = Pipeline(stages=[hasher, LogisticRegression(regParam=PENALTY, maxIter=50)]).fit(learned)
    return model.transform(players).select(*columns, vector_to_array("probability")[1].alias("probability"))
