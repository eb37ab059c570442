"""Gameplay funnel: how far installed players get, by country.

Stages, in order: install (rows of the player table), app_start (installed
players who opened the game at least once), then for each real level L >= 1
the players who started L and the players who completed L. Every stage counts
distinct players, so retries and repeated rows change nothing, and each
percent is relative to the country's installs (2 decimals, halves to even).

Events are read once and reduced to one row per (player, level) before
meeting the player table, so the hot test device never reaches the join as
raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.columns import APP_START, LEVEL_COMPLETED, LEVEL_STARTED, event_is, normalized_country, percent


def gameplay_funnel(devices: DataFrame, events: DataFrame) -> DataFrame:
    players = devices.select("device_id", normalized_country().alias("country"))
    installs = players.groupBy("country").agg(F.count(F.lit(1)).alias("installs"))

    # One pass over the events: app starts are keyed as level 0 (real levels start at 1),
    # so one pre-aggregate per (player, level) and one join with the players serve every stage.
    is_open = F.col("event") == F.lit(APP_START)
    per_level = (
        events.where(is_open | (F.col("event").isin(LEVEL_STARTED, LEVEL_COMPLETED) & (F.col("level") >= 1)))
        .groupBy("device_id", F.when(is_open, F.lit(0)).otherwise(F.col("level")).alias("level"))
        .agg(
            F.max(event_is(LEVEL_STARTED).cast("int")).alias("_started"),
            F.max(event_is(LEVEL_COMPLETED).cast("int")).alias("_completed"),
        )
        .join(players, "device_id")
        .groupBy("country", "level")
        .agg(
            F.count(F.lit(1)).alias("_players"),
            F.sum("_started").alias("_started"),
            F.sum("_completed").alias("_completed"),
        )
    )
    # Each aggregate row becomes its stage rows in place (app_start for level 0, started and
    # completed for real levels), so the single event pass feeds every stage.
    def stage(step, name, level, players):
        return F.struct(
            step.cast("int").alias("step"), F.lit(name).alias("stage"),
            level.cast("int").alias("level"), players.cast("long").alias("players"),
        )

    lvl = F.col("level")
    stage_rows = F.when(lvl == 0, F.array(stage(F.lit(1), "app_start", F.lit(None), F.col("_players")))).otherwise(
        F.array(
            stage(lvl * 2, "level_started", lvl, F.col("_started")),
            stage(lvl * 2 + 1, "level_completed", lvl, F.col("_completed")),
        )
    )
    stages = installs.select(
        "country", F.lit(0).alias("step"), F.lit("install").alias("stage"),
        F.lit(None).cast("int").alias("level"), F.col("installs").cast("long").alias("players"),
    ).unionByName(per_level.select("country", F.inline(stage_rows)))
    out = stages.join(installs, "country").select(
        "country",
        F.col("step").cast("long").alias("step"),
        "stage",
        "level",
        F.col("players").cast("long").alias("players"),
        F.col("installs").cast("long").alias("installs"),
        percent("players", "installs").alias("percent_of_installs"),
    )
    return out


def level_churn(devices: DataFrame, events: DataFrame) -> DataFrame:
    """Where installed players stop: players per country by their furthest completed level.

    ``furthest_level`` is the highest level >= 1 with a 'level_completed' row
    for the player, 0 when none; players without any event count at 0.
    ``percent_of_players`` is relative to the country's installs. Completions
    are reduced to one maximum per player before meeting the player table.
    """
    furthest = (
        events.where((F.col("event") == F.lit(LEVEL_COMPLETED)) & (F.col("level") >= 1))
        .groupBy("device_id")
        .agg(F.max("level").alias("_furthest"))
    )
    players = devices.select("device_id", normalized_country().alias("country")).join(furthest, "device_id", "left")
    counts = players.groupBy("country", F.coalesce("_furthest", F.lit(0)).alias("furthest_level")).agg(
        F.count(F.lit(1)).alias("players")
    )
    installs = counts.groupBy("country").agg(F.sum("players").alias("_installs"))
    return counts.join(installs, "country").select(
        "country",
        F.col("furthest_level").cast("int").alias("furthest_level"),
        "players",
        percent("players", "_installs").alias("percent_of_players"),
    )
