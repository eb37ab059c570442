"""Loaders for the player table, the event log and the dashboard's country list.

Each loader reads the stored table, checks that every declared column is
present (failing with a message naming the first missing one), drops extra
columns and casts to the declared types. Values are otherwise untouched: no
country normalisation, no de-duplication, NULLs kept. Because the loaders only
project, Catalyst still prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.sources import schemas


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns of ``table`` with their declared types.

    Raises ``ValueError`` naming the first missing column.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{table}: required column '{missing[0]}' is missing (missing: {', '.join(missing)})")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def load_devices(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The player table: one row per player with install date, activity calendar and country."""
    df = source if isinstance(source, DataFrame) else read_parquet(spark, source)
    return conform(df, schemas.DEVICES, "devices")


def load_game_events(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The raw gameplay event log, one row per received event, with no date bound."""
    df = source if isinstance(source, DataFrame) else read_parquet(spark, source)
    return conform(df, schemas.GAME_EVENTS, "game_events")


def load_dashboard_countries(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The dashboard's country selection (a handful of rows)."""
    df = source if isinstance(source, DataFrame) else read_parquet(spark, source)
    return conform(df, schemas.DASHBOARD_COUNTRIES, "dashboard_countries")


class Tables:
    """The three input tables of one folder of Parquet files, loaded lazily.

    ``devices_table`` names a catalog table to use as the player table instead
    of ``devices.parquet`` - typically one stored bucketed by ``device_id``
    (``gamepulse.sinks.tables.save_players_bucketed``), so that joins with it
    need no shuffle of the players.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, devices_table: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.devices_table = devices_table

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    @property
    def devices(self) -> DataFrame:
        if self.devices_table:
            return load_devices(self.spark, self.spark.table(self.devices_table))
        return load_devices(self.spark, self.path("devices"))

    @property
    def game_events(self) -> DataFrame:
        return load_game_events(self.spark, self.path("game_events"))

    @property
    def dashboard_countries(self) -> DataFrame:
        return load_dashboard_countries(self.spark, self.path("dashboard_countries"))
