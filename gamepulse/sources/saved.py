"""Saved queries: Spark SQL texts shipped with the library, run over registered views.

Parameters are bound with named markers (``:start_date``), never pasted into
the text. The views are registered under the names the texts use
(``devices``, ``game_events``) for the current session.
"""

from __future__ import annotations

from collections.abc import Mapping
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def query_text(name: str) -> str:
    """The text of the saved query ``name`` (a ``.sql`` file of ``gamepulse.sql``)."""
    return resources.files("gamepulse.sql").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def run_sql(
    spark: SparkSession,
    text: str,
    views: Mapping[str, DataFrame],
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``views`` as temporary views and run ``text`` with bound ``args``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args) if args else None)


def run_saved(
    spark: SparkSession,
    name: str,
    views: Mapping[str, DataFrame],
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    return run_sql(spark, query_text(name), views, args)
