"""The dashboard's roll-ups, rankings and country filters, over the marts.

The marts are small - one row per cohort, per (level, country) or per
(session number, country) - so these operators read aggregates, never raw
events. Where a mean of rounded percents is taken, it is an exact mean of
integer hundredths, so equal inputs give equal means and ranks do not split
on floating-point summation order.

Ranking windows run over one row per level (a game has hundreds of levels),
or per level within a country, so no window ever holds data that grows with
the number of players or events.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.columns import exact_mean_of_percents, percent, week_start

DEFAULT_MIN_INSTALLS = 5
DEFAULT_TOP_LEVELS = 10
DEFAULT_MIN_SESSIONS = 50
DEFAULT_MAX_SESSION_NUMBER = 50


def selected_countries(countries: DataFrame) -> DataFrame:
    """The distinct country values of the dashboard's selection."""
    return countries.select("country").distinct()


def filter_countries(mart: DataFrame, countries: DataFrame) -> DataFrame:
    """Rows of a mart whose (normalised) country equals a selected value exactly.

    'Unknown' in the selection matches the mart's 'Unknown' rows, which already
    hold NULL, empty and unmatched countries. A left-semi join never multiplies
    rows; Catalyst broadcasts the selection when its size allows.
    """
    return mart.join(selected_countries(countries), "country", "left_semi").select(*mart.columns)


def weekly_retention_average(retention_mart: DataFrame, min_installs: int = DEFAULT_MIN_INSTALLS) -> DataFrame:
    """Unweighted weekly mean of cohort percents, cohorts under ``min_installs`` removed."""
    kept = retention_mart.where(F.col("installs") >= min_installs)
    return kept.groupBy(week_start("first_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("cohorts"),
        exact_mean_of_percents("retention_d1_percent").alias("avg_retention_d1_percent"),
        exact_mean_of_percents("retention_d7_percent").alias("avg_retention_d7_percent"),
    )


def weekly_retention_selected(
    retention_mart: DataFrame, countries: DataFrame, min_installs: int = DEFAULT_MIN_INSTALLS
) -> DataFrame:
    """Weekly chart values for the selected countries: pooled and unweighted percents.

    Pooled percents use every selected cohort; the unweighted means and
    ``cohorts`` use only cohorts with at least ``min_installs`` installs and
    are NULL (0 for ``cohorts``) when a week has none.
    """
    big = F.col("installs") >= min_installs
    agg = (
        filter_countries(retention_mart, countries)
        .groupBy(week_start("first_date").alias("week_start"))
        .agg(
            F.sum("installs").cast("long").alias("installs"),
            F.sum("retained_d1").cast("long").alias("retained_d1"),
            F.sum("retained_d7").cast("long").alias("retained_d7"),
            F.count_if(big).alias("cohorts"),
            exact_mean_of_percents("retention_d1_percent", big).alias("avg_d1_percent"),
            exact_mean_of_percents("retention_d7_percent", big).alias("avg_d7_percent"),
        )
    )
    return agg.select(
        "week_start",
        "installs",
        "retained_d1",
        "retained_d7",
        percent("retained_d1", "installs").alias("pooled_d1_percent"),
        percent("retained_d7", "installs").alias("pooled_d7_percent"),
        "cohorts",
        "avg_d1_percent",
        "avg_d7_percent",
    )


def level_difficulty_rank(lose_rate_mart: DataFrame) -> DataFrame:
    """Levels ranked densely by the unweighted mean of their per-country percents, highest first."""
    per_level = lose_rate_mart.groupBy("level").agg(
        exact_mean_of_percents("lose_rate_percent").alias("avg_lose_rate_percent")
    )
    by_mean = Window.orderBy(F.desc("avg_lose_rate_percent"))
    return per_level.withColumn("level_rank", F.dense_rank().over(by_mean).cast("long"))


def hardest_levels(lose_rate_mart: DataFrame, n: int = DEFAULT_TOP_LEVELS) -> DataFrame:
    """Levels with a dense rank of at most ``n``: ties are kept, so more than ``n`` rows may return."""
    return level_difficulty_rank(lose_rate_mart).where(F.col("level_rank") <= n)


def hardest_levels_selected(
    lose_rate_mart: DataFrame, countries: DataFrame, n: int = DEFAULT_TOP_LEVELS
) -> DataFrame:
    """Top-``n`` hardest levels over the selected countries' rows only."""
    return hardest_levels(filter_countries(lose_rate_mart, countries), n)


def hardest_levels_per_country(lose_rate_mart: DataFrame, n: int = DEFAULT_TOP_LEVELS) -> DataFrame:
    """Each country's levels with a dense rank of at most ``n`` by lose-rate percent, ties kept."""
    by_rate = Window.partitionBy("country").orderBy(F.desc("lose_rate_percent"))
    ranked = lose_rate_mart.withColumn("level_rank", F.dense_rank().over(by_rate).cast("long"))
    return ranked.where(F.col("level_rank") <= n).select(
        "country", "level", "level_starts", "lose_rate_percent", "level_rank"
    )


def session_curve(
    session_mart: DataFrame,
    min_sessions: int = DEFAULT_MIN_SESSIONS,
    min_number: int = 1,
    max_number: int = DEFAULT_MAX_SESSION_NUMBER,
) -> DataFrame:
    """Well-supported points of the session-length curve, in minutes."""
    kept = session_mart.where(
        (F.col("sessions_count") >= min_sessions) & F.col("session_number").between(min_number, max_number)
    )
    return kept.select(
        "session_number", "country", "sessions_count", F.col("avg_session_duration_min").alias("avg_minutes")
    )


def session_curve_selected(session_mart: DataFrame, countries: DataFrame, **options) -> DataFrame:
    return filter_countries(session_curve(session_mart, **options), countries)


def country_filtered_marts(marts: Mapping[str, DataFrame], countries: DataFrame) -> DataFrame:
    """Rows per mart for each selected country, 0 where a country has none."""
    selection = selected_countries(countries)
    parts = []
    for name, mart in marts.items():
        counts = mart.groupBy("country").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            selection.join(counts, "country", "left").select(
                F.lit(name).alias("mart"), "country", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
            )
        )
    return _union_all(parts)


def dashboard_country_list(marts: Mapping[str, DataFrame], count_columns: Mapping[str, str]) -> DataFrame:
    """Every country the filter can offer, with its row count in each mart (0 when absent)."""
    parts = []
    for name, mart in marts.items():
        parts.append(
            mart.select(
                "country",
                *[F.lit(1 if other == name else 0).alias(count_columns[other]) for other in marts],
            )
        )
    return _union_all(parts).groupBy("country").agg(
        *[F.sum(c).cast("long").alias(c) for c in count_columns.values()]
    )


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
