"""Ready-to-run jobs over a folder of stored tables.

Every job takes a ``SparkSession`` and the folder holding ``devices.parquet``,
``game_events.parquet`` and ``dashboard_countries.parquet``, and returns a
DataFrame. Most are lazy plans; jobs that write (exports, loads, upserts)
perform their writes and return what they wrote or a report of it. Outputs go
to a fresh folder under the session's shared work folder
(``gamepulse.sinks.storage``), or to ``spark.gamepulse.output.dir`` when set.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import (
    activity,
    attempts,
    calendar,
    concurrency,
    dashboard,
    funnel,
    levels,
    prediction,
    quality,
    retention,
    segments,
    sessions,
    skill,
    visits,
)
from gamepulse.sinks import csv_export, storage
from gamepulse.sinks import tables as table_sinks
from gamepulse.sources import saved, schemas
from gamepulse.sources.tables import Tables
from gamepulse.streaming import ingest
from gamepulse.streaming import marts as streaming_marts

LOG = logging.getLogger(__name__)

# The dashboard's mart names and the files its exports write.
RETENTION_MART = "retention_by_country"
LOSE_RATE_MART = "lose_rate_by_level"
SESSION_MART = "session_duration_by_number"
MART_ORDER = {
    RETENTION_MART: ("first_date", "country"),
    LOSE_RATE_MART: ("level", "country"),
    SESSION_MART: ("session_number", "country"),
}

# Parameters of the fixed drill-downs and saved queries.
MEMBERS_COHORT_DATE = date(2026, 3, 23)
MEMBERS_COHORT_COUNTRY = "US"
RECOUNT_LEVEL = 1
RECOUNT_COUNTRY = "Unknown"
SAVED_RETENTION_RANGE = (date(2026, 3, 2), date(2026, 3, 29))


def output_dir(spark: SparkSession, job: str) -> str:
    """Where ``job`` writes: ``spark.gamepulse.output.dir/job`` if configured, else a fresh run folder."""
    base = spark.conf.get("spark.gamepulse.output.dir", None)
    return f"{base.rstrip('/')}/{job}" if base else storage.new_run_dir(spark, job)


def marts(t: Tables) -> dict[str, DataFrame]:
    """The three dashboard marts over one set of tables, by mart name."""
    return {
        RETENTION_MART: retention.cohort_retention(t.devices),
        LOSE_RATE_MART: levels.lose_rate_by_level(t.game_events, t.devices),
        SESSION_MART: sessions.session_duration_by_number(t.game_events, t.devices),
    }


# Marts -----------------------------------------------------------------------


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.cohort_retention(Tables(spark, tables_dir).devices)


def retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.retention_curve(Tables(spark, tables_dir).devices, max_day=30)


def retention_by_country_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.retention_by_country_pooled(Tables(spark, tables_dir).devices)


def lose_rate_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return levels.lose_rate_by_level(t.game_events, t.devices)


def lose_rate_real_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return levels.lose_rate_by_level(t.game_events, t.devices, min_level=1)


def lose_rate_by_level_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.lose_rate_by_level_pooled(Tables(spark, tables_dir).game_events)


def session_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_spans(Tables(spark, tables_dir).game_events)


def numbered_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sessions.numbered_sessions(sessions.session_spans(t.game_events), t.devices)


def session_duration_by_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sessions.session_duration_by_number(t.game_events, t.devices)


def session_duration_number_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sessions.session_duration_by_number(t.game_events, t.devices, number_first=True)


def session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    numbered = sessions.numbered_sessions(sessions.session_spans(t.game_events), t.devices)
    return sessions.session_duration_quantiles(numbered)


def gameplay_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return funnel.gameplay_funnel(t.devices, t.game_events)


def level_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return funnel.level_churn(t.devices, t.game_events)


def level_time_spent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.level_time_spent(Tables(spark, tables_dir).game_events)


# Players and levels ----------------------------------------------------------


def active_players_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return activity.active_players_daily(t.game_events, t.devices)


def player_flow_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return activity.player_flow_weekly(t.game_events, t.devices)


def player_survival_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.player_survival_weekly(Tables(spark, tables_dir).devices)


def level_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempts.level_attempts(Tables(spark, tables_dir).game_events)


def level_tries_to_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return attempts.level_tries_to_complete(t.game_events, t.devices)


def skill_adjusted_level_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skill.skill_adjusted_level_difficulty(Tables(spark, tables_dir).game_events)


def day7_return_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return prediction.day7_return_prediction(t.devices, t.game_events)


def session_id_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.session_id_audit(Tables(spark, tables_dir).game_events)


def peak_concurrent_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return concurrency.peak_concurrent_players(t.game_events, t.devices)


def player_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.player_segments(Tables(spark, tables_dir).game_events)


# Dashboard -------------------------------------------------------------------


def weekly_retention_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = retention.cohort_retention(Tables(spark, tables_dir).devices)
    return dashboard.weekly_retention_average(mart, min_installs=5)


def weekly_retention_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.weekly_retention_weighted(Tables(spark, tables_dir).devices)


def weekly_retention_selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dashboard.weekly_retention_selected(retention.cohort_retention(t.devices), t.dashboard_countries)


def level_difficulty_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dashboard.level_difficulty_rank(levels.lose_rate_by_level(t.game_events, t.devices))


def hardest_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dashboard.hardest_levels(levels.lose_rate_by_level(t.game_events, t.devices), n=10)


def hardest_levels_selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    mart = levels.lose_rate_by_level(t.game_events, t.devices)
    return dashboard.hardest_levels_selected(mart, t.dashboard_countries, n=10)


def hardest_levels_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dashboard.hardest_levels_per_country(levels.lose_rate_by_level(t.game_events, t.devices), n=10)


def session_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dashboard.session_curve(sessions.session_duration_by_number(t.game_events, t.devices))


def session_curve_selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    mart = sessions.session_duration_by_number(t.game_events, t.devices)
    return dashboard.session_curve_selected(mart, t.dashboard_countries)


def country_filtered_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dashboard.country_filtered_marts(marts(t), t.dashboard_countries)


def dashboard_country_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    count_columns = {RETENTION_MART: "retention_rows", LOSE_RATE_MART: "lose_rate_rows", SESSION_MART: "session_rows"}
    return dashboard.dashboard_country_list(marts(t), count_columns)


# Audits ----------------------------------------------------------------------


def cohort_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    devices = Tables(spark, tables_dir).devices
    return retention.cohort_members(devices, MEMBERS_COHORT_DATE, MEMBERS_COHORT_COUNTRY)


def reconcile_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    devices = Tables(spark, tables_dir).devices
    return quality.reconcile_retention(retention.cohort_retention(devices), devices)


def reconcile_lose_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    mart = levels.lose_rate_by_level(t.game_events, t.devices)
    return quality.reconcile_lose_rate(mart, t.game_events, t.devices)


def reconcile_lose_rate_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    mart = levels.lose_rate_by_level(t.game_events, t.devices)
    return quality.reconcile_lose_rate_group(mart, t.game_events, t.devices, RECOUNT_LEVEL, RECOUNT_COUNTRY)


def reconcile_session_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    spans = sessions.session_spans(t.game_events)
    numbered = sessions.numbered_sessions(spans, t.devices)
    return quality.reconcile_session_duration(sessions.duration_by_number(numbered), numbered, spans)


def country_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.country_audit(t.devices, marts(t))


def country_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.country_examples(Tables(spark, tables_dir).devices, k=5)


def country_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.country_value_audit(Tables(spark, tables_dir).devices)


def level_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.level_cardinality(Tables(spark, tables_dir).game_events)


def mart_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    by_name = marts(Tables(spark, tables_dir))
    return quality.mart_key_audit({name: (df, MART_ORDER[name]) for name, df in by_name.items()})


def device_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.device_key_audit(Tables(spark, tables_dir).devices)


def cohort_maturity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.cohort_maturity_audit(retention.cohort_retention(t.devices), t.game_events)


def retention_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    devices = Tables(spark, tables_dir).devices
    return quality.retention_invariants(retention.cohort_retention(devices), devices)


def session_outlier_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.outlier_profile(sessions.session_spans(Tables(spark, tables_dir).game_events))


def orphan_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.orphan_event_audit(t.game_events, t.devices)


def event_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_name_audit(Tables(spark, tables_dir).game_events)


def duplicate_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_event_audit(Tables(spark, tables_dir).game_events)


def event_date_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_date_profile(Tables(spark, tables_dir).game_events)


def server_date_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.server_date_mismatch_audit(Tables(spark, tables_dir).game_events)


def activity_calendar_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.activity_calendar_from_events(Tables(spark, tables_dir).game_events)


def calendar_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return calendar.calendar_consistency_audit(t.devices, t.game_events)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.table_profile(
        {"devices": t.devices, "game_events": t.game_events, "dashboard_countries": t.dashboard_countries}
    )


def table_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_sample(Tables(spark, tables_dir).devices, k=5)


def session_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_preview(sessions.session_spans(Tables(spark, tables_dir).game_events), k=20)


def mart_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    mart = levels.lose_rate_by_level(t.game_events, t.devices)
    mart = table_sinks.materialize(mart, storage.new_run_dir(spark, "mart_preview"))
    preview = quality.mart_preview(mart, order_by=("level", "country"), k=10)
    return preview.select("level", "country", "level_starts", "level_fails", "lose_rate_percent", "total_rows")


# Loaders and saved queries ---------------------------------------------------


def load_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).devices


def load_game_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).game_events


def saved_retention_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    start, end = SAVED_RETENTION_RANGE
    return saved.run_saved(
        spark, "retention_by_country", {"devices": t.devices}, {"start_date": start, "end_date": end}
    )


def saved_lose_rate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return saved.run_saved(spark, "lose_rate_by_level", {"devices": t.devices, "game_events": t.game_events})


def saved_session_duration_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = saved.run_saved(spark, "session_duration_by_number", {"devices": t.devices, "game_events": t.game_events})
    return out.withColumn("avg_session_duration_min", F.col("avg_session_duration_sec") / F.lit(60.0))


# Exports ---------------------------------------------------------------------


def _export(mart_name: str, mart: DataFrame, out_dir: str) -> csv_export.ExportReport:
    return csv_export.export_csv(mart, out_dir, f"{mart_name}.csv", MART_ORDER[mart_name])


def _export_and_read_back(spark: SparkSession, tables_dir: str, mart_name: str) -> DataFrame:
    mart = marts(Tables(spark, tables_dir))[mart_name]
    report = _export(mart_name, mart, output_dir(spark, f"export_{mart_name}"))
    LOG.info("wrote %s: %d rows, columns %s", report.path, report.row_count, ", ".join(report.columns))
    return csv_export.read_csv(spark, report.path, schemas.MARTS[mart_name][0])


def export_retention_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export_and_read_back(spark, tables_dir, RETENTION_MART)


def export_lose_rate_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export_and_read_back(spark, tables_dir, LOSE_RATE_MART)


def export_session_duration_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export_and_read_back(spark, tables_dir, SESSION_MART)


def refresh_dashboard_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = output_dir(spark, "dashboard_marts")
    reports = [_export(name, mart, out_dir) for name, mart in marts(Tables(spark, tables_dir)).items()]
    return csv_export.reports_frame(spark, reports)


def mart_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = storage.new_run_dir(spark, "mart_csv_round_trip")
    parts = []
    for name, mart in marts(Tables(spark, tables_dir)).items():
        schema, keys = schemas.MARTS[name]
        stored = table_sinks.materialize(mart, f"{work}/{name}.parquet")
        report = _export(name, stored, work)
        back = csv_export.read_csv(spark, report.path, schema)
        parts.append(table_sinks.compare_tables(stored, back, keys).select(F.lit(name).alias("mart"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_extract_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = output_dir(spark, "dashboard_extract")
    return table_sinks.write_extract(marts(Tables(spark, tables_dir)), out_dir)


# Stored tables ---------------------------------------------------------------


def game_events_partitioned_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = Tables(spark, tables_dir).game_events
    return table_sinks.load_partitioned_by_date(events, f"{output_dir(spark, 'game_events_by_date')}/game_events")


def game_events_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = Tables(spark, tables_dir).game_events
    return table_sinks.quarantine_events(events, output_dir(spark, "game_events_quarantine"))


def devices_calendar_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the player table, then update it from the event log."""
    t = Tables(spark, tables_dir)
    players = table_sinks.PlayerTable(spark, f"{storage.new_run_dir(spark, 'devices_calendar_merge')}/devices")
    players.create(t.devices)
    return players.merge(1, t.game_events)


# Streams ---------------------------------------------------------------------


def _run_stream(spark: SparkSession, job: str, mart_name: str, start) -> DataFrame:
    """Run a stream over all files present; the published mart, empty where there were none."""
    out = output_dir(spark, job)
    query = start(f"{out}/checkpoint", f"{out}/published")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    published = streaming_marts.published(spark, f"{out}/published")
    return spark.createDataFrame([], schemas.MARTS[mart_name][0]) if published is None else published


def lose_rate_by_level_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    events = streaming_marts.event_source(spark, tables_dir)
    return _run_stream(
        spark,
        "lose_rate_by_level_stream",
        LOSE_RATE_MART,
        lambda ck, pub: streaming_marts.lose_rate_stream(events, t.devices, ck, pub),
    )


def session_duration_by_number_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    events = streaming_marts.event_source(spark, tables_dir)
    return _run_stream(
        spark,
        "session_duration_by_number_stream",
        SESSION_MART,
        lambda ck, pub: streaming_marts.session_duration_stream(events, t.devices, ck, pub),
    )


def cohort_retention_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    devices = streaming_marts.devices_source(spark, tables_dir)
    return _run_stream(
        spark,
        "cohort_retention_stream",
        RETENTION_MART,
        lambda ck, pub: streaming_marts.retention_stream(devices, ck, pub),
    )


def clean_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all event files in a clean table; per date, what became of the received rows."""
    out = output_dir(spark, "clean_event_ingest")
    store = ingest.EventStore(spark, out)
    query = ingest.ingest_stream(streaming_marts.event_source(spark, tables_dir), store, f"{out}/checkpoint")
    query.awaitTermination()
    return store.report()
