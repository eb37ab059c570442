"""Physical plans stay in the JVM, prune columns, push filters and never pair rows."""

from __future__ import annotations

import inspect
import re

import pytest

from gamepulse.plans import jobs

WRITING_JOBS = {
    "export_retention_mart",
    "export_lose_rate_mart",
    "export_session_duration_mart",
    "refresh_dashboard_marts",
    "mart_csv_round_trip",
    "dashboard_extract_refresh",
    "game_events_partitioned_load",
    "game_events_quarantine",
    "devices_calendar_merge",
    "mart_preview",
    "lose_rate_by_level_stream",
    "session_duration_by_number_stream",
    "cohort_retention_stream",
}

LAZY_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    and name not in WRITING_JOBS
)


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def event_read_schema(plan: str) -> set[str]:
    schemas = re.findall(r"game_events\.parquet\]\n(?:.*\n)*?ReadSchema: struct<([^>]*)>", plan)
    cols = set()
    for s in schemas:
        cols |= {c.split(":")[0] for c in s.split(",")}
    return cols


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_pairing(spark, sf001, capsys, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_lose_rate_reads_three_event_columns_and_pushes_the_event_filter(spark, sf001, capsys):
    plan = plan_text(jobs.lose_rate_by_level(spark, sf001), capsys)
    assert event_read_schema(plan) == {"device_id", "level", "event"}
    assert "In(event, [level_failed,level_started])" in plan


def test_real_levels_push_the_level_bound(spark, sf001, capsys):
    plan = plan_text(jobs.lose_rate_real_levels(spark, sf001), capsys)
    assert "GreaterThanOrEqual(level,1)" in plan


def test_session_mart_reads_three_event_columns(spark, sf001, capsys):
    plan = plan_text(jobs.session_duration_by_number(spark, sf001), capsys)
    assert event_read_schema(plan) == {"device_id", "session", "server_time"}


def test_cohort_drill_down_pushes_both_predicates(spark, sf001, capsys):
    plan = plan_text(jobs.cohort_members(spark, sf001), capsys)
    assert "EqualTo(first_date,2026-03-23)" in plan and "EqualTo(country,US)" in plan


def test_session_numbering_never_sorts_a_player_in_one_partition(spark, sf001, capsys):
    plan = plan_text(jobs.numbered_sessions(spark, sf001), capsys)
    windows = re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: \[(.*)\]", plan)
    row_numbers = [w for w in windows if "row_number()" in w]
    assert row_numbers and all("_slice" in w.split("windowspecdefinition(")[1].split(",")[1] for w in row_numbers)


def test_bucketed_players_are_joined_without_a_shuffle(spark, sf001, capsys):
    from gamepulse.operators import levels
    from gamepulse.sinks.tables import save_players_bucketed
    from gamepulse.sources.tables import Tables

    plain = Tables(spark, sf001)
    save_players_bucketed(plain.devices, "players_by_device", 8)
    bucketed = Tables(spark, sf001, devices_table="players_by_device")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        before = plan_text(levels.lose_rate_by_level(plain.game_events, plain.devices), capsys)
        after_df = levels.lose_rate_by_level(bucketed.game_events, bucketed.devices)
        after = plan_text(after_df, capsys)
        assert "Bucketed: true" in after
        assert after.count("Exchange (") == before.count("Exchange (") - 1
        assert sorted(after_df.collect(), key=repr) == sorted(
            levels.lose_rate_by_level(plain.game_events, plain.devices).collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
