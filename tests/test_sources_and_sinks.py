"""Loaders check columns; exports write one sorted CSV file that reads back unchanged."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gamepulse.operators import levels, retention
from gamepulse.plans import jobs
from gamepulse.sinks import csv_export
from gamepulse.sources import saved, schemas
from gamepulse.sources.tables import load_devices, load_game_events
from tests import fixtures


def test_loader_names_the_missing_column(spark):
    df = fixtures.devices(spark).drop("dates")
    with pytest.raises(ValueError, match="'dates'"):
        load_devices(spark, df)
    with pytest.raises(ValueError, match="'level'"):
        load_game_events(spark, fixtures.session_events(spark).drop("level"))


def test_loader_keeps_values_and_drops_extra_columns(spark):
    df = fixtures.devices(spark).withColumn("extra", F.lit(1))
    out = load_devices(spark, df)
    assert out.columns == ["device_id", "first_date", "dates", "country"]
    assert sorted(out.collect()) == sorted(fixtures.devices(spark).collect())


def test_export_writes_one_sorted_file_and_replaces_it(spark, tmp_path):
    events, devices = fixtures.lose_rate_events(spark), fixtures.devices(spark)
    events = events.unionByName(events.limit(3).withColumn("level", F.lit(None).cast("int")))
    mart = levels.lose_rate_by_level(events, devices)
    out = str(tmp_path / "marts" / "nested")
    first = csv_export.export_csv(mart, out, "lose_rate_by_level.csv", ["level", "country"])
    report = csv_export.export_csv(mart, out, "lose_rate_by_level.csv", ["level", "country"])
    assert report.row_count == first.row_count == mart.count()
    assert sorted(os.listdir(out)) == ["lose_rate_by_level.csv"]
    lines = open(os.path.join(out, "lose_rate_by_level.csv")).read().splitlines()
    assert lines[0] == "level,country,level_starts,level_fails,lose_rate,lose_rate_percent"
    assert lines[1].startswith(",")  # the NULL level is an empty field and sorts first
    back = csv_export.read_csv(spark, report.path, schemas.LOSE_RATE_MART)
    assert sorted(back.collect(), key=str) == sorted(mart.collect(), key=str)


def test_export_keeps_spaces_in_text(spark, tmp_path):
    df = spark.createDataFrame([(" US", 1), ("GB ", 2), (" ", 3)], "country string, n long")
    report = csv_export.export_csv(df, str(tmp_path), "t.csv", ["country"])
    back = csv_export.read_csv(spark, report.path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_empty_export_has_only_the_header(spark, tmp_path):
    mart = retention.cohort_retention(fixtures.devices(spark).limit(0))
    report = csv_export.export_csv(mart, str(tmp_path), "retention_by_country.csv", ["first_date", "country"])
    lines = open(report.path).read().splitlines()
    assert report.row_count == 0 and lines == [",".join(mart.columns)]


def test_saved_query_binds_parameters(spark):
    devices = fixtures.devices(spark)
    out = saved.run_saved(spark, "retention_by_country", {"devices": devices},
                          {"start_date": "2021-11-18", "end_date": "2021-12-31"})
    expected = retention.cohort_retention(devices).where(F.col("first_date") >= "2021-11-18")
    assert sorted(out.collect()) == sorted(expected.collect())
    assert ":start_date" in saved.query_text("retention_by_country")


def test_refresh_reports_three_files(spark, sf001):
    got = {r.file: (r.row_count, r.columns.count(",") + 1) for r in jobs.refresh_dashboard_marts(spark, sf001).collect()}
    assert {k: v[1] for k, v in got.items()} == {
        "retention_by_country.csv": 9, "lose_rate_by_level.csv": 6, "session_duration_by_number.csv": 5}
    assert got["retention_by_country.csv"][0] == jobs.cohort_retention(spark, sf001).count()


def test_command_line_export(spark, sf001, tmp_path, capsys):
    from gamepulse.__main__ import main

    out = str(tmp_path / "dash")
    assert main(["export", "--tables", sf001, "--out", out, "--mart", "lose_rate_by_level"]) == 0
    assert os.listdir(out) == ["lose_rate_by_level.csv"]
    assert "lose_rate_by_level.csv" in capsys.readouterr().out


def test_sample_holds_unchanged_players(spark, sf001):
    devices = load_devices(spark, f"{sf001}/devices.parquet")
    sample = jobs.table_sample(spark, sf001)
    rows = sample.collect()
    assert len({r.device_id for r in rows}) == 5
    stored = {r.device_id: r for r in devices.where(devices.device_id.isin([r.device_id for r in rows])).collect()}
    assert all(stored[r.device_id] == r for r in rows)
