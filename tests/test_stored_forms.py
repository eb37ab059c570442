"""Tables stored as folders, exports with awkward text, and runs that follow one another."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import pytest

from gamepulse.operators import levels, retention, sessions
from gamepulse.plans import jobs
from gamepulse.sinks import csv_export, storage
from gamepulse.sinks.tables import SpanStore
from gamepulse.sources import schemas
from gamepulse.sources.tables import Tables


def rows_of(frame) -> list[tuple]:
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in frame.collect()), key=repr)


def test_streams_read_tables_stored_as_folders(spark, sf001, scratch_dir):
    tables = Tables(spark, sf001)
    tables.devices.repartition(2).write.parquet(f"{scratch_dir}/devices.parquet")
    tables.game_events.repartition(3).write.parquet(f"{scratch_dir}/game_events.parquet")
    tables.game_events.limit(5).write.parquet(f"{scratch_dir}/game_events_old.parquet")
    for stream, batch in (
        (jobs.cohort_retention_stream, jobs.cohort_retention),
        (jobs.lose_rate_by_level_stream, jobs.lose_rate_by_level),
        (jobs.session_duration_by_number_stream, jobs.session_duration_by_number),
    ):
        expected = batch(spark, sf001)
        assert rows_of(stream(spark, scratch_dir).select(*expected.columns)) == rows_of(expected)


def test_later_batches_are_kept(spark, sf001, scratch_dir):
    events = Tables(spark, sf001).game_events
    odd = events.where("session % 2 = 1"), events.where("session % 2 = 0")
    store = SpanStore(spark, f"{scratch_dir}/spans", buckets=4)
    store.merge_all([odd[0]])
    store.merge_all([odd[1]])
    assert rows_of(SpanStore(spark, f"{scratch_dir}/spans", buckets=4).current()) == rows_of(sessions.session_spans(events))
    assert rows_of(store.merge_all([odd[1]])) == rows_of(sessions.session_spans(events))


def test_exports_keep_line_breaks_and_replace_older_files(spark, scratch_dir):
    mart, (schema, _) = jobs.RETENTION_MART, schemas.MARTS[jobs.RETENTION_MART]
    names = ["US", "a\nb", "a\r\nb", 'say "x", y', " padded "]
    devices = spark.createDataFrame([(i, date(2026, 3, 2), [], c) for i, c in enumerate(names)], schemas.DEVICES)
    table = retention.cohort_retention(devices)
    for _ in range(2):
        report = csv_export.export_csv(table, scratch_dir, f"{mart}.csv", jobs.MART_ORDER[mart])
    assert rows_of(csv_export.read_csv(spark, report.path, schema)) == rows_of(table)
    assert report.row_count == len(names) and os.listdir(scratch_dir) == [f"{mart}.csv"]
    empty = csv_export.export_csv(table.limit(0), scratch_dir, "none.csv", jobs.MART_ORDER[mart])
    with open(empty.path) as file:
        assert file.read() == ",".join(table.columns) + "\n"


def test_a_large_export_is_sorted_across_parts(spark, scratch_dir):
    report = csv_export.export_csv(spark.range(50_000).repartition(7).toDF("n"), scratch_dir, "n.csv", ["n"])
    with open(report.path) as file:
        assert file.read().split() == ["n", *map(str, range(50_000))]


def test_retention_curve_beyond_one_mask(spark):
    start = date(2026, 1, 1)
    dates = [start + timedelta(days=d) for d in (0, 62, 63, 64, 130)]
    curve = retention.retention_curve(spark.createDataFrame([(1, start, dates, "US")], schemas.DEVICES), max_day=130)
    assert sorted(r.day for r in curve.where("retained = 1").collect()) == [62, 63, 64, 130]
    assert curve.count() == 130


def test_level_time_counts_every_positive_duration(spark):
    when = datetime(2026, 3, 2)
    seconds = [10.0, 20.0, 90_000.0, 0.0, -1.0, None]
    rows = [(1, 1, when, when.date(), "level_completed", 3, s) for s in seconds]
    found = levels.level_time_spent(spark.createDataFrame(rows, schemas.GAME_EVENTS)).first()
    assert (found.completions, found.avg_complete_sec, found.median_complete_sec, found.invalid_rows) == (3, 30_010.0, 20.0, 3)


def test_a_cluster_needs_a_shared_folder():
    class Session:
        conf = type("Conf", (), {"get": staticmethod(lambda key, default=None: None)})
        sparkContext = type("Context", (), {"master": "spark://host:7077", "getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.work_root(Session())
