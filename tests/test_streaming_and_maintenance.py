"""Streams survive restarts; stored tables are idempotent under reruns."""

from __future__ import annotations

from datetime import date, datetime
import os

from pyspark.sql import functions as F

from gamepulse.operators import calendar, levels, maintenance, retention, sessions
from gamepulse.sinks import tables as table_sinks
from gamepulse.sources import schemas
from gamepulse.sources.tables import Tables
from gamepulse.streaming import ingest
from gamepulse.streaming import marts as streaming


def _rows(df) -> list:
    return sorted(df.collect(), key=repr)


def _land(df, folder: str, name: str) -> None:
    """Drop one more Parquet file into a watched folder."""
    df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, "_tmp_" + name))
    part = [p for p in os.listdir(os.path.join(folder, "_tmp_" + name)) if p.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "_tmp_" + name, part), os.path.join(folder, name))


def _split_by_date(events, cut):
    return events.where(F.col("server_date") < cut), events.where(F.col("server_date") >= cut)


def test_lose_rate_stream_restarts_without_double_counting(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    events, devices = t.game_events, t.devices
    landing, ck, pub = str(tmp_path / "landing"), str(tmp_path / "ck"), str(tmp_path / "pub")
    os.makedirs(landing)
    early, late = _split_by_date(events, "2026-04-15")
    _land(early, landing, "game_events-1.parquet")
    q = streaming.lose_rate_stream(streaming.event_source(spark, landing), devices, ck, pub)
    q.awaitTermination()
    first = streaming.published(spark, pub)
    assert _rows(first) == _rows(levels.lose_rate_by_level(early, devices))
    _land(late, landing, "game_events-2.parquet")
    q = streaming.lose_rate_stream(streaming.event_source(spark, landing), devices, ck, pub)
    q.awaitTermination()
    q = streaming.lose_rate_stream(streaming.event_source(spark, landing), devices, ck, pub)
    q.awaitTermination()
    assert _rows(streaming.published(spark, pub)) == _rows(levels.lose_rate_by_level(events, devices))


def test_session_stream_renumbers_after_late_rows(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    events, devices = t.game_events, t.devices
    landing, ck, pub = str(tmp_path / "landing"), str(tmp_path / "ck"), str(tmp_path / "pub")
    os.makedirs(landing)
    late_rows = F.col("server_time") > F.to_timestamp_ntz(F.lit("2026-05-01 00:00:00"))
    _land(events.where(~late_rows), landing, "game_events-1.parquet")
    streaming.session_duration_stream(streaming.event_source(spark, landing), devices, ck, pub).awaitTermination()
    _land(events.where(late_rows), landing, "game_events-2.parquet")
    streaming.session_duration_stream(streaming.event_source(spark, landing), devices, ck, pub).awaitTermination()
    got = streaming.published(spark, pub)
    want = sessions.session_duration_by_number(events, devices)
    assert _rows(got) == _rows(want)


def test_retention_stream_updates_cohorts_in_place(spark, sf001, tmp_path):
    devices = Tables(spark, sf001).devices
    landing, ck, pub = str(tmp_path / "landing"), str(tmp_path / "ck"), str(tmp_path / "pub")
    os.makedirs(landing)
    half = F.pmod(F.col("device_id"), F.lit(2)) == 0
    _land(devices.where(half), landing, "devices-1.parquet")
    streaming.retention_stream(streaming.devices_source(spark, landing), ck, pub).awaitTermination()
    _land(devices.where(~half), landing, "devices-2.parquet")
    streaming.retention_stream(streaming.devices_source(spark, landing), ck, pub).awaitTermination()
    got = streaming.published(spark, pub)
    assert got.count() == got.select("first_date", "country").distinct().count()
    assert _rows(got) == _rows(retention.cohort_retention(devices))


def test_partitioned_load_replaces_dates_on_rerun(spark, sf001, tmp_path):
    events = Tables(spark, sf001).game_events
    path = str(tmp_path / "events_by_date")
    table_sinks.load_partitioned_by_date(events, path)
    report = table_sinks.load_partitioned_by_date(events.where(F.col("server_date") < "2026-03-10"), path)
    back = spark.read.parquet(path)
    assert _rows(back.select(*events.columns)) == _rows(events)
    assert report.agg(F.sum("rows")).first()[0] == events.where(F.col("server_date") < "2026-03-10").count()


def test_quarantine_splits_rows_once(spark, sf001, tmp_path):
    events = Tables(spark, sf001).game_events
    counts = {r.reason: r.rows for r in table_sinks.quarantine_events(events, str(tmp_path)).collect()}
    assert sum(counts.values()) == events.count()
    clean = spark.read.parquet(table_sinks.clean_events_path(str(tmp_path)))
    assert clean.columns == events.columns
    reasons = maintenance.quarantine_reason(events)
    assert _rows(clean) == _rows(reasons.where("reason = 'valid'").drop("reason"))
    quarantined = spark.read.parquet(table_sinks.quarantined_events_path(str(tmp_path)))
    assert _rows(quarantined.select(*reasons.columns)) == _rows(reasons.where("reason != 'valid'"))


def test_span_store_is_idempotent_and_order_free(spark, sf001, tmp_path):
    events = Tables(spark, sf001).game_events
    bucket = F.pmod(F.xxhash64("server_date", "session"), F.lit(3))
    batches = [events.where(bucket == i) for i in (2, 0, 1)]
    store = table_sinks.SpanStore(spark, str(tmp_path / "spans"))
    got = store.merge_all([*batches, batches[1]])
    want = sessions.session_spans(events)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_span_store_widens_late_rows_and_rewrites_touched_buckets(spark, tmp_path):
    first = _session_rows(spark, [(d, 1, t) for d in range(20) for t in ("08:00:00", "08:00:30")])
    late = _session_rows(spark, [(3, 1, "07:59:00"), (3, 1, "08:00:10"), (3, 2, "09:00:00")])
    store = table_sinks.SpanStore(spark, str(tmp_path / "spans"), buckets=8)
    store.merge(first)
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "spans").glob("bucket=*/*.parquet")}
    store.merge(late)
    kept = {p.parent.name for p, t in files.items() if p.exists() and p.stat().st_mtime_ns == t}
    touched = f"bucket={late.select(store.bucket()).first().bucket}"
    assert kept == {p.parent.name for p in files} - {touched} and len(kept) > 1
    # A stop after some buckets were replaced: the batch is merged again and changes nothing.
    store.merge(late)
    got = store.current()
    assert got.schema.simpleString() == (
        "struct<device_id:bigint,session:bigint,session_start:timestamp_ntz,"
        "session_end:timestamp_ntz,session_duration_sec:bigint>"
    )
    assert _rows(got) == _rows(sessions.session_spans(first.unionByName(late)).select(*got.columns))
    widened = got.where((F.col("device_id") == 3) & (F.col("session") == 1)).collect()
    assert [r["session_duration_sec"] for r in widened] == [90]


def test_calendar_merge_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    once = calendar.merge_calendars(t.devices, t.game_events)
    twice = calendar.merge_calendars(once, t.game_events)
    assert _rows(once) == _rows(twice)


def test_player_table_is_updated_from_its_stored_rows(spark, tmp_path):
    def day(n: int) -> date:
        return date(2026, 3, n)

    players = spark.createDataFrame(
        [(1, day(5), [day(5)], "US"), (2, day(6), None, "")],
        "device_id bigint, first_date date, dates array<date>, country string",
    )
    seen = "device_id bigint, server_date date"
    table = table_sinks.PlayerTable(spark, str(tmp_path / "players"))
    table.create(players)
    table.merge(1, spark.createDataFrame([(1, day(4)), (1, day(4)), (3, day(9))], seen))
    second = spark.createDataFrame([(1, day(7)), (3, day(8))], seen)
    table.merge(2, second)
    got = [tuple(r) for r in table.merge(2, second).orderBy("device_id").collect()]
    assert got == [
        (1, day(4), [day(4), day(5), day(7)], "US"),
        (2, day(6), [], ""),
        (3, day(8), [day(8), day(9)], None),
    ]


def test_lose_rate_stream_keeps_groups_seen_only_failing(spark, tmp_path):
    from tests import fixtures

    events, devices = fixtures.lose_rate_events(spark), fixtures.devices(spark)
    landing, ck, pub = str(tmp_path / "landing"), str(tmp_path / "ck"), str(tmp_path / "pub")
    os.makedirs(landing)
    fails_first = F.col("event") == "level_failed"
    _land(events.where(fails_first), landing, "game_events-1.parquet")
    _land(events.where(~fails_first), landing, "game_events-2.parquet")
    source = streaming.event_source(spark, landing, max_files_per_trigger=1)
    streaming.lose_rate_stream(source, devices, ck, pub).awaitTermination()
    assert _rows(streaming.published(spark, pub)) == _rows(levels.lose_rate_by_level(events, devices))


def _session_rows(spark, rows):
    """(device, session, 'HH:MM:SS' on one made-up day) rows as app_start events."""
    out = []
    for device, session, hms in rows:
        ts = datetime.strptime(f"2021-11-17 {hms}", "%Y-%m-%d %H:%M:%S")
        out.append((device, session, ts, ts.date(), "app_start", 0, None))
    return spark.createDataFrame(out, schemas.GAME_EVENTS)


def test_session_stream_renumbers_widens_and_restarts(spark, tmp_path):
    devices = spark.createDataFrame([(1, None, None, "AD"), (2, None, None, "")], schemas.DEVICES)
    first = _session_rows(spark, [
        (1, 10, "08:00:00"), (1, 10, "08:00:30"),  # 30 s
        (1, 11, "09:00:00"), (1, 11, "09:01:00"),  # 60 s
        (2, 20, "08:00:00"), (2, 20, "08:00:05"),  # 5 s: too short so far
        (None, 30, "07:00:00"), (None, 30, "07:00:40"),  # no player id
        (3, 40, "06:00:00"), (3, 40, "06:00:20"),  # no player row
    ])
    second = _session_rows(spark, [
        (1, 12, "07:00:00"), (1, 12, "07:00:15"),  # late: becomes player 1's first session
        (2, 20, "08:00:50"),  # widens session 20 to 50 s: now valid
        (3, 40, "11:00:00"),  # widens session 40 past 4 h: now dropped
    ])
    landing, ck, pub = str(tmp_path / "landing"), str(tmp_path / "ck"), str(tmp_path / "pub")
    os.makedirs(landing)
    seen = first.limit(0)
    for name, rows in (("1", first), ("2", second), ("3", first)):
        _land(rows, landing, f"game_events-{name}.parquet")
        seen = seen.unionByName(rows)
        for _ in range(2):  # a restart without new files changes nothing
            streaming.session_duration_stream(streaming.event_source(spark, landing), devices, ck, pub).awaitTermination()
        assert _rows(streaming.published(spark, pub)) == _rows(sessions.session_duration_by_number(seen, devices))


def test_session_batch_is_repeated_after_a_stop(spark, tmp_path):
    """The stream stops between computing a batch and committing it; the next start repeats it once."""
    devices = spark.createDataFrame([(d, None, None, "AD") for d in range(9)], schemas.DEVICES)
    rows = [_session_rows(spark, [(d, n, t) for d in range(9) for t in (f"0{n}:00:00", f"0{n}:01:0{d}")]) for n in (3, 2)]
    landing, ck, pub = str(tmp_path / "landing"), str(tmp_path / "ck"), str(tmp_path / "pub")
    os.makedirs(landing)
    for n, batch in enumerate(rows):
        _land(batch, landing, f"game_events-{n}.parquet")
        streaming.session_duration_stream(streaming.event_source(spark, landing), devices, ck, pub).awaitTermination()
    # Without its commit record the last batch counts as unfinished.
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(ck, "commits", name))
    streaming.session_duration_stream(streaming.event_source(spark, landing), devices, ck, pub).awaitTermination()
    want = sessions.session_duration_by_number(rows[0].unionByName(rows[1]), devices)
    assert _rows(streaming.published(spark, pub)) == _rows(want)


def test_session_stream_needs_no_state_per_player(spark, sf001, tmp_path):
    """Rows are reduced to spans by built-in functions, not handed to Python player by player."""
    t = Tables(spark, sf001)
    query = streaming.session_duration_stream(
        streaming.event_source(spark, sf001), t.devices, str(tmp_path / "ck"), str(tmp_path / "pub")
    )
    query.awaitTermination()
    assert query.lastProgress.numInputRows >= t.game_events.count()
    assert not query.lastProgress.stateOperators


def test_session_stream_empty_file_publishes_unchanged_mart(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    events, devices = t.game_events, t.devices
    landing, ck, pub = str(tmp_path / "landing"), str(tmp_path / "ck"), str(tmp_path / "pub")
    os.makedirs(landing)
    _land(events, landing, "game_events-1.parquet")
    streaming.session_duration_stream(streaming.event_source(spark, landing), devices, ck, pub).awaitTermination()
    _land(events.limit(0), landing, "game_events-2.parquet")
    streaming.session_duration_stream(streaming.event_source(spark, landing), devices, ck, pub).awaitTermination()
    assert _rows(streaming.published(spark, pub)) == _rows(sessions.session_duration_by_number(events, devices))


def test_ingest_mends_names_and_drops_retries_across_batches(spark, tmp_path):
    def row(event, level=1, param1=None, day=1):
        return (7, 1, datetime(2026, 3, day, 8), date(2026, 3, day), event, level, param1)

    landing, store = str(tmp_path / "landing"), ingest.EventStore(spark, str(tmp_path / "store"))
    os.makedirs(landing)
    files = [
        [row("level_failed", 1, 5.0), row(" LEVEL_Failed\t", 1, 5.0), row("level_fail"), row("app_start", None)],
        [row("Level_failed", 1, 5.0), row("level_fail"), row("level_started", None), row("app_start", 0, day=2)],
    ]
    for number, rows in enumerate(files):
        _land(spark.createDataFrame(rows, schemas.GAME_EVENTS), landing, f"game_events-{number}.parquet")
        ingest.ingest_stream(streaming.event_source(spark, landing), store, str(tmp_path / "ck")).awaitTermination()
    expected = [(date(2026, 3, 1), 7, 3, 2, 2), (date(2026, 3, 2), 1, 0, 0, 1)]
    assert [tuple(r) for r in _rows(store.report())] == expected
    store.add(spark.createDataFrame(files[1], schemas.GAME_EVENTS), 1)  # repeated after a stop
    assert [tuple(r) for r in _rows(store.report())] == expected
    assert sorted(r.event for r in store.clean().collect()) == ["app_start", "app_start", "level_failed"]
    assert {(r.event, r.reason) for r in store.quarantined().collect()} == {
        ("level_fail", "unknown_event"), ("level_started", "missing_level")
    }


def test_ingest_does_not_depend_on_how_files_are_split(spark, sf001, tmp_path):
    events = Tables(spark, sf001).game_events
    whole, split = (ingest.EventStore(spark, str(tmp_path / name)) for name in ("whole", "split"))
    whole.add(events, 0)
    part = F.pmod(F.xxhash64("server_time", "event"), F.lit(3))
    for batch in range(3):
        split.add(events.where(part == 2 - batch), batch)
    assert _rows(split.report()) == _rows(whole.report())
    assert _rows(split.clean()) == _rows(whole.clean())
    assert _rows(whole.clean()) == _rows(whole.clean().distinct())


def test_ingest_moves_rows_between_tasks_once(spark, sf001, capsys):
    events = Tables(spark, sf001).game_events
    fresh = ingest.EventStore.landed(events.where("level is null or level < 5"), events.where("level = 3"), 1)
    fresh.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    assert fresh.count() == events.where("level is null or level < 5 and level != 3").distinct().count()


def test_ingest_without_rows(spark, tmp_path):
    store = ingest.EventStore(spark, str(tmp_path / "store"))
    assert store.report().collect() == []
    store.add(spark.createDataFrame([], schemas.GAME_EVENTS), 0)
    assert store.report().collect() == [] and store.clean().collect() == []
