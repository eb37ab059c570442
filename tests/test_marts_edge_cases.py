"""The three marts on hand-built tables covering their edge cases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from gamepulse.functions.columns import percent
from gamepulse.operators import dashboard, levels, retention, sessions
from tests import fixtures


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cohort_retention_cases(spark):
    mart = retention.cohort_retention(fixtures.devices(spark))
    got = _rows(mart, "first_date", "country", "installs", "retained_d1", "retained_d7",
                "retention_d1_percent", "retention_d7_percent")
    assert got == [
        (date(2021, 11, 17), "AD", 3, 2, 1, 66.67, 33.33),
        (date(2021, 11, 17), "Unknown", 2, 0, 1, 0.0, 50.0),
        (date(2021, 11, 18), "AD", 3, 1, 0, 33.33, 0.0),
        (date(2021, 12, 31), "US", 1, 1, 1, 100.0, 100.0),
    ]


def test_cohort_keys_are_unique_and_never_blank(spark):
    mart = retention.cohort_retention(fixtures.devices(spark))
    assert mart.count() == mart.select("first_date", "country").distinct().count()
    assert mart.where(F.coalesce(F.col("country"), F.lit("")) == "").count() == 0


def test_percent_rounds_halves_to_even(spark):
    df = spark.createDataFrame([(1, 32), (1, 8), (2, 3), (1, 3), (0, 5), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(percent("a", "b")).collect()]
    assert got == [3.12, 12.5, 66.67, 33.33, 0.0, None]


def test_lose_rate_cases(spark):
    mart = levels.lose_rate_by_level(fixtures.lose_rate_events(spark), fixtures.devices(spark))
    got = _rows(mart, "level", "country", "level_starts", "level_fails", "lose_rate_percent")
    assert got == [
        (0, "US", 1, 0, 0.0),
        (1, "AD", 32, 1, 3.12),
        (1, "Unknown", 4, 1, 25.0),
        (2, "AD", 1, 2, 200.0),
        (4, "US", 1, 2, 200.0),
    ]


def test_level_ranks_keep_ties(spark):
    mart = levels.lose_rate_by_level(fixtures.lose_rate_events(spark), fixtures.devices(spark))
    ranked = _rows(dashboard.level_difficulty_rank(mart), "level", "avg_lose_rate_percent", "level_rank")
    assert ranked == [(0, 0.0, 3), (1, 14.06, 2), (2, 200.0, 1), (4, 200.0, 1)]
    assert sorted(r.level for r in dashboard.hardest_levels(mart, n=1).collect()) == [2, 4]


def test_real_levels_drop_level_zero(spark):
    mart = levels.lose_rate_by_level(fixtures.lose_rate_events(spark), fixtures.devices(spark), min_level=1)
    assert sorted({r.level for r in mart.collect()}) == [1, 2, 4]


def test_session_spans_count_second_boundaries(spark):
    spans = sessions.session_spans(fixtures.session_events(spark))
    got = dict(((r.device_id, r.session), r.session_duration_sec) for r in spans.collect())
    assert got == {(1, 50): 9, (1, 40): 10, (1, 30): 14400, (1, 20): 14401, (2, 40): 10, (2, 41): 0,
                   (99, 1): 60, (99, 2): 120}


def _duration(spark, number_first):
    mart = sessions.session_duration_by_number(
        fixtures.session_events(spark), fixtures.devices(spark), number_first=number_first
    )
    return {(r.session_number, r.country): (r.sessions_count, r.avg_session_duration_sec) for r in mart.collect()}


def test_session_duration_filters_before_numbering(spark):
    assert _duration(spark, False) == {
        (1, "AD"): (2, 10.0),
        (1, "Unknown"): (1, 60.0),
        (2, "AD"): (1, 14400.0),
        (2, "Unknown"): (1, 120.0),
    }


def test_session_duration_numbered_first(spark):
    assert _duration(spark, True) == {
        (1, "AD"): (1, 10.0),
        (1, "Unknown"): (1, 60.0),
        (2, "AD"): (1, 10.0),
        (2, "Unknown"): (1, 120.0),
        (3, "AD"): (1, 14400.0),
    }


def test_numbering_spans_days_exactly(spark):
    """Numbering inside (player, day) plus day offsets equals one global row_number per player."""
    from pyspark.sql import Window

    rows = []
    for device in (1, 2):
        for i in range(40):
            rows.append((device, i, f"2021-11-{10 + (i * 7) % 9:02d} {i % 24:02d}:00:00", (i * 37) % 500))
    df = spark.createDataFrame(rows, "device_id long, session long, ts string, d long").select(
        "device_id", "session",
        F.to_timestamp_ntz("ts").alias("session_start"),
        F.to_timestamp_ntz("ts").alias("session_end"),
        F.col("d").alias("session_duration_sec"),
    )
    numbered = sessions.number_sessions(df)
    w = Window.partitionBy("device_id").orderBy("session_start", "session")
    expected = df.withColumn("n", F.row_number().over(w).cast("long"))
    got = {(r.device_id, r.session): r.session_number for r in numbered.collect()}
    want = {(r.device_id, r.session): r.n for r in expected.collect()}
    assert got == want


def test_sessions_without_player_id_are_numbered_as_one_player(spark):
    """A NULL device_id is one group, as in a window partitioned by player, and its country is 'Unknown'."""
    from pyspark.sql import Window

    rows = [(d, i, f"2021-11-17 {(i * 5) % 24:02d}:00:00", 30 + i) for d in (None, 1) for i in range(6)]
    df = spark.createDataFrame(rows, "device_id long, session long, ts string, d long").select(
        "device_id", "session",
        F.to_timestamp_ntz("ts").alias("session_start"),
        F.to_timestamp_ntz("ts").alias("session_end"),
        F.col("d").alias("session_duration_sec"),
    )
    numbered = sessions.number_sessions(df, fixtures.devices(spark))
    w = Window.partitionBy("device_id").orderBy("session_start", "session")
    want = {(r.device_id, r.session): r.n for r in df.withColumn("n", F.row_number().over(w)).collect()}
    got = {(r.device_id, r.session): r.session_number for r in numbered.collect()}
    assert got == want
    assert {r.country for r in numbered.where(F.col("device_id").isNull()).collect()} == {"Unknown"}


def test_weekly_roll_ups(spark):
    mart = retention.cohort_retention(fixtures.devices(spark))
    avg = {r.week_start: (r.cohorts, r.avg_retention_d1_percent, r.avg_retention_d7_percent)
           for r in dashboard.weekly_retention_average(mart, min_installs=1).collect()}
    assert avg[date(2021, 11, 15)] == (3, (6667 + 0 + 3333) / 3 / 100, (3333 + 5000 + 0) / 3 / 100)
    weighted = {r.week_start: (r.installs, r.retained_d1, r.retained_d7, r.retention_d1_percent)
                for r in retention.weekly_retention_weighted(fixtures.devices(spark)).collect()}
    assert weighted[date(2021, 11, 15)] == (8, 3, 2, 37.5)
    assert weighted[date(2021, 12, 27)] == (1, 1, 1, 100.0)


def test_empty_inputs_give_empty_marts_with_schema(spark):
    devices = fixtures.devices(spark).limit(0)
    events = fixtures.session_events(spark).limit(0)
    r = retention.cohort_retention(devices)
    s = sessions.session_duration_by_number(events, devices)
    lr = levels.lose_rate_by_level(events, devices)
    assert r.count() == 0 and s.count() == 0 and lr.count() == 0
    assert r.columns[:3] == ["first_date", "country", "installs"]
    assert s.columns == ["session_number", "country", "sessions_count", "avg_session_duration_sec",
                         "avg_session_duration_min"]
