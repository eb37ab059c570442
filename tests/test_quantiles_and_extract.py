"""Approximate quantiles against exact ranks, and the dashboard extract against the marts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from gamepulse.plans import jobs
from gamepulse.operators import sessions
from gamepulse.sources.tables import Tables


def test_quantiles_are_present_values_near_the_exact_ranks(spark, sf01):
    t = Tables(spark, sf01)
    numbered = sessions.numbered_sessions(sessions.session_spans(t.game_events), t.devices)
    approx = {(r.session_number, r.country): r for r in sessions.session_duration_quantiles(numbered).collect()}
    exact = (
        numbered.groupBy("session_number", "country")
        .agg(F.array_sort(F.collect_list("session_duration_sec")).alias("d"))
        .collect()
    )
    assert len(exact) == len(approx)
    for row in exact:
        got = approx[(row.session_number, row.country)]
        d = row.d
        n = len(d)
        assert got.sessions_count == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, got.p50_sec), (0.9, got.p90_sec)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(d) if x == value]
            assert ranks, f"{value} is not a duration of the group"
            assert min(abs(r - target) for r in ranks) <= slack


def test_dashboard_extract_matches_the_marts(spark, sf001):
    manifest = {r.mart: r for r in jobs.dashboard_extract_refresh(spark, sf001).collect()}
    assert set(manifest) == {"retention_by_country", "lose_rate_by_level", "session_duration_by_number"}
    lose = spark.read.parquet(manifest["lose_rate_by_level"].path)
    assert manifest["lose_rate_by_level"].row_count == lose.count() == jobs.lose_rate_by_level(spark, sf001).count()
    assert manifest["retention_by_country"].columns.split(",") == jobs.cohort_retention(spark, sf001).columns
