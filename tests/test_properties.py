"""Property checks on random inputs: numbering and rounding agree with simple exact versions."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from gamepulse.functions.columns import percent
from gamepulse.operators import sessions

BASE = datetime(2026, 3, 2)

span_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=4),  # player
        st.integers(min_value=0, max_value=30),  # session id
        st.integers(min_value=0, max_value=600),  # start, in steps of 437 s from BASE (ties likely)
    ),
    min_size=1,
    max_size=60,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=span_rows)
def test_sliced_numbering_equals_row_number(spark, rows):
    data = [(d, s, BASE + timedelta(seconds=437 * m)) for d, s, m in rows]
    spans = spark.createDataFrame(data, "device_id long, session long, session_start timestamp_ntz").select(
        "device_id", "session", "session_start", F.col("session_start").alias("session_end"),
        F.lit(0).cast("long").alias("session_duration_sec"),
    )
    by_start = Window.partitionBy("device_id").orderBy("session_start", "session")
    want = {(r.device_id, r.session): r.n for r in spans.withColumn("n", F.row_number().over(by_start)).collect()}
    for grain in ("day", "hour", "minute"):
        numbered = sessions.number_sessions(spans, grain=grain).collect()
        got = {(r.device_id, r.session): r.session_number for r in numbered}
        assert got == want, grain


fractions = st.lists(
    # From 4,000 up, the nearest double of a half can lie beside it; test_percent_of_large_denominators has those.
    st.tuples(st.integers(min_value=0, max_value=3999), st.integers(min_value=1, max_value=3999)),
    min_size=1,
    max_size=200,
)


def exact_percent(a: int, b: int) -> float:
    """Half-even rounding of the double a/b*100 to 2 decimals, computed on its exact decimal value."""
    x = Decimal(a / b * 100)
    return float(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=fractions)
def test_percent_is_half_even_on_the_double(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r.p for r in df.select("a", "b", percent("a", "b").alias("p")).orderBy("a", "b").collect()]
    want = [exact_percent(a, b) for a, b in sorted(pairs)]
    assert got == want


def test_percent_of_large_denominators(spark):
    """Halves of a hundredth count as halves even where no double equals them."""
    df = spark.createDataFrame([(1, 4000), (3, 4000), (5, 4000), (1, 3999), (1, 4001)], "a long, b long")
    assert [r.p for r in df.select(percent("a", "b").alias("p")).collect()] == [0.02, 0.08, 0.12, 0.03, 0.02]
