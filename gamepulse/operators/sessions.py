"""Session spans, session numbering and session duration by session number.

A session is the rows sharing (device_id, session), of any event name; the
client supplies the id, so sessions are grouped, not inferred from time gaps.
Its duration counts whole-second boundaries crossed between the first and the
last ``server_time``. Late rows stretch a session; repeated rows change nothing.

Two orders of work exist. By default outliers (outside 10..14400 s) are removed
first and the survivors are numbered, so "session 1" is a player's first valid
session. With ``number_first=True`` every session is numbered and outliers are
removed afterwards, which leaves gaps in the numbers.

Scale: numbering is a per-player running position, and one test device may
send a large share of all events in many sessions. A plain ``row_number``
partitioned by player would sort all of that player's sessions in one task.
Instead sessions are numbered inside (player, start hour) groups, each group's
size is summed into a per-player running offset over hours (one row per active
player-hour, at most one per session), and the two are added. The heaviest
task then holds one player's sessions of a single hour, and the result is
exactly the global numbering, because the hour is a non-decreasing function of
the start time. The country is attached to the per-hour offsets, not to every
session, so the ``devices`` join also stays free of the hot player's volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.columns import normalized_country, seconds_between

MIN_SESSION_SEC = 10
MAX_SESSION_SEC = 4 * 3600

SPAN_COLUMNS = ["device_id", "session", "session_start", "session_end", "session_duration_sec"]


def session_spans(events: DataFrame) -> DataFrame:
    """First time, last time and duration of each (device_id, session).

    A one-row session lasts 0 s. Players without a ``devices`` row are kept.
    """
    spans = events.groupBy("device_id", "session").agg(
        F.min("server_time").alias("session_start"),
        F.max("server_time").alias("session_end"),
    )
    return with_duration(spans)


def with_duration(spans: DataFrame) -> DataFrame:
    return spans.withColumn(
        "session_duration_sec", seconds_between("session_start", "session_end").cast("long")
    )


def joined_spans(parts: DataFrame) -> DataFrame:
    """The whole span of each session from parts of it (device_id, session, session_start, session_end)."""
    spans = parts.groupBy("device_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    )
    return with_duration(spans)


def is_valid_duration(min_sec: int = MIN_SESSION_SEC, max_sec: int = MAX_SESSION_SEC):
    """Both bounds inclusive."""
    return F.col("session_duration_sec").between(min_sec, max_sec)


def number_sessions(spans: DataFrame, devices: DataFrame | None = None, grain: str = "hour") -> DataFrame:
    """Add ``session_number`` (1, 2, ... per player by start, ties by session id).

    When ``devices`` is given, also add the player's normalised ``country``
    ('Unknown' for players without a row). ``grain`` ('day', 'hour' or
    'minute') sets the time slice numbered in one task; finer slices bound the
    hot player's task more tightly at the cost of a larger offset table.
    """
    if grain not in ("day", "hour", "minute"):
        raise ValueError(f"grain must be 'day', 'hour' or 'minute', not {grain!r}")
    in_slice = Window.partitionBy("device_id", "_slice").orderBy("session_start", "session")
    ranked = spans.withColumn("_slice", F.date_trunc(grain, "session_start")).withColumn(
        "_pos", F.row_number().over(in_slice)
    )

    # Counting by duration asks for the same span columns as the numbering, so both read one shuffle.
    size = F.count("session_duration_sec") + F.count_if(F.col("session_duration_sec").isNull())
    per_slice = ranked.groupBy("device_id", "_slice").agg(size.alias("_n"))
    earlier = Window.partitionBy("device_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        "device_id", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    extra = []
    if devices is not None:
        offsets = offsets.join(devices.select("device_id", "country"), "device_id", "left").withColumn(
            "country", normalized_country("country")
        )
        extra = ["country"]

    # Null-safe keys: sessions without a player id are numbered as one group, as a window would.
    offsets = offsets.withColumnRenamed("device_id", "_o_device").withColumnRenamed("_slice", "_o_slice")
    same_slice = F.col("device_id").eqNullSafe(F.col("_o_device")) & F.col("_slice").eqNullSafe(F.col("_o_slice"))
    numbered = ranked.join(offsets, same_slice)
    return numbered.select(
        *[c for c in spans.columns],
        (F.col("_offset") + F.col("_pos")).cast("long").alias("session_number"),
        *extra,
    )


def numbered_sessions(
    spans: DataFrame,
    devices: DataFrame,
    min_sec: int = MIN_SESSION_SEC,
    max_sec: int = MAX_SESSION_SEC,
    number_first: bool = False,
) -> DataFrame:
    """Sessions of plausible length, numbered per player, with the player's country."""
    valid = is_valid_duration(min_sec, max_sec)
    if number_first:
        return number_sessions(spans, devices).where(valid)
    return number_sessions(spans.where(valid), devices)


def session_duration_by_number(
    events: DataFrame,
    devices: DataFrame,
    min_sec: int = MIN_SESSION_SEC,
    max_sec: int = MAX_SESSION_SEC,
    number_first: bool = False,
) -> DataFrame:
    """Count and mean length of players' 1st, 2nd, ... session by country."""
    numbered = numbered_sessions(session_spans(events), devices, min_sec, max_sec, number_first)
    return duration_by_number(numbered)


def duration_by_number(numbered: DataFrame) -> DataFrame:
    """Aggregate numbered sessions per (session_number, country)."""
    agg = numbered.groupBy("session_number", "country").agg(
        F.count(F.lit(1)).alias("sessions_count"),
        F.avg("session_duration_sec").alias("avg_session_duration_sec"),
    )
    return agg.withColumn("avg_session_duration_min", F.col("avg_session_duration_sec") / F.lit(60.0))


def session_duration_quantiles(numbered: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile duration per (session_number, country).

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates
    partially map-side; with the default accuracy the returned durations are
    within 0.01% of the group size of the exact ranks.
    """
    agg = numbered.groupBy("session_number", "country").agg(
        F.count(F.lit(1)).alias("sessions_count"),
        F.percentile_approx("session_duration_sec", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "session_number",
        "country",
        "sessions_count",
        F.col("_q")[0].cast("double").alias("p50_sec"),
        F.col("_q")[1].cast("double").alias("p90_sec"),
    )


def outlier_profile(spans: DataFrame, min_sec: int = MIN_SESSION_SEC, max_sec: int = MAX_SESSION_SEC) -> DataFrame:
    """How many spans the duration metric keeps, and why it drops the others."""
    d = F.col("session_duration_sec")
    return spans.agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_if(d < min_sec).alias("too_short"),
        F.count_if(d.between(min_sec, max_sec)).alias("valid"),
        F.count_if(d > max_sec).alias("too_long"),
        F.count_if(F.col("session_start") == F.col("session_end")).alias("single_time"),
    )


def session_preview(spans: DataFrame, k: int = 20) -> DataFrame:
    """First ``k`` spans by player, start time and session id (a distributed top-k)."""
    return spans.orderBy("device_id", "session_start", "session").limit(k)
