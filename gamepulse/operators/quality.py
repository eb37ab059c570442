"""Data-quality audits and reconciliations.

Each check is a Spark job over whole tables that returns a DataFrame of
findings, rather than a spot check of one group. Reconciliations recount a
mart along a second code path and compare every key, matching NULL keys to
NULL keys. They compare the normalised country on both sides, so the
'Unknown' group is checked like any other.

Single-row results that need a table-wide total use scalar subqueries
(``DataFrame.scalar``), which Spark evaluates once as a separate aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.columns import (
    KNOWN_EVENTS,
    LEVEL_FAILED,
    LEVEL_STARTED,
    active_on_day,
    is_missing_country,
    is_placeholder_country,
    normalized_country,
    ratio,
)
from gamepulse.operators.sessions import MAX_SESSION_SEC, MIN_SESSION_SEC, is_valid_duration

RATE_TOLERANCE = 1e-9


def _both_equal(a: Column, b: Column) -> Column:
    """True when both values are present and equal."""
    return F.coalesce(a == b, F.lit(False))


def _full_join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys`` with NULL equal to NULL, keys coalesced into one column each."""
    lk = left.select(*[F.col(k).alias(f"_l_{k}") for k in keys], *[c for c in left.columns if c not in keys])
    rk = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    joined = lk.join(rk, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys],
        *[c for c in joined.columns if not c.startswith(("_l_", "_r_"))],
    )


def reconcile_retention(mart: DataFrame, devices: DataFrame) -> DataFrame:
    """Compare every retention mart row with a recount from per-player 0/1 flags."""
    recount = devices.groupBy(F.col("first_date"), normalized_country().alias("country")).agg(
        F.count(F.lit(1)).alias("recount_installs"),
        F.sum(active_on_day(1).cast("long")).cast("long").alias("recount_retained_d1"),
        F.sum(active_on_day(7).cast("long")).cast("long").alias("recount_retained_d7"),
    )
    mart_side = mart.select(
        "first_date",
        "country",
        F.col("installs").alias("mart_installs"),
        F.col("retained_d1").alias("mart_retained_d1"),
        F.col("retained_d7").alias("mart_retained_d7"),
    )
    j = _full_join_on_keys(mart_side, recount, ["first_date", "country"])
    ok = (
        _both_equal(F.col("mart_installs"), F.col("recount_installs"))
        & _both_equal(F.col("mart_retained_d1"), F.col("recount_retained_d1"))
        & _both_equal(F.col("mart_retained_d7"), F.col("recount_retained_d7"))
    )
    return j.select(
        "first_date",
        "country",
        "mart_installs",
        "mart_retained_d1",
        "mart_retained_d7",
        "recount_installs",
        "recount_retained_d1",
        "recount_retained_d7",
        ok.alias("ok"),
    )


def recount_lose_rate(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Starts and failures per (level, country), recounted along a second path.

    Rows are counted per (player, level, event name), joined to the players,
    and only then spread into start and failure columns - a different route
    from the mart's conditional counts. Counting per player first also keeps
    the hot test device from reaching the join as raw rows.
    """
    per_name = (
        events.where(F.col("event").isin(LEVEL_STARTED, LEVEL_FAILED))
        .groupBy("device_id", "level", "event")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(devices.select("device_id", "country"), "device_id", "left")
    )
    counts = per_name.groupBy(F.col("level"), normalized_country().alias("country")).agg(
        F.coalesce(F.sum(F.when(F.col("event") == LEVEL_STARTED, F.col("_n"))), F.lit(0)).cast("long").alias("recount_starts"),
        F.coalesce(F.sum(F.when(F.col("event") == LEVEL_FAILED, F.col("_n"))), F.lit(0)).cast("long").alias("recount_fails"),
    )
    counts = counts.where(F.col("recount_starts") > 0)
    return counts.withColumn("recount_rate", ratio("recount_fails", "recount_starts"))


def _rate_ok(a: Column, b: Column, tol: float) -> Column:
    return F.coalesce(F.abs(a - b) < F.lit(tol), a.isNull() & b.isNull())


def _lose_rate_comparison(j: DataFrame, tol: float, absent_ok: bool) -> DataFrame:
    if absent_ok:
        both_absent = F.col("mart_starts").isNull() & F.col("recount_starts").isNull()
        ok_s = _both_equal(F.col("mart_starts"), F.col("recount_starts")) | both_absent
        ok_f = _both_equal(F.col("mart_fails"), F.col("recount_fails")) | both_absent
    else:
        ok_s = _both_equal(F.col("mart_starts"), F.col("recount_starts"))
        ok_f = _both_equal(F.col("mart_fails"), F.col("recount_fails"))
    return j.select(
        "level",
        "country",
        "mart_starts",
        "mart_fails",
        "mart_rate",
        "recount_starts",
        "recount_fails",
        "recount_rate",
        ok_s.alias("ok_starts"),
        ok_f.alias("ok_fails"),
        _rate_ok(F.col("mart_rate"), F.col("recount_rate"), tol).alias("ok_rate"),
    )


def _lose_rate_mart_side(mart: DataFrame) -> DataFrame:
    return mart.select(
        "level",
        "country",
        F.col("level_starts").alias("mart_starts"),
        F.col("level_fails").alias("mart_fails"),
        F.col("lose_rate").alias("mart_rate"),
    )


def reconcile_lose_rate(
    mart: DataFrame, events: DataFrame, devices: DataFrame, tol: float = RATE_TOLERANCE
) -> DataFrame:
    """Compare every lose-rate mart row with a recount from raw events, field by field."""
    j = _full_join_on_keys(_lose_rate_mart_side(mart), recount_lose_rate(events, devices), ["level", "country"])
    return _lose_rate_comparison(j, tol, absent_ok=False)


def reconcile_lose_rate_group(
    mart: DataFrame,
    events: DataFrame,
    devices: DataFrame,
    level: int,
    country: str,
    tol: float = RATE_TOLERANCE,
) -> DataFrame:
    """Recount a single (level, normalised country) group and compare; always one row.

    The level filter reaches the event scan. A side lacking the group shows
    NULLs, and its flags are false unless both sides lack it.
    """
    in_group = (F.col("level") == F.lit(level)) & (F.col("country") == F.lit(country))
    mart_side = _lose_rate_mart_side(mart).where(in_group)
    recount = recount_lose_rate(events.where(F.col("level") == F.lit(level)), devices).where(in_group)
    # Keys are unique, so each side holds at most one row; its values travel as
    # one struct-valued scalar subquery (NULL when the side lacks the group).
    m = mart_side.select(F.max(F.struct("mart_starts", "mart_fails", "mart_rate"))).scalar()
    r = recount.select(F.max(F.struct("recount_starts", "recount_fails", "recount_rate"))).scalar()
    one = mart.sparkSession.range(1).select(
        F.lit(level).cast("int").alias("level"),
        F.lit(country).alias("country"),
        m["mart_starts"].alias("mart_starts"),
        m["mart_fails"].alias("mart_fails"),
        m["mart_rate"].alias("mart_rate"),
        r["recount_starts"].alias("recount_starts"),
        r["recount_fails"].alias("recount_fails"),
        r["recount_rate"].alias("recount_rate"),
    )
    return _lose_rate_comparison(one, tol, absent_ok=True)


def reconcile_session_duration(
    mart: DataFrame,
    numbered: DataFrame,
    spans: DataFrame,
    min_sec: int = MIN_SESSION_SEC,
    max_sec: int = MAX_SESSION_SEC,
    tol: float = RATE_TOLERANCE,
) -> DataFrame:
    """Compare the session mart with a recount from numbered sessions, plus a total check.

    ``ok_total`` (the same on every row) checks that the mart's counts add up
    to the number of spans of valid length.
    """
    recount = numbered.groupBy("session_number", "country").agg(
        F.count(F.lit(1)).alias("recount_count"),
        (F.sum("session_duration_sec") / F.count(F.lit(1))).alias("recount_avg_sec"),
    )
    mart_side = mart.select(
        "session_number",
        "country",
        F.col("sessions_count").alias("mart_count"),
        F.col("avg_session_duration_sec").alias("mart_avg_sec"),
    )
    j = _full_join_on_keys(mart_side, recount, ["session_number", "country"])
    a, b = F.col("mart_avg_sec"), F.col("recount_avg_sec")
    rel = F.abs(a - b) <= F.lit(tol) * F.greatest(F.abs(a), F.abs(b))
    kept_spans = spans.where(is_valid_duration(min_sec, max_sec)).select(F.count(F.lit(1))).scalar()
    mart_total = mart.select(F.sum("sessions_count")).scalar()
    return j.select(
        "session_number",
        "country",
        "mart_count",
        "mart_avg_sec",
        "recount_count",
        "recount_avg_sec",
        _both_equal(F.col("mart_count"), F.col("recount_count")).alias("ok_count"),
        F.coalesce(rel, F.lit(False)).alias("ok_mean"),
        F.coalesce(mart_total == kept_spans, F.lit(False)).alias("ok_total"),
    )


def country_audit(devices: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Missing and placeholder countries in the raw player table and in each mart.

    ``passed`` means no row has a NULL or empty country. The raw table fails by
    design; every mart must pass.
    """
    sources = {"devices": devices.select("country")}
    sources.update({name: m.select("country") for name, m in marts.items()})
    parts = []
    for name, df in sources.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(is_missing_country()).alias("missing_count"),
                F.count_if(is_placeholder_country()).alias("unknown_count"),
            ).select(F.lit(name).alias("source"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("missing_count") == 0)


def country_examples(devices: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` players (smallest ids) with a missing country, and ``k`` with the placeholder.

    Each half is a distributed top-k (``orderBy`` + ``limit``): every task keeps
    its own ``k`` smallest ids, so no task ever sees all matching players.
    """
    missing = devices.where(is_missing_country()).orderBy("device_id").limit(k)
    unknown = devices.where(is_placeholder_country()).orderBy("device_id").limit(k)
    return missing.select(F.lit("missing").alias("kind"), "device_id", "country").unionByName(
        unknown.select(F.lit("unknown").alias("kind"), "device_id", "country")
    )


def country_value_audit(devices: DataFrame) -> DataFrame:
    """Every raw country spelling: players, how the marts will show it, and padding or case problems."""
    c = F.col("country")
    missing = is_missing_country()
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    per_value = devices.groupBy("country").agg(F.count(F.lit(1)).alias("players"))
    return per_value.select(
        "country",
        "players",
        normalized_country().alias("mart_country"),
        missing.alias("is_missing"),
        (~missing & (c != stripped)).alias("has_padding"),
        (~missing & (c != F.upper(c))).alias("not_upper_case"),
    )


def level_cardinality(events: DataFrame) -> DataFrame:
    """Distinct non-NULL levels over all rows, and rows with a NULL level."""
    return events.agg(
        F.count_distinct("level").alias("uniq_levels"),
        F.count_if(F.col("level").isNull()).alias("null_level_rows"),
    )


def mart_key_audit(marts: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Unique keys and no blank country, per mart, in one aggregation each.

    Grouping by the key treats NULL key parts as equal, so the number of
    groups is the number of distinct keys.
    """
    parts = []
    for name, (mart, keys) in marts.items():
        per_key = mart.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"), F.count_if(is_missing_country()).alias("_blank")
        )
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_keys"),
                F.coalesce(F.sum("_blank"), F.lit(0)).cast("long").alias("blank_country_rows"),
            ).select(F.lit(name).alias("mart"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "passed", (F.col("distinct_keys") == F.col("row_count")) & (F.col("blank_country_rows") == 0)
    )


def device_key_audit(devices: DataFrame) -> DataFrame:
    """Whether the player table holds one row per player, as every mart assumes."""
    per_id = devices.groupBy("device_id").agg(F.count(F.lit(1)).alias("_n"))
    out = per_id.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.col("device_id")).alias("distinct_devices"),
        F.count_if(F.col("_n") > 1).alias("repeated_devices"),
    )
    return out.withColumn("passed", F.col("repeated_devices") == 0)


def cohort_maturity_audit(retention_mart: DataFrame, events: DataFrame) -> DataFrame:
    """Flag cohorts too young to have reached day 1 or day 7 by the end of the event log."""
    observed_until = events.select(F.max("server_date")).scalar()
    return retention_mart.select(
        "first_date",
        "country",
        "installs",
        "retained_d1",
        "retained_d7",
        F.coalesce(F.date_add("first_date", 1) <= observed_until, F.lit(False)).alias("d1_mature"),
        F.coalesce(F.date_add("first_date", 7) <= observed_until, F.lit(False)).alias("d7_mature"),
    )


def retention_invariants(retention_mart: DataFrame, devices: DataFrame) -> DataFrame:
    """Installs add up to the player table, retained never exceeds installs, no blank country."""
    device_rows = devices.select(F.count(F.lit(1))).scalar()
    bad = (
        (F.col("retained_d1") > F.col("installs"))
        | (F.col("retained_d7") > F.col("installs"))
        | (F.col("retained_d1") < 0)
        | (F.col("retained_d7") < 0)
    )
    out = retention_mart.agg(
        F.coalesce(F.sum("installs"), F.lit(0)).cast("long").alias("mart_installs"),
        F.count_if(bad).alias("bad_cohorts"),
        F.count_if(is_missing_country()).alias("blank_countries"),
    )
    out = out.select(device_rows.cast("long").alias("device_rows"), "*")
    return out.withColumn(
        "passed",
        (F.col("device_rows") == F.col("mart_installs")) & (F.col("bad_cohorts") == 0) & (F.col("blank_countries") == 0),
    )


def orphan_event_audit(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Events whose player has no ``devices`` row, and players who never sent an event.

    Events are first counted per player (partial aggregation collapses the
    hot test device), and only those per-player counts meet the player table.
    """
    per_player = events.groupBy("device_id").agg(F.count(F.lit(1)).alias("_n"))
    known = devices.select("device_id", F.lit(True).alias("_known"))
    j = per_player.join(known, "device_id", "full")
    orphan = F.col("_known").isNull()
    return j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("event_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_events"),
        F.count_if(orphan).alias("orphan_devices"),
        F.count_if(F.col("_n").isNull()).alias("silent_devices"),
    )


def event_name_audit(events: DataFrame) -> DataFrame:
    """Rows per raw event name, byte for byte, flagging names outside the four known ones."""
    per_name = events.groupBy("event").agg(F.count(F.lit(1)).alias("rows"))
    return per_name.withColumn("known", F.coalesce(F.col("event").isin(*KNOWN_EVENTS), F.lit(False)))


def duplicate_event_audit(events: DataFrame) -> DataFrame:
    """Exact repeated rows (all seven columns equal, NULL equal to NULL) per event name."""
    cols = ["device_id", "session", "server_time", "server_date", "event", "level", "param1"]
    per_row = events.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    out = per_row.groupBy("event").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_groups"),
    )
    return out.select(
        "event", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"), "repeated_groups"
    )


def event_date_profile(events: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Daily volume by partition date: rows, players, sessions and late rows.

    A row is late when its ``server_time`` is ``late_after_hours`` or more after
    the end of its ``server_date``. Distinct counts come from successive
    group-bys (session, then player, then date), each reduced map-side, rather
    than several ``count(DISTINCT)`` that would replicate every row.
    """
    day_end = F.date_add("server_date", 1).cast("timestamp_ntz")
    late = F.col("server_time") >= day_end + F.make_interval(hours=F.lit(late_after_hours))
    per_session = events.groupBy("server_date", "device_id", "session").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(late).alias("_late")
    )
    per_device = per_session.groupBy("server_date", "device_id").agg(
        F.sum("_n").alias("_n"), F.sum("_late").alias("_late"), F.count(F.lit(1)).alias("_sessions")
    )
    return per_device.groupBy("server_date").agg(
        F.sum("_n").cast("long").alias("events"),
        F.count(F.lit(1)).alias("devices"),
        F.sum("_sessions").cast("long").alias("sessions"),
        F.sum("_late").cast("long").alias("late_rows"),
    )


def server_date_mismatch_audit(events: DataFrame) -> DataFrame:
    """Rows per difference in days between ``server_date`` and the date of ``server_time``."""
    offset = F.datediff("server_date", F.to_date("server_time")).cast("int")
    return events.groupBy(offset.alias("day_offset")).agg(F.count(F.lit(1)).alias("rows"))


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each input table, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_sample(df: DataFrame, k: int = 5) -> DataFrame:
    """Any ``k`` rows. Without an order, Spark stops reading once it has them."""
    return df.limit(k)


def mart_preview(mart: DataFrame, order_by: Sequence[str], k: int = 10) -> DataFrame:
    """The first ``k`` rows of a sorted mart with the mart's total row count on every row.

    Ascending sorts put NULL first; strings compare by code point. The mart is
    read twice, so pass a stored one.
    """
    total = mart.select(F.count(F.lit(1))).scalar()
    return mart.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(k).withColumn("total_rows", total)
