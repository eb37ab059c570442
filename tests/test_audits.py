"""Audits flag what they should: corrupted marts, missing countries, bad keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from gamepulse.operators import levels, quality, retention, sessions
from tests import fixtures


def _corrupt(mart, key_col, change_key, drop_key, extra_row):
    changed = mart.withColumn(
        mart.columns[2], F.when(F.col(key_col) == change_key, F.col(mart.columns[2]) + 1).otherwise(F.col(mart.columns[2]))
    )
    return changed.where(F.col(key_col) != drop_key).unionByName(extra_row)


def test_reconcile_retention_flags_exactly_the_broken_keys(spark):
    devices = fixtures.devices(spark)
    mart = retention.cohort_retention(devices)
    extra = mart.where(F.col("country") == "US").withColumn("country", F.lit("ZZ"))
    broken = (
        mart.withColumn("installs", F.when(F.col("country") == "AD", F.col("installs") + 1).otherwise(F.col("installs")))
        .where(~((F.col("country") == "US")))
        .unionByName(extra)
    )
    result = {(r.first_date.isoformat(), r.country): r.ok for r in quality.reconcile_retention(broken, devices).collect()}
    bad = sorted(k for k, ok in result.items() if not ok)
    assert bad == [("2021-11-17", "AD"), ("2021-11-18", "AD"), ("2021-12-31", "US"), ("2021-12-31", "ZZ")]
    assert result[("2021-11-17", "Unknown")] is True


def test_reconcile_lose_rate_passes_unknown_and_flags_changes(spark):
    events, devices = fixtures.lose_rate_events(spark), fixtures.devices(spark)
    mart = levels.lose_rate_by_level(events, devices)
    clean = quality.reconcile_lose_rate(mart, events, devices).collect()
    assert all(r.ok_starts and r.ok_fails and r.ok_rate for r in clean)
    broken = mart.withColumn("level_fails", F.when(F.col("level") == 2, 9).otherwise(F.col("level_fails")))
    flagged = {(r.level, r.country): (r.ok_starts, r.ok_fails) for r in quality.reconcile_lose_rate(broken, events, devices).collect()}
    assert flagged[(2, "AD")] == (True, False)
    assert flagged[(1, "Unknown")] == (True, True)


def test_reconcile_one_group_compares_normalised_country(spark):
    events, devices = fixtures.lose_rate_events(spark), fixtures.devices(spark)
    mart = levels.lose_rate_by_level(events, devices)
    (row,) = quality.reconcile_lose_rate_group(mart, events, devices, 1, "Unknown").collect()
    assert (row.mart_starts, row.recount_starts, row.mart_fails, row.recount_fails) == (4, 4, 1, 1)
    assert row.ok_starts and row.ok_fails and row.ok_rate
    (absent,) = quality.reconcile_lose_rate_group(mart, events, devices, 77, "Unknown").collect()
    assert absent.mart_starts is None and absent.ok_starts and absent.ok_rate


def test_country_audit_fails_raw_devices_and_passes_marts(spark):
    devices = fixtures.devices(spark)
    marts = {"retention_by_country": retention.cohort_retention(devices)}
    got = {r.source: (r.missing_count, r.passed) for r in quality.country_audit(devices, marts).collect()}
    assert got == {"devices": (2, False), "retention_by_country": (0, True)}


def test_mart_key_audit_catches_duplicates_and_blanks(spark):
    mart = retention.cohort_retention(fixtures.devices(spark))
    dup = mart.unionByName(mart.limit(1)).unionByName(mart.limit(1).withColumn("country", F.lit("")))
    got = {r.mart: r.passed for r in quality.mart_key_audit({"good": (mart, ["first_date", "country"]),
                                                              "bad": (dup, ["first_date", "country"])}).collect()}
    assert got == {"good": True, "bad": False}


def test_device_key_audit_counts_repeats(spark):
    devices = fixtures.devices(spark)
    (row,) = quality.device_key_audit(devices.unionByName(devices.where("device_id = 1"))).collect()
    assert (row.rows, row.distinct_devices, row.repeated_devices, row.passed) == (10, 9, 1, False)


def test_reconcile_session_duration_total(spark):
    events, devices = fixtures.session_events(spark), fixtures.devices(spark)
    spans = sessions.session_spans(events)
    numbered = sessions.numbered_sessions(spans, devices)
    rows = quality.reconcile_session_duration(sessions.duration_by_number(numbered), numbered, spans).collect()
    assert rows and all(r.ok_count and r.ok_mean and r.ok_total for r in rows)


def test_country_value_audit_flags_padding_and_case(spark):
    df = spark.createDataFrame([(1, " US"), (2, "us"), (3, None), (4, ""), (5, "US"), (6, "GB ")],
                               "device_id long, country string")
    got = {r.country: (r.mart_country, r.is_missing, r.has_padding, r.not_upper_case)
           for r in quality.country_value_audit(df).collect()}
    assert got == {
        " US": (" US", False, True, False),
        "us": ("us", False, False, True),
        None: ("Unknown", True, False, False),
        "": ("Unknown", True, False, False),
        "US": ("US", False, False, False),
        "GB ": ("GB ", False, True, False),
    }
