"""Small hand-built tables with the awkward cases each metric must get right.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gamepulse.sources import schemas

D0 = date(2021, 11, 17)


def _days(first: date, offsets) -> list | None:
    return None if offsets is None else [first + timedelta(days=o) for o in offsets]


def devices(spark: SparkSession) -> DataFrame:
    rows = [
        (1, D0, _days(D0, [0, 1, 7]), "AD"),  # retained on both days
        (2, D0, _days(D0, [0, 2, 6, 8]), "AD"),  # near misses
        (3, D0, _days(D0, [1, 0, 1]), "AD"),  # unsorted and repeated
        (4, D0, _days(D0, [0, 7]), ""),  # day 7 without day 1, empty country
        (5, D0, [], None),  # empty array, NULL country: same group as player 4
        (6, date(2021, 11, 18), _days(date(2021, 11, 18), [0, 1]), "AD"),
        (7, date(2021, 12, 31), _days(date(2021, 12, 31), [0, 1, 7]), "US"),  # year boundary
        (8, date(2021, 11, 18), None, "AD"),  # NULL array: an install, never retained
        (9, date(2021, 11, 18), [None, date(2021, 11, 20)], "AD"),  # NULL element, no match
    ]
    return spark.createDataFrame(rows, schemas.DEVICES)


def lose_rate_events(spark: SparkSession) -> DataFrame:
    """(device, level, starts, fails) expanded into rows, plus an app_start and a completion each."""
    spec = [
        (1, 1, 32, 1),  # rounding tie at 3.125
        (4, 1, 1, 1),  # empty country
        (5, 1, 1, 0),  # NULL country
        (99, 1, 2, 0),  # no player row
        (1, 2, 1, 2),  # rate above 1
        (1, 3, 0, 1),  # no start, dropped
        (7, 0, 1, 0),  # level 0 kept
        (7, 4, 1, 2),  # ties with level 2
    ]
    t0 = datetime(2021, 11, 17, 8, 0, 0)
    rows = []
    for device, level, starts, fails in spec:
        rows.append((device, 1, t0, t0.date(), "app_start", 0, None))
        rows.append((device, 1, t0, t0.date(), "level_completed", level, 10.0))
        rows += [(device, 1, t0, t0.date(), "level_started", level, None)] * starts
        rows += [(device, 1, t0, t0.date(), "level_failed", level, 5.0)] * fails
    rows.append((1, 1, t0, t0.date(), "LEVEL_FAILED", 1, 5.0))  # case variant: not a failure
    rows.append((1, 1, t0, t0.date(), "level_started ", 1, None))  # trailing space: not a start
    return spark.createDataFrame(rows, schemas.GAME_EVENTS)


def session_events(spark: SparkSession) -> DataFrame:
    def t(hms: str) -> datetime:
        return datetime.fromisoformat(f"2021-11-17T{hms}")

    spans = [
        (1, 50, ["08:00:00", "08:00:09"]),  # 9 s: too short; ids not in time order
        (1, 40, ["09:00:00", "09:00:10"]),  # 10 s: lower bound, kept
        (1, 30, ["10:00:00", "14:00:00"]),  # 14400 s: upper bound, kept
        (1, 20, ["15:00:00", "19:00:01"]),  # 14401 s: too long
        (2, 40, ["09:00:00.900000", "09:00:10.100000"]),  # 10 boundaries crossed
        (2, 41, ["11:00:00"]),  # one event: 0 s
        (99, 1, ["12:00:00", "12:01:00"]),  # no player row
        (99, 2, ["12:00:00", "12:02:00"]),  # same start as session 1
    ]
    rows = []
    for device, session, times in spans:
        for i, hms in enumerate(times):
            ts = t(hms)
            rows.append((device, session, ts, ts.date(), "app_start" if i == 0 else "level_started", i, None))
    rows.append(rows[0])  # an exact repeat changes nothing
    return spark.createDataFrame(rows, schemas.GAME_EVENTS)
