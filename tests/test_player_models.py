"""Fitted level difficulty and return predictions: against a direct solution, and on held-out players.

Small event logs here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse.operators.prediction import day7_return_prediction
from gamepulse.operators.skill import skill_adjusted_level_difficulty
from gamepulse.plans import jobs
from gamepulse.sources import schemas
from gamepulse.sources.tables import Tables


def direct_fit(player: np.ndarray, level: np.ndarray, failed: np.ndarray) -> np.ndarray:
    """Difficulties by Newton's method on all skills and difficulties at once."""
    players, levels = player.max() + 1, level.max() + 1
    x = np.zeros(players + levels)
    for _ in range(60):
        p = 1 / (1 + np.exp(x[player] - x[players + level]))
        slope, curve = x.copy(), np.eye(len(x))
        np.add.at(slope, player, failed - p)
        np.add.at(slope, players + level, p - failed)
        for a, b, sign in ((player, player, 1), (players + level, players + level, 1), (player, players + level, -1), (players + level, player, -1)):
            np.add.at(curve, (a, b), sign * p * (1 - p))
        step = np.linalg.solve(curve, slope)
        x -= step * min(1, 2 / np.abs(step).max())
    assert np.abs(step).max() < 1e-9
    return x[players:]


def test_difficulty_equals_a_direct_solution(spark, sf001):
    events = Tables(spark, sf001).game_events
    rows = events.where("event in ('level_completed', 'level_failed') and level is not null").select("device_id", "level", "event").toPandas()
    _, player = np.unique(rows["device_id"], return_inverse=True)
    levels, level = np.unique(rows["level"], return_inverse=True)
    expected = 100 / (1 + np.exp(-direct_fit(player, level, (rows["event"] == "level_failed").to_numpy(float))))
    found = skill_adjusted_level_difficulty(events).orderBy("level").toPandas()
    assert found["level"].tolist() == levels.tolist()
    assert found["outcomes"].sum() == len(rows)
    np.testing.assert_allclose(found["adjusted_fail_percent"], expected, rtol=1e-3)


def test_difficulty_allows_for_skill(spark):
    """Only good players reach level 2: it looks as hard as level 1, but is harder."""
    t = datetime(2021, 11, 17)
    rows = []
    for player in range(60):
        good = player % 2 == 0
        outcomes = [(1, i >= (8 if good else 2)) for i in range(10)] + [(2, i >= 5) for i in range(10 * good)]
        rows += [(player, 1, t, t.date(), "level_failed" if f else "level_completed", l, None) for l, f in outcomes]
    found = {r.level: r for r in skill_adjusted_level_difficulty(spark.createDataFrame(rows, schemas.GAME_EVENTS)).collect()}
    assert found[1].fail_percent == found[2].fail_percent == 50
    assert found[2].adjusted_fail_percent > found[1].adjusted_fail_percent + 10


def test_no_outcomes_no_difficulty(spark):
    assert skill_adjusted_level_difficulty(spark.createDataFrame([], schemas.GAME_EVENTS)).collect() == []


@pytest.fixture(scope="module")
def predictions(spark, sf01):
    return jobs.day7_return_prediction(spark, sf01).toPandas()


def test_predictions_cover_all_players(spark, sf01, predictions):
    devices = Tables(spark, sf01).devices
    assert len(predictions) == devices.count() == predictions["device_id"].nunique()
    assert predictions["probability"].between(0, 1).all()
    assert not predictions.loc[predictions["came_back"].isna(), "held_out"].any()


def test_held_out_players_are_predicted_better_than_by_the_average(spark, sf01):
    """On enough players; the larger tables have them."""
    found = jobs.day7_return_prediction(spark, sf01.replace("sf0.01", "sf0.1")).toPandas()
    known = found[found["came_back"].notna()]
    y, out = known["came_back"].astype(float), known["held_out"].astype(bool)
    assert out.sum() >= 1000 and 0.15 < out.mean() < 0.25
    average = y[~out].mean()

    def loss(p):
        return -np.log(np.where(y[out] == 1, p, 1 - p)).mean()

    assert loss(known["probability"][out]) < loss(average)


def test_later_events_have_no_influence(spark, sf01, predictions):
    t = Tables(spark, sf01)
    first_days = t.devices.select("device_id", "first_date")
    early = t.game_events.join(first_days, "device_id", "left").where("first_date is null or server_date <= first_date")
    again = day7_return_prediction(t.devices, early.drop("first_date")).toPandas()
    both = predictions.merge(again, on="device_id")
    np.testing.assert_allclose(both["probability_x"], both["probability_y"], atol=1e-6)


def test_nobody_to_learn_from(spark):
    t = datetime(2021, 11, 17)
    devices = spark.createDataFrame([(1, t.date(), [t.date()], None), (2, t.date(), None, "US")], schemas.DEVICES)
    events = spark.createDataFrame([(1, 1, t + timedelta(hours=1), t.date(), "app_start", 0, None)], schemas.GAME_EVENTS)
    found = day7_return_prediction(devices, events).where(F.col("came_back").isNull() & ~F.col("held_out"))
    assert [r.probability for r in found.collect()] == [0.5, 0.5]


def test_segments_are_close_and_complete(spark, sf01):
    found = jobs.player_segments(spark, sf01).toPandas()
    events = Tables(spark, sf01).game_events
    assert len(found) == events.select("device_id").distinct().count()
    assert set(found["segment"]) == set(range(5))
    measures = found[["active_days", "sessions", "failures", "furthest_level"]]
    assert found.groupby(list(measures))["segment"].nunique().max() == 1
    x = np.log1p(measures.to_numpy(float))
    x = (x - x.mean(axis=0)) / x.std(axis=0)

    def means(segment):
        return np.array([x[segment == k].mean(axis=0) for k in range(5)])

    def distances(centres):
        return ((x[:, None] - centres) ** 2).sum(axis=2)

    own = found["segment"].to_numpy()
    to_means = distances(means(own))
    assert (to_means.argmin(axis=1) != own).mean() <= 0.001
    best, rng = np.inf, np.random.default_rng(1)
    for _ in range(40):  # plain k-means from many random starts
        segment = distances(x[rng.choice(len(x), 5, replace=False)]).argmin(axis=1)
        for _ in range(60):
            if len(set(segment)) < 5:
                break
            segment = distances(means(segment)).argmin(axis=1)
        else:
            best = min(best, distances(means(segment)).min(axis=1).sum())
    assert to_means[np.arange(len(x)), own].sum() <= 1.05 * best


def test_segments_of_few_players(spark):
    t = datetime(2021, 11, 17)
    events = [(d, 1, t, t.date(), "app_start", 0, None) for d in (1, 2)]
    assert len({r.segment for r in jobs.segments.player_segments(spark.createDataFrame(events, schemas.GAME_EVENTS)).collect()}) == 1
    assert jobs.segments.player_segments(spark.createDataFrame([], schemas.GAME_EVENTS)).collect() == []
