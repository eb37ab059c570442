"""Level difficulty that allows for the skill of the players who reach a level.

Every player has a skill and every level a difficulty; their difference sets the
chance of failing. Both are fitted together, with a penalty on large values, which
leaves exactly one best solution.

The outcomes are reduced to counts per player and level and stored by player. One
pass over them finds each player's best skill for the present difficulties and
adds up, per level, in which direction its difficulty should move. Only these sums
come back: a few numbers per level of the game, however many players there are.
The next difficulties follow from the last few passes (limited-memory BFGS).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.columns import LEVEL_COMPLETED, LEVEL_FAILED, event_is
from gamepulse.sinks import storage

#: Fitted when no difficulty would move further than this; 0.01 changes a percent by 1% of itself at most.
TOLERANCE = 1e-5
MOST_PASSES = 300
#: Passes from which the next step is derived.
MEMORY = 12


def _chance(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def best_skills(player: np.ndarray, players: int, tries: np.ndarray, fails: np.ndarray, difficulty: np.ndarray) -> np.ndarray:
    """Each player's best skill for the given difficulties (one row per player and level)."""
    skill, failed = np.zeros(players), np.bincount(player, fails, players)
    for _ in range(200):
        p = _chance(difficulty - skill[player])
        slope = failed - np.bincount(player, tries * p, players) + skill
        step = np.clip(slope / (1 + np.bincount(player, tries * p * (1 - p), players)), -1, 1)
        skill -= step
        if np.abs(step).max(initial=0) < 1e-10:
            break
    return skill


def _pass(levels: np.ndarray, difficulties: np.ndarray):
    """Tasks that return (place, slope, curvature) per level, and the total loss at place -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, curvature, loss = np.zeros(len(levels)), np.zeros(len(levels)), 0.0
        for batch in batches:
            lists = batch.column(0)
            level, tries, fails = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
            player = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            place = np.searchsorted(levels, level)
            d = difficulties[place]
            skill = best_skills(player, len(lists), tries, fails, d)
            gap = d - skill[player]
            p = _chance(gap)
            loss += (tries * np.logaddexp(0, gap) - fails * gap).sum() + 0.5 * (skill**2).sum()
            weight = tries * p * (1 - p)
            own = weight - weight**2 / (1 + np.bincount(player, weight, len(lists)))[player]
            slope += np.bincount(place, tries * p - fails, len(levels))
            curvature += np.bincount(place, own, len(levels))
        yield pa.RecordBatch.from_pydict({
            "place": np.arange(-1, len(levels)), "slope": np.append(loss, slope), "curvature": np.append(0.0, curvature),
        })

    return run


class _Fit:
    def __init__(self, players: DataFrame, levels: np.ndarray):
        self.players, self.levels = players, levels

    def at(self, difficulties: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, its slopes and its curvatures for these difficulties and the skills that fit them best."""
        parts = self.players.mapInArrow(_pass(self.levels, difficulties), "place long, slope double, curvature double")
        sums = parts.groupBy("place").agg(F.sum("slope").alias("slope"), F.sum("curvature").alias("curvature")).toPandas()
        sums = sums.sort_values("place")
        slope, curvature = sums["slope"].to_numpy(), sums["curvature"].to_numpy()
        return slope[0] + 0.5 * (difficulties**2).sum(), slope[1:] + difficulties, curvature[1:] + 1

    def difficulties(self) -> np.ndarray:
        now = np.zeros(len(self.levels))
        loss, slope, curvature = self.at(now)
        past: list[tuple[np.ndarray, np.ndarray]] = []
        for _ in range(MOST_PASSES):
            if np.abs(slope / curvature).max() < TOLERANCE:
                return now
            step = -_newton_like(slope, curvature, past)
            size = min(1.0, 4 / np.abs(step).max())
            while True:
                new = now + size * step
                new_loss, new_slope, curvature = self.at(new)
                if new_loss <= loss + 1e-4 * size * (step @ slope) + 1e-11 * abs(loss):
                    break
                size /= 4
            if (new - now) @ (new_slope - slope) > 0:
                past = [*past[1 - MEMORY :], (new - now, new_slope - slope)]
            now, loss, slope = new, new_loss, new_slope
        raise ArithmeticError(f"difficulties did not settle in {MOST_PASSES} passes")


def _newton_like(slope: np.ndarray, curvature: np.ndarray, past: list) -> np.ndarray:
    """``slope`` divided by the curvature that the last steps showed."""
    out, shares = slope.copy(), []
    for moved, turned in reversed(past):
        share = (moved @ out) / (moved @ turned)
        out -= share * turned
        shares.append(share)
    out /= curvature
    for (moved, turned), share in zip(past, reversed(shares), strict=True):
        out += (share - (turned @ out) / (moved @ turned)) * moved
    return out


def skill_adjusted_level_difficulty(events: DataFrame) -> DataFrame:
    """Per level: outcomes, the plain percent that failed, and the percent for a player of average skill.

    Outcomes are completions and failures with a level, repeats included. The
    chance that a player fails is 1 / (1 + exp(skill - difficulty)). Skills and
    difficulties minimise the negative log-likelihood plus half the sum of their
    squares.
    """
    spark = events.sparkSession
    rows = events.where(F.col("event").isin(LEVEL_COMPLETED, LEVEL_FAILED) & F.col("level").isNotNull())
    counts = rows.groupBy("device_id", "level").agg(
        F.count("*").cast("double").alias("tries"), F.count_if(event_is(LEVEL_FAILED)).cast("double").alias("fails")
    )
    players = counts.groupBy("device_id").agg(F.collect_list(F.struct("level", "tries", "fails")).alias("played"))
    path = f"{storage.new_run_dir(spark, 'level_skill')}/players"
    players.select("played").write.parquet(path)
    players = spark.read.parquet(path)
    totals = players.select(F.inline("played")).groupBy("level").agg(F.sum("tries").alias("tries"), F.sum("fails").alias("fails"))
    found = totals.orderBy("level").toPandas()
    schema = "level int, outcomes long, fail_percent double, adjusted_fail_percent double"
    if found.empty:
        return spark.createDataFrame([], schema)
    fitted = _Fit(players, found["level"].to_numpy()).difficulties()
    result = zip(found["level"], found["tries"], found["fails"], fitted, strict=True)
    return spark.createDataFrame(
        [(int(l), int(n), float(100 * f / n), float(100 * _chance(d))) for l, n, f, d in result], schema
    )
