"""Quality rules: reject documents whose text statistics are multivariate outliers.

Every (language, source) group gets a minimum-covariance-determinant (MCD)
estimate of its typical statistics: the centre and covariance of the three
quarters of its documents that lie closest together. Documents far from the
centre by Mahalanobis distance are rejected, after two fixed base rules.

The estimate uses all documents. Each concentration step is one grouped
aggregation: rows are summed per group and distance band, and the bands nearest
the centre that hold three quarters of the rows give the next centre and
covariance. Statistics are whole numbers, so the sums are exact and do not
depend on the order of rows.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.common import code_points, map_batches, stored, table, utf8

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Whole-number units per unit of a transformed statistic.
SCALE = 1024
#: Words and characters added to each document, so that short texts vary less.
PRIOR_WORDS, PRIOR_CHARS = 50, 250
FEATURES = ("f_length", "f_symbols", "f_lines", "f_repeats")
PAIRS = tuple(combinations_with_replacement(range(len(FEATURES)), 2))
#: Least standard deviation of each feature: differences below it mean nothing.
#: Short texts may repeat a line or a phrase, so the last two are wide. Texts
#: that pass the base rules still reach log(51) and more there, six times the floor.
FLOORS = (0.12, 0.12, 0.6, 0.6)
CORE_SHARE = 0.75
STEPS = 4
#: Quartiles of all features from which the search for the least determinant starts.
STARTS = (1, 0, 2)
#: Covariance of normal data over that of its closest three quarters, for 4 statistics.
CONSISTENCY = 1.486
#: Root of the 99.9% point of the chi-squared distribution with 4 degrees of freedom.
MAX_DISTANCE = 18.467**0.5

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict = {}
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        j = first.setdefault(window, i)
        if j != i:
            covered[i : i + 3] = covered[j : j + 3] = b"\1\1\1"
    return sum(covered)


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        code_points(b"".join(words)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _features() -> dict[str, Column]:
    words = F.col("n_words") + PRIOR_WORDS
    values = (
        4 * F.log((F.col("word_chars") + PRIOR_CHARS) / words),
        F.log1p(100 * F.col("n_symbols") / words),
        F.log1p(100 * F.col("n_dup_lines") / words),
        F.log1p(100 * F.col("n_repeat_words") / words),
    )
    return {name: F.round(SCALE * x).cast("long") for name, x in zip(FEATURES, values, strict=True)}


def _squared_distance() -> Column:
    """Squared Mahalanobis distance to the row's ``centre`` under its ``precision``."""
    off = [F.col(f) / SCALE - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    terms = [
        off[i] * off[j] * F.col("precision")[k] * (1 if i == j else 2) for k, (i, j) in enumerate(PAIRS)
    ]
    return F.greatest(F.lit(0.0), sum(terms[1:], terms[0]))


def _upper(matrix: np.ndarray) -> list[float]:
    return [float(matrix[i, j]) for i, j in PAIRS]


def concentrate(bands: pd.DataFrame) -> pd.DataFrame:
    """Next estimate of one group and start from its sums per distance band, with the core's ``volume``."""
    bands = bands.sort_values("band")
    total = bands["n"].cumsum().to_numpy()
    core = bands[: int(np.searchsorted(total, CORE_SHARE * total[-1])) + 1]
    n = float(core["n"].sum())
    centre = np.array([core[f"s{i}"].sum() / n / SCALE for i in range(len(FEATURES))])
    spread = np.zeros((len(FEATURES),) * 2)
    for i, j in PAIRS:
        spread[i, j] = spread[j, i] = core[f"s{i}{j}"].sum() / n / SCALE**2 - centre[i] * centre[j]
    spread = spread * CONSISTENCY + np.diag(np.square(FLOORS))
    out = {c: [bands[c].iloc[0]] for c in ("g0", "g1", "start")}
    found = {"centre": [centre.tolist()], "precision": [_upper(np.linalg.inv(spread))], "volume": [np.linalg.slogdet(spread)[1]]}
    return pd.DataFrame(out | found)


def mcd_estimates(stats: DataFrame) -> DataFrame:
    """One row per group (g0, g1) with ``centre`` and ``precision``.

    The core is searched from several starts, each with one quartile of every
    feature as centre and the range between quartiles as spread. Of what they lead
    to, the estimate with the least determinant stays (``volume`` is its logarithm).
    """
    quartiles = [F.percentile(f, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f) for f in FEATURES]
    spread = [
        F.pow((F.col(f)[2] - F.col(f)[0]) / SCALE / 1.349, 2) + floor**2
        for f, floor in zip(FEATURES, FLOORS, strict=True)
    ]
    found = stats.groupBy("g0", "g1").agg(*quartiles).withColumn("start", F.explode(F.array(*map(F.lit, STARTS)))).select(
        "g0", "g1", "start",
        F.array(*(F.col(f)[F.col("start")] / SCALE for f in FEATURES)).alias("centre"),
        F.array(*(1 / spread[i] if i == j else F.lit(0.0) for i, j in PAIRS)).alias("precision"),
    )
    schema = "g0 string, g1 string, start int, centre array<double>, precision array<double>, volume double"
    for _ in range(STEPS):
        sums = [F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)]
        sums += [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"s{i}{j}") for i, j in PAIRS]
        band = F.floor(16 * F.log2(1 + _squared_distance())).alias("band")
        found = (
            _with_estimate(stats, found)
            .groupBy("g0", "g1", "start", band).agg(F.count("*").alias("n"), *sums)
            .groupBy("g0", "g1", "start")
            .applyInPandas(concentrate, schema)
        )
    least = F.min_by(F.struct("centre", "precision", "volume"), F.struct("volume", "start")).alias("least")
    return found.groupBy("g0", "g1").agg(least).select("g0", "g1", "least.*")


def _with_estimate(stats: DataFrame, estimates: DataFrame) -> DataFrame:
    e = estimates.withColumnsRenamed({"g0": "e0", "g1": "e1"})
    return stats.join(e, F.col("g0").eqNullSafe(F.col("e0")) & F.col("g1").eqNullSafe(F.col("e1")), "left")


def reject_outliers(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, str] = ("lang", "source")
) -> DataFrame:
    """Statistics and verdict of every document, one output row per input row.

    ``base_failed`` marks texts under 50 words or with more than half of their
    words in repeated three-word windows; these take no part in the estimates.
    ``distance`` is the Mahalanobis distance (null where the base rules fail)
    and ``kept`` is false beyond ``MAX_DISTANCE``. A missing text counts as
    empty, a missing language or source forms a group of its own, and other
    columns of ``docs`` are not read.
    """
    columns = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(groups[0]).cast("string").alias("g0"),
        F.col(groups[1]).cast("string").alias("g1"), utf8(text_col).alias("text"),
    )

    def measure(batch: dict) -> dict:
        rows = [text_statistics(x) for x in batch["text"].to_pylist()]
        names = [x.split()[0] for x in STATS.split(", ")]
        return batch | dict(zip(names, zip(*rows, strict=True), strict=True))

    measured = stored(map_batches(columns, f"doc_id long, g0 string, g1 string, {STATS}", measure), "text_stats")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    stats = measured.withColumn("base_failed", failed).withColumns(_features())
    judged = _with_estimate(stats, mcd_estimates(stats.where(~F.col("base_failed"))))
    distance = F.when(~F.col("base_failed"), F.sqrt(_squared_distance()))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(distance <= MAX_DISTANCE, F.lit(False)).alias("kept"), distance.alias("distance"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return reject_outliers(table(spark, tables_dir, "documents"))
