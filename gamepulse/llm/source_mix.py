"""Mix sources to target weights by hash thresholds, with DataFrame functions only.

Each source has a budget of words. Every document is taken as many whole times
as the budget covers the source, and the rest of the budget goes to the
documents whose hash lies below a threshold. The threshold comes from
histograms: words are summed per source and leading hash digits, the digit at
which the budget runs out is found, and only documents with that digit are
split further. Nothing is sorted, and a larger budget always keeps what a
smaller one took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm.common import stored, table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)
#: Most copies of a source that a mix may hold.
MAX_REPEATS = 3
#: A hash is read as this many digits of this many bits.
DIGITS, DIGIT_BITS = 4, 10


def _digit(level: int) -> Column:
    return F.shiftright("hash", DIGIT_BITS * (DIGITS - 1 - level)).bitwiseAND((1 << DIGIT_BITS) - 1)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source, from rows (source, source_size).

    Sources share the total by weight. A target stops at ``MAX_REPEATS`` times
    its source, and what it can't take is shared out again by weight; so every
    target is the lesser of its cap and one common level times its weight.
    The windows run over one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    weighted = sizes.withColumn("weight", weights[F.pmod(F.row_number().over(ordered) - 1, F.lit(len(WEIGHTS)))])
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cap = MAX_REPEATS * F.col("source_size")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(onward))
    # Sources before a row stop at their caps. Of the levels that the row itself can take, the highest adds up.
    fits = F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))
    level = F.max(fits).over(everything)
    return levels.select("source", "source_size", F.least(cap.cast("double"), level * F.col("weight")).alias("target"))


def _measures(id_col: str, text_col: str) -> tuple[Column, Column]:
    """A document's words, and the hash that decides when a mix takes it."""
    text = F.col(text_col)
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    return words, F.shiftrightunsigned(F.xxhash64(F.col(id_col), text), 64 - DIGITS * DIGIT_BITS)


def mix_thresholds(sized: DataFrame) -> DataFrame:
    """Per source, from rows (source, size, hash): whole ``copies`` of all its documents,
    and the ``threshold`` below which a document's hash gives it one more."""
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    bounds = sources.select(
        F.col("source").alias("b_source"), "source_size", "target", copies.cast("long").alias("copies"),
        (F.col("target") - copies * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("threshold"),
    )
    same_source = F.col("source").eqNullSafe(F.col("b_source"))
    for level in range(DIGITS):
        below = DIGIT_BITS * (DIGITS - level)
        boundary = F.shiftright("hash", below) == F.shiftright("threshold", below)
        digits = (
            sized.join(bounds, same_source & boundary)
            .groupBy("b_source", _digit(level).alias("digit"))
            .agg(F.sum("size").alias("words"), *(F.first(c).alias(c) for c in ("source_size", "target", "copies", "budget", "threshold")))
        )
        running = F.sum("words").over(Window.partitionBy("b_source").orderBy("digit"))
        # Of the digits that the budget reaches, the last is split by the next level.
        start = running - F.col("words")
        reached = digits.withColumn("start", start).where(F.col("start") <= F.col("budget"))
        last = F.max(F.struct("digit", "start", "words"))
        bounds = reached.groupBy("b_source", "source_size", "target", "copies", "budget", "threshold").agg(last.alias("at")).select(
            "b_source", "source_size", "target", "copies", (F.col("budget") - F.col("at.start")).alias("budget"),
            (F.col("threshold") + F.shiftleft(F.col("at.digit").cast("long"), below - DIGIT_BITS)).alias("threshold"),
            F.col("at.words").alias("words"),
        )
    # The last boundary holds single documents: take it if that comes nearer the target.
    nearer = F.when(2 * F.col("budget") >= F.col("words"), 1).otherwise(0)
    return bounds.select("b_source", "source_size", "target", "copies", (F.col("threshold") + nearer).alias("threshold"))


def _times() -> Column:
    more = (F.col("copies") < MAX_REPEATS) & (F.col("hash") < F.col("threshold"))
    return (F.col("copies") + F.when(more, 1).otherwise(0)).cast("int")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words the mix takes of each document, one output row per input row.

    ``size`` counts the words of the text (0 for a missing one), ``taken`` is a
    whole multiple of it, at most ``MAX_REPEATS``. Documents without a source
    form one. Rows with the same id and text are taken or left together.
    Reruns agree, and other columns of ``docs`` are not read.
    """
    size, key = _measures(id_col, text_col)
    sized = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"), key.alias("hash")),
        "sized_documents",
    )
    same_source = F.col("source").eqNullSafe(F.col("b_source"))
    return sized.join(mix_thresholds(sized), same_source, "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken")
    )


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns."""
    size, key = _measures(id_col, text_col)
    source = F.col(source_col).alias("source")
    bounds = stored(mix_thresholds(stored(docs.select(source, size.alias("size"), key.alias("hash")), "sized_documents")), "mix_thresholds")
    rows = docs.select(F.struct("*").alias("row"), source, key.alias("hash"))
    joined = rows.join(bounds, F.col("source").eqNullSafe(F.col("b_source")))
    return joined.select(F.explode(F.array_repeat("row", _times())).alias("row")).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix takes of every document."""
    return mix_sources(table(spark, tables_dir, "documents"))
