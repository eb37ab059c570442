"""Language identification by fusing several kinds of evidence.

For every text three sources of evidence are combined by Bayes' rule: the
likelihood of its character pairs under each language, the language that it
declares, and how common each language is at its host. Host shares are smoothed
from the top down: the whole collection, the address suffix, the site, the host.
An unknown language is one more outcome, weighed by the same evidence.
All of these counts are grouped aggregations over all rows.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.common import map_batches, stored, table, utf8

#: Labelled texts per language from which character pairs are learned, at most.
LEARNED_TEXTS = 400
#: Character pairs count as if only every so many were seen: neighbours depend on each other.
DEPENDENCE = 8.0
#: Pairs as which a longer text counts when languages are learned.
HEAVIEST = 8000
#: Chance that a declared language is right.
DECLARED_RIGHT = 0.9
#: Weight, in rows, of the level above when host shares are smoothed.
SMOOTHING = 5.0
#: Mean log-likelihood of a pair in an unknown language, below the learned texts' own.
STRANGE = 4.0
MARKUP = re.compile(rb"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&\w+;")
UNKNOWN = "und"


def _pairs(text: bytes) -> np.ndarray:
    """Codes of neighbouring bytes, in lower case, without ASCII signs and digits."""
    data = np.frombuffer(text.lower(), np.uint8)
    letters = data[((data >= 97) & (data <= 122)) | (data >= 128) | (data == 32)].astype(np.int32)
    return letters[:-1] * 256 + letters[1:]


def primary_language(label: str) -> Column:
    """The language of a label: ``en`` for en, EN, en-US and en_GB; empty where there is none."""
    return F.coalesce(F.regexp_extract(F.lower(F.trim(label)), "^[a-z]+", 0), F.lit(""))


class PairModel:
    """Log-probabilities of byte pairs per language.

    Learns from (language, pair codes, their counts) of each text. Long texts
    weigh as much as one of ``HEAVIEST`` pairs.
    """

    def __init__(self, labelled: list[tuple[str, np.ndarray, np.ndarray]]):
        self.languages = sorted({language for language, _, _ in labelled})
        counts = np.full((len(self.languages), 1 << 16), 0.05)
        for language, codes, times in labelled:
            counts[self.languages.index(language), codes] += times * min(1.0, HEAVIEST / max(1, times.sum()))
        self.table = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32).T.copy()
        means = [
            float(self.table[codes, self.languages.index(language)] @ times / times.sum())
            for language, codes, times in labelled if len(codes)
        ]
        self.usual = float(np.median(means)) if means else 0.0

    def score(self, text: bytes) -> np.ndarray:
        """Mean log-likelihood of a pair per language; the number of pairs comes last."""
        pairs = _pairs(text)
        sums = np.zeros(len(self.languages))
        for start in range(0, len(pairs), 1 << 16):
            sums += self.table[pairs[start : start + (1 << 16)]].sum(axis=0, dtype=np.float64)
        return np.append(sums / max(1, len(pairs)), len(pairs))


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = LEARNED_TEXTS) -> PairModel:
    """Fit character pairs on at most ``texts`` different labelled texts per language.

    Of each language, the texts with the smallest hashes are taken, so the
    sample is bounded and reruns agree. Copies count as one text, and each text
    is learned from as a whole. Labels count by their language alone.
    """
    rows = labelled.where((primary_language(lang_col) != "") & F.col(text_col).isNotNull())
    hashed = rows.select(primary_language(lang_col).alias("l"), F.xxhash64(F.col(text_col)).alias("h"), utf8(text_col).alias("t"))
    count = hashed.groupBy("l").agg(F.approx_count_distinct("h").alias("n")).withColumnRenamed("l", "ll")
    # About twice as many as needed, by hash, before the exact choice.
    share = F.pmod("h", F.lit(1 << 30)) < (2 * texts + 50) / F.col("n") * (1 << 30)
    near = hashed.select("l", "h").join(F.broadcast(count), F.col("l") == F.col("ll")).where(share).select("l", "h").distinct()
    chosen = near.groupBy("l").agg(F.slice(F.array_sort(F.collect_list("h")), 1, texts).alias("x"))
    chosen = chosen.select(F.col("l").alias("ll"), F.explode("x").alias("hh"))
    picked = hashed.join(F.broadcast(chosen), (F.col("l") == F.col("ll")) & (F.col("h") == F.col("hh")), "left_semi")

    def count_pairs(batch: dict) -> dict:
        found = [np.unique(_pairs(x), return_counts=True) for x in batch["t"].to_pylist()]
        return {"l": batch["l"], "h": batch["h"], "codes": [x for x, _ in found], "times": [x for _, x in found]}

    learned = map_batches(picked.dropDuplicates(["l", "h"]), "l string, h long, codes array<int>, times array<long>", count_pairs)
    found = sorted(learned.collect(), key=lambda r: (r.l, r.h))
    return PairModel([(r.l, np.array(r.codes, np.int64), np.array(r.times, np.int64)) for r in found])


def _smoothed(rows: DataFrame, levels: list[str], languages: list[str]) -> DataFrame:
    """``rows`` with ``prior``: language shares at the last level, smoothed by those above."""
    names = [f"v{i}" for i in range(len(languages))]
    votes = stored(
        rows.groupBy(*levels).agg(*(F.sum(F.col("likely")[i]).alias(v) for i, v in enumerate(names)), F.count("*").alias("n")),
        "host_votes",
    )

    def joined(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        return left.join(renamed, same, "left").drop(*(f"_{k}" for k in keys))

    priors = votes.select(*levels, F.array(*(F.lit(1 / len(languages)) for _ in languages)).alias("prior"))
    for depth in range(1, len(levels) + 1):
        level = votes.groupBy(*levels[:depth]).agg(*(F.sum(v).alias(v) for v in (*names, "n")))
        mixed = [(F.col(v) + SMOOTHING * F.col("prior")[i]) / (F.col("n") + SMOOTHING) for i, v in enumerate(names)]
        priors = joined(priors, level, levels[:depth]).select(*levels, F.array(*mixed).alias("prior"))
    return joined(rows, priors, levels)


def identify_languages(rows: DataFrame, model: PairModel) -> DataFrame:
    """Most probable language of each row of (id, text, declared, suffix, site, host).

    Returns id, ``language``, its ``probability``, ``text_language`` (by the text
    alone) and ``known``. A row is not known, and its language ``und``, where an
    unknown language is the most probable, and where there are neither letters
    nor a declared language. Other missing evidence counts for nothing; a missing
    host is a host of its own.
    """
    languages = model.languages
    outcomes = [*languages, UNKNOWN]
    context = rows.sparkSession.sparkContext
    sent = context.broadcast(model)

    def weigh(batch: dict) -> dict:
        found = np.array([sent.value.score(x) for x in batch["text"].to_pylist()]).reshape(-1, len(languages) + 1)
        means, pairs = found[:, :-1], found[:, -1:]
        logs = np.hstack([means, np.full_like(pairs, sent.value.usual - STRANGE)]) * pairs / DEPENDENCE
        logs -= logs.max(axis=1, keepdims=True)
        likely = np.exp(np.maximum(logs, -60))
        text_language = np.array(languages)[means.argmax(axis=1)] if len(means) else []
        return batch | {"likelihood": list(likely), "letters": pairs[:, 0] > 0, "text_language": pa.array(text_language, pa.string())}

    schema = (
        "id long, declared string, suffix string, site string, host string, likelihood array<double>,"
        " letters boolean, text_language string"
    )
    scored = stored(map_batches(rows, schema, weigh), "text_likelihoods").withColumn("all", F.lit(0))
    primary = primary_language("declared")
    meant = F.when(primary.isin(languages), primary).otherwise(UNKNOWN)
    other = (1 - DECLARED_RIGHT) / max(1, len(languages))
    told = F.when(primary != "", F.array(*(
        F.when(meant == x, DECLARED_RIGHT).otherwise(other) for x in outcomes
    ))).otherwise(F.array(*(F.lit(1.0) for _ in outcomes)))

    def normal(x: Column) -> Column:
        return F.transform(x, lambda p: p / F.aggregate(x, F.lit(0.0), lambda a, b: a + b))

    def product(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda p, q: p * q)

    scored = scored.withColumn("likely", normal(product(F.col("likelihood"), told)))
    fused = _smoothed(scored, ["all", "suffix", "site", "host"], outcomes)
    posterior = fused.withColumn("posterior", normal(product(F.col("likely"), F.col("prior"))))
    best = F.array_max("posterior")
    names = F.array(*map(F.lit, outcomes))
    judged = posterior.withColumn("best", names[(F.array_position("posterior", best) - 1).cast("int")])
    judged = judged.withColumn("known", (F.col("best") != UNKNOWN) & (F.col("letters") | (primary != "")))
    return judged.select(
        "id", F.when(F.col("known"), F.col("best")).otherwise(UNKNOWN).alias("language"),
        F.when(F.col("known"), best).otherwise(0.0).alias("probability"), "text_language", "known",
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Text, declared language and address parts of web pages (page_id, url, html)."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1))
    rows = pages.select(
        F.col("page_id").cast("long").alias("id"), utf8("html").alias("text"),
        F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([A-Za-z-]+)", 1), F.lit("")).alias("declared"),
        F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"), F.regexp_extract(host, r"([^.]*\.[^.]*)$", 1).alias("site"),
        host.alias("host"),
    )

    def strip(batch: dict) -> dict:
        return batch | {"text": [MARKUP.sub(b" ", x) for x in batch["text"].to_pylist()]}

    return map_batches(rows, "id long, text binary, declared string, suffix string, site string, host string", strip)


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page, learned from the labelled documents."""
    model = learn_languages(table(spark, tables_dir, "documents"))
    found = identify_languages(page_evidence(table(spark, tables_dir, "pages")), model)
    return found.withColumnRenamed("id", "page_id")


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """The documents (doc_id, text, lang, source) whose language is known.

    A document's ``lang`` is what it declares, and its ``source`` is its host.
    All columns of ``docs`` stay as they are. Every row is judged by itself, so
    missing and repeated ids do no harm. Where no row is labelled there is no
    language to know, and everything stays.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs
    row_key = F.xxhash64("doc_id", "text", "lang", "source")
    rows = docs.select(
        row_key.alias("id"), utf8("text").alias("text"), F.col("lang").alias("declared"),
        F.lit("").alias("suffix"), F.lit("").alias("site"), F.col("source").alias("host"),
    )
    known = identify_languages(rows, model).where("known").select(F.col("id").alias("_known")).distinct()
    return docs.join(known, row_key == F.col("_known"), "left_semi")
