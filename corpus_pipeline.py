"""Prepare a document table for language-model training.

``run`` applies the stages in order. Each is written as Parquet and read again
as the next one's input, so a lost executor repeats at most one stage.

1. Documents in no known language go.
2. Of each group of near duplicates (five-word sequences, similarity of 80% or
   more) one row with the smallest id stays.
3. Credentials in the texts are masked.
4. Sources are mixed to their target weights: documents are left out or repeated.
5. Texts get their SentencePiece ids, in the column ``piece_ids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.common import stored, table
from gamepulse.llm.language_id import drop_unknown_languages
from gamepulse.llm.piece_codec import encode_texts, read_model
from gamepulse.llm.secret_scan import mask_secrets
from gamepulse.llm.similar_texts import keep_one_of_each
from gamepulse.llm.source_mix import take_mix


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_unknown_languages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return take_mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return encode_texts(docs, read_model())


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("source_mix", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
