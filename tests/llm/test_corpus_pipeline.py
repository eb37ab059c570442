"""The whole pipeline over a small table of documents, all made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import sentencepiece

PHRASES = {
    "en": "the house and river with that thing which they have been from there over under light morning people".split(),
    "de": "und der wald mit dem haus ist nicht auch eine werden sich durch zwischen immer schon wieder leute".split(),
}
#: Made up for the test.
KEY = "0123456789abcdef0123456789abcdef01234567"


def prose(seed: int, lang: str, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(PHRASES[lang]) for _ in range(n))


def test_pipeline(spark, scratch_dir):
    rows = [(i, prose(i, lang, 120), lang, f"s{i % 4}") for i in range(120) for lang in [("en", "de")[i % 2]]]
    copied, noise = prose(500, "en", 200), "".join(chr(0x4E00 + i % 900) for i in range(3000))
    rows += [(200, copied, "en", "s0"), (201, copied, "en", "s1"), (202, copied + " end", "en", "s2")]
    rows += [(300, noise, None, "s0"), (301, f"{prose(301, 'en', 80)} token = {KEY}", "en", "s1"), (302, None, None, None)]
    path = f"{scratch_dir}/documents.parquet"
    for extra in ("n_chars", "other"):
        table = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], f"doc_id long, text string, lang string, source string, {extra} long")
        table.write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
        for _, stage in corpus_pipeline.STAGES[:3]:
            docs = stage(spark, docs, scratch_dir)
        filtered = {r.doc_id for r in docs.select("doc_id").collect()}
        assert filtered >= set(range(120)) | {301}  # clean documents stay
        assert len(filtered & {200, 201, 202}) == 1 and 300 not in filtered
        result = corpus_pipeline.run(spark, scratch_dir).collect()
        assert result and len(corpus_pipeline.STAGES) == 5
        assert {r.doc_id for r in result} <= filtered
        assert all(KEY not in r.text for r in result)
        model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        assert all(r.piece_ids == model.encode(r.text) for r in result)
