"""Repeated passages, conversation tries and hard negatives against brute force.

All texts, turns and vectors here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from gamepulse.llm import conversation_trie, hard_negatives, repeated_passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [f"{rng.choice('abcdefgh')}{rng.randrange(60)}" for _ in range(n)]


# Repeated passages -----------------------------------------------------------


def brute_kept(texts: list[str | None], window: int) -> list[list[str]]:
    split = [WORDS.findall(t or "") for t in texts]
    runs = collections.Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        removed = {i + k for i in range(len(w) - window + 1) if runs[tuple(w[i : i + window])] > 1 for k in range(window)}
        out.append([x for i, x in enumerate(w) if i not in removed])
    return out


def passage_texts(window: int) -> list[str | None]:
    shared, line = words(1, window + 9), words(2, window)
    texts = [words(100 + i, 50 + 3 * i) for i in range(20)]
    texts += [words(200 + i, 12) + shared + words(300 + i, i) for i in range(6)]  # one passage in different surroundings
    texts += [shared[:-8], shared[:window - 1], words(3, 40) + line + words(4, 7) + line]  # cut short; twice in one text
    texts += [["again", "and"] * window, ["alone"] * (3 * window), words(5, 6000), words(6, 300), words(6, 300)]
    return [" ".join(x) for x in texts] + [None, "", " \n\t", "one word", " \n ".join(words(6, 300))]


@pytest.mark.parametrize("window", [12, 35, 100])
def test_repeated_passages_equal_brute_force(spark, window):
    texts = passage_texts(window)
    rows = [(i if i % 7 else None, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, start int")
    found = repeated_passages.without_repeated_passages(docs, window).collect()
    expected = [
        (r[0], len(WORDS.findall(t or "")), len(WORDS.findall(t or "")) - len(kept), " ".join(kept))
        for r, t, kept in zip(rows, texts, brute_kept(texts, window), strict=True)
    ]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_frequent_passages_are_found_window_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "FREQUENT", 3)
    texts = passage_texts(35)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.kept for r in repeated_passages.without_repeated_passages(docs).collect()}
    assert found == {i: " ".join(kept) for i, kept in enumerate(brute_kept(texts, 35))}


def test_no_documents_have_no_passages(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.without_repeated_passages(docs).collect() == []


def test_matching_statistics():
    automaton = repeated_passages.SuffixAutomaton()
    automaton.add([1, 2, 3, 1, 2], 1)
    automaton.add([2, 3, 4], 1)
    automaton.count()
    # 1 2 and 2 3 occur twice, 2 three times, 4 once.
    assert automaton.repeated([1, 2, 3, 4, 2, 3, 1]) == [1, 2, 2, 0, 1, 2, 1]


# Conversation tries ----------------------------------------------------------


def brute_trie(conversations: dict[int, tuple]) -> set[tuple]:
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(WORDS.findall(p[-1][1])) if p else 0
    return {
        (
            min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
            hashlib.sha256(",".join(str(c) for c in sorted(m) if conversations[c] == p).encode()).hexdigest(),
        )
        for p, m in members.items()
    }


def test_trie_equals_brute_force(spark):
    rng = random.Random(5)
    openings = [("user", "hello  there"), ("user", "hello"), (None, "hello"), ("user", None), ("", "")]
    rows = []
    for c in range(150):
        turns = [openings[0]] * (c % 3 > 0) + [rng.choice(openings) for _ in range(rng.randrange(1, 5))]
        rows += [(c, i or None, *turn, "clash") for i, turn in enumerate(turns)]
    rows += [(500, i, "user", f"turn {i}", None) for i in range(300)] + [(None, 0, "user", "nobody's", None)]
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part string"))
    conversations = collections.defaultdict(tuple)
    for c, _, role, text, _ in rows[:-1]:
        conversations[c] += ((role or "", text or ""),)
    result = [tuple(r) for r in found.collect()]
    expected = brute_trie(conversations)
    assert len(result) == len(expected) and set(result) == expected


def test_trie_with_conversations_without_turns(spark):
    schema = "conv_id long, turns array<struct<a: long, b: long, words: long>>"
    turn = (1, 2, 3)
    for rows in ([(4, []), (2, [])], [(1, []), (2, [turn]), (3, [turn])]):
        found = conversation_trie.prefix_nodes(spark.createDataFrame(rows, schema)).orderBy("depth").collect()
        assert found[0].n_convs == len(rows) and found[0].parent_conv_id is None and found[0].n_leaves == 1
    assert found[0].saved_tokens == 3 and found[1].conv_id == 2
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], schema)).collect() == []


# Hard negatives --------------------------------------------------------------


def brute_negatives(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    usable = [(i, label, np.floor(256 * np.array(v))) for i, label, v, _ in rows if None not in (i, label, v) and None not in v and np.isfinite(v).all()]
    out = []
    for a, label, v in usable:
        if a in anchors:
            ranked = sorted((-int(v[: len(w)] @ w[: len(v)]), i, other) for i, other, w in usable if i != a)
            for p, positive, _ in [x for x in ranked if x[2] == label][:5]:
                near = [x for x in ranked if x[2] != label and 30 * -p <= 100 * -x[0] <= 90 * -p][:10]
                out += [(a, positive, k, n, -p, -s) for k, (s, n, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_hard_negatives_equal_brute_force(spark, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 8))
    rows = [(i, i % 3, (centres[i % 4] + spread * rng.normal(size=8)).tolist(), "x") for i in range(400)]
    rows += [(1000 + i, i % 3, rows[0][2], "x") for i in range(9)]  # ties
    rows += [(2000, None, rows[0][2], "x"), (None, 1, rows[0][2], "x"), (2001, 1, None, "x"), (2002, 1, [None] * 8, "x")]
    rows += [(2003, 1, [float("nan")] * 8, "x"), (2004, 1, [0.0] * 8, "x"), (2005, 2, rows[0][2][:3], "x"), (2006, 1, [], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, rank string")
    found = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, {r[0] for r in rows if r[0] is not None and r[0] % 20 == 0})


def test_no_hard_negatives_without_vectors(spark):
    schema = "vec_id long, label int, embedding array<double>"
    for rows in ([], [(1, 1, [])], [(1, 1, [1e300]), (2, 1, [1.0])]):
        vectors = spark.createDataFrame(rows, schema)
        assert hard_negatives.hard_negatives(vectors, vectors).collect() == []
