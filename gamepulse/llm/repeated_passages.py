"""Substring dedup: remove every passage of a minimum length that occurs more than once.

Suffix automata of reference text find the passages: documents run through them
word by word, and the matching statistics say how long the passage ending at each
word is that the reference holds at least twice. Every span of the minimum length
or more is removed.

One automaton of all texts would fit no memory, and running every document through
every shard's automaton would take a time that grows with the square of the input.
So the reference is dealt into shards by content. Each run of ``window`` words has
an anchor, the smallest hash of the short word sequences in it, and equal runs have
equal anchors: all their occurrences meet in one shard. Only passages whose anchor
occurs twice are kept, each distinct one once with its number of occurrences, which
bounds a shard however many copies there are. Anchors that are so frequent that
their shard could grow large give way to the hash of the whole run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.common import map_batches, stored, table, utf8
from gamepulse.llm.similar_texts import WordHashes
from gamepulse.sinks.storage import new_run_dir

#: Words of a passage that may not occur twice.
WINDOW = 35
#: Words whose hash can be an anchor.
ANCHOR_WORDS = 12
#: Windows in one stored passage at most; each is a bit of a 64-bit number.
LONGEST_RUN = 60
#: An anchor is frequent beyond this many passages, and beyond its share of all.
FREQUENT, FREQUENT_SHARE = 1000, 1 << 20
#: Words of reference text in one automaton, unless one anchor has more.
SHARD_WORDS = 50_000
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
PLACES = "anchor long, passage long, row long, start int, windows int"


def _pair(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    out = (x ^ (y * MIX[0] + (y >> np.uint64(32)))) * MIX[1]
    return out ^ (out >> np.uint64(31))


def _over(values: np.ndarray, length: int, join) -> np.ndarray:
    """``join`` applied over each run of ``length`` neighbours, in doubling steps."""
    size = 1
    while size * 2 <= length:
        values, size = join(values[:-size], values[size:]), size * 2
    return join(values[: len(values) - (length - size)], values[length - size :]) if size < length else values


def anchored_runs(codes: np.ndarray, starts: np.ndarray, window: int, frequent: np.ndarray | None) -> tuple:
    """(first word, windows, anchor, passage) of runs of windows that share an anchor.

    ``codes`` holds the word hashes of several texts, which begin at ``starts``.
    With ``frequent`` only windows with such an anchor are returned, each by itself.
    """
    if len(codes) < window:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    short = min(ANCHOR_WORDS, window)
    sequences = _over(codes, short, _pair)
    anchors = _over(sequences, window - short + 1, np.minimum)
    whole = _over(codes, window, _pair)
    text = np.searchsorted(starts, np.arange(len(whole)), "right")
    inside = np.arange(len(whole)) + window <= np.append(starts[1:], len(codes))[text - 1]
    if frequent is not None:
        place = np.minimum(np.searchsorted(frequent, anchors), len(frequent) - 1)
        at = np.flatnonzero(inside & (frequent[place] == anchors))
        return at, np.ones(len(at), np.int64), whole[at], whole[at]
    at = np.flatnonzero(inside)
    # A run also ends where its anchor's first occurrence falls out of the window and another one stays.
    passed = sequences[at[:-1]] == anchors[at[:-1]]
    new = passed | (anchors[at][1:] != anchors[at][:-1]) | (np.diff(at) != 1) | (text[at][1:] != text[at][:-1])
    first = np.flatnonzero(np.append(True, new)[: len(at)])
    since = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    first = np.flatnonzero(since % LONGEST_RUN == 0) if len(at) else first
    count = np.diff(np.append(first, len(at)))
    begin = at[first] if len(at) else at
    passage = _pair(whole[begin], whole[begin + count - 1]) + count.astype(np.uint64)
    return begin, count, anchors[begin], passage


def _places(texts: DataFrame, window: int, frequent: np.ndarray | None) -> DataFrame:
    hashes = WordHashes()

    def find(batch: dict) -> dict:
        coded = [hashes.of(text.split()) for text in batch["text"].to_pylist()]
        starts = np.cumsum([0, *map(len, coded)])[:-1]
        at, count, anchor, passage = anchored_runs(np.concatenate(coded), starts, window, frequent)
        text = np.searchsorted(starts, at, "right") - 1
        return {
            "anchor": anchor.view(np.int64), "passage": passage.view(np.int64), "row": batch["row"].to_numpy()[text],
            "start": at - starts[text], "windows": count,
        }

    return map_batches(texts.select("row", "text"), PLACES, find)


class SuffixAutomaton:
    """Automaton of weighted word sequences that knows how often each subsequence occurs."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.times = [-1], [0], [0]

    def _state(self, length: int, after: dict[int, int], link: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.times.append(0)
        return len(self.length) - 1

    def _split(self, p: int, word: int, q: int) -> int:
        """The state of the sequences through ``p``, which may leave those of ``q``."""
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, self.next[q].copy(), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def add(self, words: list[int], times: int) -> None:
        last = 0
        for word in words:
            p = last
            if (q := self.next[p].get(word)) is not None:
                last = self._split(p, word, q)
            else:
                last = self._state(self.length[p] + 1, {}, 0)
                while p >= 0 and word not in self.next[p]:
                    self.next[p][word] = last
                    p = self.link[p]
                if p >= 0:
                    self.link[last] = self._split(p, word, self.next[p][word])
            self.times[last] += times

    def count(self) -> None:
        """Add the occurrences of longer sequences to those that they end with."""
        for state in np.argsort(-np.array(self.length), kind="stable").tolist():
            if self.link[state] > 0:
                self.times[self.link[state]] += self.times[state]

    def repeated(self, words: list[int]) -> list[int]:
        """For each word, the length of the longest sequence ending there that occurs at least twice."""
        after, link, length, times = self.next, self.link, self.length, self.times
        state, now, out = 0, 0, []
        for word in words:
            to = after[state].get(word)
            while state and (to is None or times[to] < 2):
                state = link[state]
                now = length[state]
                to = after[state].get(word)
            state, now = (to, now + 1) if to is not None and times[to] > 1 else (0, 0)
            out.append(now)
        return out


def _match(window: int):
    """Tasks that turn passages in order of their anchor into (anchor, passage, repeated), a bit for each window."""

    def shard(rows: list[tuple]) -> pa.RecordBatch:
        automaton = SuffixAutomaton()
        texts = [np.frombuffer(words, np.int64).tolist() for *_, words in rows]
        for (_, _, times, _), words in zip(rows, texts, strict=True):
            automaton.add(words, times)
        automaton.count()
        bits = [
            sum(1 << i for i, found in enumerate(automaton.repeated(words)[window - 1 :]) if found >= window)
            for words in texts
        ]
        return pa.RecordBatch.from_pydict({"anchor": [r[0] for r in rows], "passage": [r[1] for r in rows], "repeated": bits})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > SHARD_WORDS and row[0] != rows[-1][0]:
                    yield shard(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3]) // 8
        if rows:
            yield shard(rows)

    return run


def _repeated_places(texts: DataFrame, window: int) -> DataFrame:
    """(row, start, repeated) of all passages with a repeated window."""
    spark = texts.sparkSession
    places = stored(_places(texts, window, None), "anchored_passages")
    counts = stored(places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "repeated_anchors")
    limit = max(FREQUENT, places.count() // FREQUENT_SHARE)
    frequent = counts.where(F.col("n") > limit).select("anchor")  # no more than FREQUENT_SHARE anchors
    often = np.sort(frequent.toArrow()["anchor"].to_numpy().astype(np.int64).view(np.uint64))
    kept = places.join(counts.where(F.col("n") <= limit).select("anchor"), "anchor", "left_semi")
    if len(often):
        holders = places.join(F.broadcast(frequent), "anchor", "left_semi").select("row").distinct()
        kept = kept.unionByName(_places(texts.join(holders, "row", "left_semi"), window, often))
    kept = stored(kept, "candidate_passages")

    one = [F.first(c).alias(c) for c in ("row", "start", "windows")]
    distinct = kept.groupBy("anchor", "passage").agg(F.count("*").alias("times"), *one)
    # A window that is its own anchor has to occur twice itself.
    distinct = stored(distinct.where("times > 1 or anchor != passage"), "distinct_passages")
    wanted = distinct.groupBy("row").agg(F.collect_list(F.struct("anchor", "passage", "times", "start", "windows")).alias("found"))
    hashes = WordHashes()

    def cut(batch: dict) -> dict:
        out: dict = {"anchor": [], "passage": [], "times": [], "words": []}
        for text, found in zip(batch["text"], batch["found"], strict=True):
            codes = hashes.of(text.as_py().split())
            for x in found.as_py():
                out["words"].append(codes[x["start"] : x["start"] + x["windows"] + window - 1].tobytes())
                for c in ("anchor", "passage", "times"):
                    out[c].append(x[c])
        return out

    passages = map_batches(
        texts.join(wanted, "row").select("text", "found"), "anchor long, passage long, times long, words binary", cut
    )
    by_anchor = passages.repartition("anchor").sortWithinPartitions("anchor")
    repeated = stored(
        by_anchor.mapInArrow(_match(window), "anchor long, passage long, repeated long").where("repeated != 0"), "repeated_passages"
    )
    return kept.join(repeated, ["anchor", "passage"]).select("row", "start", "repeated")


def without_repeated_passages(
    docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document without the passages of ``window`` or more words that occur more than once.

    Words are runs without ASCII white space and are compared as they are. A
    window of ``window`` neighbouring words is removed wherever its words also
    start anywhere else, in another document or in the same one; all copies go.
    Windows are judged on the input, not on what is left of it.

    Returns one row per input row: doc_id, ``n_words``, ``n_removed`` and ``kept``,
    the remaining words joined by single spaces. A missing text has no words. Rows
    with missing or repeated ids are treated like others, and rows that are wholly
    equal count as copies. Other columns are not read.
    """
    if not ANCHOR_WORDS <= window:
        raise ValueError(f"window must be at least {ANCHOR_WORDS}")
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text"))
    # Stored in buckets of rows, so that later joins leave the texts where they are.
    name, buckets = f"texts_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "texts")
    rows.repartition(buckets, "row").write.bucketBy(buckets, "row").option("path", path).saveAsTable(name)
    texts = spark.table(name)
    spans = _repeated_places(texts, window).groupBy("row").agg(F.collect_list(F.struct("start", "repeated")).alias("found"))

    def remove(batch: dict) -> dict:
        out: dict = {"doc_id": batch["doc_id"], "n_words": [], "n_removed": [], "kept": []}
        for text, found in zip(batch["text"], batch["found"], strict=True):
            words = text.as_py().split()
            change = np.zeros(len(words) + 1, np.int64)
            for x in found.as_py() or ():
                starts = x["start"] + np.flatnonzero(x["repeated"] >> np.arange(LONGEST_RUN) & 1)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + window, -1)
            kept = np.cumsum(change[:-1]) == 0
            out["n_words"].append(len(words))
            out["n_removed"].append(len(words) - int(kept.sum()))
            out["kept"].append(b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept).tolist()]))
        return out

    found = texts.join(spans, "row", "left").select("doc_id", "text", "found")
    result = map_batches(found, "doc_id long, n_words long, n_removed long, kept binary", remove)
    result = stored(result.withColumn("kept", F.decode("kept", "UTF-8")), "without_repeats")
    spark.sql(f"DROP TABLE {name}")
    return result


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of every document, how many words stand in repeated passages and a digest of the others."""
    cleaned = without_repeated_passages(table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
