"""Score texts with a log-bilinear neural language model.

The model predicts each token from the two before it: context vectors of the
frequent words are weighted, added and multiplied with the vectors of possible
next tokens. It is trained in numpy with noise-contrastive estimation, in rounds
that share out the training texts: every task learns from its own texts of the
round, and the average of all tasks, by tokens seen, is where the next round starts.
Afterwards matrix products over all pairs of context words give the exact
normaliser, so probabilities add up to one.

The more different words the training texts hold, the more of them the network
tells apart, up to the number whose normalisers (4 bytes a pair) suit a task.

Words outside the frequent ones share one class; within it a word has its share
of the training counts. These counts cover all training texts. The commonest go
to every task, and the rest stay in a stored table that rare words are joined with.
"""

from __future__ import annotations

import copy
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.common import stored, table, utf8

#: Texts whose id hashes to HELD_OUT modulo FOLDS are kept out of training.
FOLDS, HELD_OUT = 7, 2
#: Least and most token classes of the network, and different training words for each class.
#: The last two classes are all other words and the end of a text.
FEWEST, MOST, WORDS_PER_CLASS = 512, 2048, 64
WIDTH = 24
#: Words whose counts are sent to every task (16 bytes each), and words a worker remembers.
COMMON, REMEMBERED = 1 << 18, 500_000
ROUNDS, BATCH, NOISE, NOISE_PER_TOKEN, RATE = 3, 1024, 32, 8, 0.2
#: Training tokens that make a task worthwhile, and parameters sent in one row.
TASK_TOKENS, BLOCK = 1_000_000, 1024


def word_key(word: bytes) -> int:
    """A negative 64-bit hash; 63 bits keep words apart."""
    return (xxhash.xxh3_64_intdigest(word) >> 1) - (1 << 63)


class WordRanks(dict):
    """Maps a word to its rank among the common ones, or to its key."""

    def __init__(self, keys: np.ndarray):
        super().__init__()
        self.ranks = dict(zip(keys.tolist(), range(len(keys)), strict=True))

    def __missing__(self, word: bytes) -> int:
        key = word_key(word)
        self[word] = value = self.ranks.get(key, key)
        return value

    def codes(self, text: bytes) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def class_count(distinct: int) -> int:
    return min(MOST, max(FEWEST, distinct // WORDS_PER_CLASS))


def _share(scores: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(scores)), in place."""
    np.clip(scores, -30, 30, out=scores)
    np.exp(scores, out=scores)
    scores += 1
    return np.reciprocal(scores, out=scores)


def _by_row(index: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sums of the rows of ``values`` per index."""
    width = values.shape[1]
    cells = (index[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, values.ravel(), rows * width).reshape(rows, width).astype(np.float32)


class LogBilinear:
    """Parameters: context vectors R, target vectors Q with a bias each, and position weights C."""

    NAMES = ("R", "Q", "C")

    def __init__(self, shares: np.ndarray):
        random = np.random.default_rng(7)
        self.shares = np.maximum(shares, 1e-9) / np.maximum(shares, 1e-9).sum()
        self.R = random.normal(0, 0.1, (len(shares), WIDTH)).astype(np.float32)
        self.Q = random.normal(0, 0.1, (len(shares), WIDTH + 1)).astype(np.float32)
        self.Q[:, WIDTH] = np.log(self.shares)
        self.C = np.ones((2, WIDTH), np.float32)

    def parameters(self) -> np.ndarray:
        return np.concatenate([getattr(self, name).ravel() for name in self.NAMES])

    def set_parameters(self, values: np.ndarray) -> None:
        start = 0
        for name in self.NAMES:
            old = getattr(self, name)
            setattr(self, name, values[start : start + old.size].reshape(old.shape).astype(np.float32))
            start += old.size

    def contexts(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Context vectors, with a one that meets the bias."""
        out = np.ones((len(first), WIDTH + 1), np.float32)
        out[:, :WIDTH] = self.R[first] * self.C[0] + self.R[second] * self.C[1]
        return out

    def normalisers(self) -> np.ndarray:
        """Log of the summed exponentials of all tokens' scores, by nearest and second word."""
        near = (self.R * self.C[0]) @ self.Q[:, :WIDTH].T + self.Q[:, WIDTH]
        far = (self.R * self.C[1]) @ self.Q[:, :WIDTH].T
        tops = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
        sums = np.exp(near - tops[0]) @ np.exp(far - tops[1]).T
        return np.log(sums) + tops[0] + tops[1].T


class Learner:
    """Trains a model in place; step sizes shrink with the squares of earlier steps."""

    def __init__(self, model: LogBilinear):
        self.model, self.random = model, np.random.default_rng(11)
        self.squares = {name: np.full_like(getattr(model, name), 1e-3) for name in model.NAMES}
        self.limits = np.cumsum(model.shares)[:-1]
        self.noise_offset = np.log(NOISE_PER_TOKEN * model.shares).astype(np.float32)

    def _step(self, name: str, step: np.ndarray) -> None:
        self.squares[name] += step * step
        step *= RATE
        step /= np.sqrt(self.squares[name])
        parameters = getattr(self.model, name)
        parameters += step

    def train(self, classes: np.ndarray) -> None:
        """One pass of noise-contrastive estimation over a stream of classes with ends."""
        m, offset = self.model, self.noise_offset
        before = _contexts(classes, len(m.shares) - 1)
        for start in range(0, len(classes), BATCH):
            target, one, two = (x[start : start + BATCH] for x in (classes, *before))
            noise = np.searchsorted(self.limits, self.random.random(NOISE), side="right")
            context, q, q_noise = m.contexts(one, two), m.Q[target], m.Q[noise]
            right = np.einsum("ij,ij->i", context, q) - offset[target]
            wrong = offset[noise] - context @ q_noise.T
            up = _share(right) / len(target)
            down = _share(wrong)
            down *= -NOISE_PER_TOKEN / NOISE / len(target)
            back = (up[:, None] * q + down @ q_noise)[:, :WIDTH]
            weights = np.stack([(back * m.R[x]).sum(axis=0) for x in (one, two)])
            pulls = np.concatenate([back * m.C[0], back * m.C[1]])
            pushes = np.concatenate([up[:, None] * context, down.T @ context])
            self._step("Q", _by_row(np.concatenate([target, noise]), pushes, len(m.Q)))
            self._step("R", _by_row(np.concatenate([one, two]), pulls, len(m.R)))
            self._step("C", weights)


def _contexts(classes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and second class before each token; what lies before a text counts as its end."""
    first = np.concatenate([[end], classes[:-1]])
    second = np.where(first == end, end, np.concatenate([[end], first[:-1]]))
    return first, second


class Scorer:
    """A trained model with the counts it needs for one text at a time."""

    def __init__(self, model: LogBilinear, keys: np.ndarray, counts: np.ndarray, totals: dict):
        self.model, self.normal, self.other = model, model.normalisers(), len(model.shares) - 2
        self.keys, self.logs, self.totals = keys, np.log10(counts + 1.0), totals
        self.ranks: WordRanks | None = None

    def network(self, classes: np.ndarray) -> float:
        """Natural log probability of the classes of a text, its end included."""
        total, (first, second) = 0.0, _contexts(classes, self.other + 1)
        for start in range(0, len(classes), 8192):
            target, one, two = (x[start : start + 8192] for x in (classes, first, second))
            scores = np.einsum("ij,ij->i", self.model.contexts(one, two), self.model.Q[target])
            total += float((scores - self.normal[one, two]).sum(dtype=np.float64))
        return total

    def score(self, text: bytes) -> tuple[int, int, float, float, np.ndarray]:
        """Tokens, known common tokens, their part of both scores, and the keys of rare words."""
        self.ranks = self.ranks or WordRanks(self.keys)
        codes = self.ranks.codes(text)
        common = codes[codes >= 0]
        classes = np.append(np.where((codes >= 0) & (codes < self.other), codes, self.other), self.other + 1)
        tokens, known = len(classes), len(common) + (self.totals["texts"] > 0)
        logs = self.logs[common]
        base = logs.sum() + math.log10(self.totals["texts"] + 1) - tokens * math.log10(self.totals["tokens"] + self.totals["distinct"] + 1)
        others = int((classes == self.other).sum())
        model = self.network(classes) / math.log(10) + logs[common >= self.other].sum() - others * math.log10(self.totals["others"])
        return tokens, known, base, model, codes[codes < 0]


def count_words(texts: DataFrame) -> DataFrame:
    """(key, count) of every word in the column ``text``, lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()

        def out() -> pa.RecordBatch:
            keys = np.fromiter(map(word_key, words), np.int64, len(words))
            return pa.RecordBatch.from_pydict({"key": keys, "count": np.fromiter(words.values(), np.int64, len(words))})

        for batch in batches:
            for text in batch["text"]:
                words.update(text.as_py().lower().split())
                if len(words) > REMEMBERED:
                    yield out()
                    words.clear()
        yield out()

    return texts.mapInArrow(count, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


def train_round(texts: DataFrame, model: LogBilinear, keys: np.ndarray) -> None:
    """Train ``model`` on the column ``text``: one pass in every partition, then the weighted average."""
    sent = texts.sparkSession.sparkContext.broadcast((model, keys))
    size = len(model.parameters())
    blocks = -(-size // BLOCK)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, known = sent.value
        own, ranks, tokens = copy.deepcopy(start), WordRanks(known), 0
        learner = Learner(own)
        for batch in batches:
            parts = []
            for text in batch["text"]:
                codes = ranks.codes(text.as_py())
                parts += [np.where(codes >= 0, codes, len(known)), [len(known) + 1]]
            classes = np.concatenate(parts).astype(np.int64)
            learner.train(classes)
            tokens += len(classes)
        if tokens:
            values = np.zeros(blocks * BLOCK)
            values[:size] = own.parameters()
            yield block_rows(np.arange(blocks), np.full(blocks, float(tokens)), values * tokens)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sums = np.zeros(blocks), np.zeros((blocks, BLOCK))
        for batch in batches:
            np.add.at(tokens, batch["block"].to_numpy(), batch["tokens"].to_numpy())
            np.add.at(sums, batch["block"].to_numpy(), batch["sums"].flatten().to_numpy().reshape(-1, BLOCK))
        found = np.flatnonzero(tokens)
        yield block_rows(found, tokens[found], sums[found].ravel())

    def block_rows(block: np.ndarray, tokens: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        starts = np.arange(0, len(sums) + 1, BLOCK, dtype=np.int32)
        return pa.RecordBatch.from_pydict({"block": block, "tokens": tokens, "sums": pa.ListArray.from_arrays(starts, sums)})

    schema = "block long, tokens double, sums array<double>"
    found = texts.mapInArrow(learn, schema).repartition(8, "block").mapInArrow(add, schema).orderBy("block").toArrow()
    if found.num_rows:
        sums = found["sums"].combine_chunks().flatten().to_numpy().reshape(-1, BLOCK)
        model.set_parameters((sums / found["tokens"].to_numpy()[:, None]).ravel())
    sent.unpersist()


def train_model(texts: DataFrame, keys: np.ndarray, shares: np.ndarray) -> LogBilinear:
    """Train on the column ``text``; each round takes its share of the texts. ``keys`` are the network's words."""
    model = LogBilinear(shares)
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, int(shares.sum()) // TASK_TOKENS)
    for number in range(ROUNDS):
        train_round(texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number).coalesce(tasks), model, keys)
    return model


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, one output row per input row.

    The model learns from the texts that aren't ``held_out``. Tokens are the
    lower-cased (A-Z) words and one end; ``n_known`` of them occur in training,
    which has ``train_tokens``. ``base_score`` is the add-one unigram score,
    ``score`` that of the neural model. A missing text is empty, rows without an
    id are trained on, and other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    fold = F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(FOLDS))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(fold == HELD_OUT, F.lit(False)).alias("held_out"),
        utf8(text_col).alias("text"),
    )
    training = rows.where(~F.col("held_out"))
    counts = stored(count_words(training.select("text")), "word_counts")
    words, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    texts = training.count()
    common = counts.orderBy(F.desc("count"), "key").limit(COMMON).toArrow()
    keys, often = common["key"].to_numpy(), common["count"].to_numpy()
    named = min(class_count(distinct) - 2, len(keys))
    others = words - int(often[:named].sum())
    model = train_model(training.select("text"), keys[:named], np.append(often[:named], [others, texts]) + 0.5)
    totals = {
        "texts": texts, "tokens": words + texts, "distinct": distinct + (texts > 0),
        "others": others + distinct - named + 1,
    }
    sent = spark.sparkContext.broadcast(Scorer(model, keys, often, totals))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            found = [sent.value.score(text.as_py()) for text in batch["text"]]
            names = ("n_tokens", "known", "base", "model", "rare")
            columns = dict(zip(names, zip(*found, strict=True), strict=True)) if found else dict.fromkeys(names, [])
            rare = pa.array([x.tolist() for x in columns["rare"]], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(
                {"row": np.arange(row, row + batch.num_rows), "doc_id": batch["doc_id"], "held_out": batch["held_out"]}
                | columns | {"rare": rare},
            )
            row += batch.num_rows

    schema = "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, model double, rare array<long>"
    scored = stored(rows.mapInArrow(score, schema), "common_scores")
    rare = scored.select("row", F.explode("rare").alias("key")).join(counts, "key")
    sums = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("logs"))
    logs, more = F.coalesce("logs", F.lit(0.0)), F.coalesce("more", F.lit(0))
    return scored.join(sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + more).alias("n_known"),
        F.lit(words + texts).cast("long").alias("train_tokens"), (F.col("base") + logs).alias("base_score"),
        (F.col("model") + logs).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document."""
    return score_texts(table(spark, tables_dir, "documents"))
