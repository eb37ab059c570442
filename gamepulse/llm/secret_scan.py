"""Secret scans: fixed patterns, and formats inferred from the credentials they find.

Three patterns find labelled credentials: assignments to names such as
``password``, access keys and long hexadecimal runs. From a bounded sample of
each kind a probabilistic automaton is inferred: the prefix tree of the sample
is folded by merging states whose next characters are statistically compatible.
Every other run in the texts that could be a labelled value is then scored by its
likelihood under the automata. It is reported where it fits one as well as the
labelled credentials do, and far better than it fits the texts' ordinary words.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm.common import map_batches, stored, table, utf8

ASSIGN = re.compile(
    r"(?ai:(?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
NAMES = re.compile("(?ai)passw|secret|token|api_?key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_VALUE = 12
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "format")

#: Runs that may be credentials of a learned format: what a labelled value may be.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{%d,}" % LEAST_VALUE)
#: How much likelier a run must be as a credential than as an ordinary word (logarithm).
MARGIN = math.log(10_000)
#: Labelled credentials of each kind from which its automaton is inferred, at most.
LEARNED = 300
#: Characters of these credentials in all. They are learned from whole or not at all.
LEARNED_CHARACTERS = 100_000
#: Confidence of the test that keeps two states apart.
MERGE_ALPHA = 0.01
#: Probability left in each state for characters never seen there.
UNSEEN = 0.01
MASK = "<secret>"


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed patterns' matches, by start and then kind."""
    spans = [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    if NAMES.search(text):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    return in_order(spans)


def in_order(spans: Iterable[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def written(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


class FormatAutomaton:
    """A probabilistic automaton over characters, inferred from examples.

    States are numbered in the order in which the prefix tree made them. Each
    holds how often it was visited, how often a string ended there, and count
    and target of every next character.
    """

    def __init__(self, examples: list[str]):
        self.visits, self.ends, self.counts, self.next = [0], [0], [{}], [{}]
        for text in examples:
            state = 0
            self.visits[0] += 1
            for char in text:
                self.counts[state][char] = self.counts[state].get(char, 0) + 1
                if char not in self.next[state]:
                    self.next[state][char] = len(self.visits)
                    self.visits.append(0), self.ends.append(0), self.counts.append({}), self.next.append({})
                state = self.next[state][char]
                self.visits[state] += 1
            self.ends[state] += 1
        self._fold()
        scores = sorted(map(self.fit, examples))
        #: Nineteen of twenty examples fit at least this well.
        self.threshold = scores[len(scores) // 20] if scores else math.inf

    def _differ(self, a: int, b: int) -> bool:
        """Whether two states, or states that follow them, differ beyond chance."""
        bound = math.sqrt(0.5 * math.log(2 / MERGE_ALPHA))
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            most = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return True
            for char in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a].get(char, 0) / n - self.counts[b].get(char, 0) / m) > most:
                    return True
                if char in self.next[a] and char in self.next[b] and most < 1:
                    pairs.append((self.next[a][char], self.next[b][char]))
        return False

    def _merge(self, kept: int, folded: int) -> None:
        """Add a tree-shaped state, and what follows it, to another."""
        pairs = [(kept, folded)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for char, count in self.counts[b].items():
                self.counts[a][char] = self.counts[a].get(char, 0) + count
                if char in self.next[a]:
                    pairs.append((self.next[a][char], self.next[b][char]))
                else:
                    self.next[a][char] = self.next[b][char]

    def _fold(self) -> None:
        """Merge each state next to the settled ones into the first it is compatible with."""
        settled = [0]
        while True:
            edges = [(s, c) for s in settled for c, t in self.next[s].items() if t not in settled]
            if not edges:
                return
            state, char = max(edges, key=lambda e: (self.visits[self.next[e[0]][e[1]]], -e[0], e[1]))
            target = self.next[state][char]
            for other in settled:
                if not self._differ(other, target):
                    self.next[state][char] = other
                    self._merge(other, target)
                    break
            else:
                settled.append(target)

    def fit(self, text: str) -> float:
        """Mean log-likelihood of a character, the end included."""
        state, total = 0, 0.0
        for char in text:
            seen = self.counts[state].get(char, 0)
            if not seen:
                return -math.inf
            total += math.log((1 - UNSEEN) * seen / self.visits[state])
            state = self.next[state][char]
        total += math.log(max(self.ends[state] / max(1, self.visits[state]), UNSEEN / 10))
        return total / (len(text) + 1)


class OrdinaryText:
    """Likelihood of a run by how often ordinary words hold each pair of neighbouring characters.

    ``pairs`` maps codes (first byte * 256 + second) to counts.
    """

    def __init__(self, pairs: dict[int, int]):
        counts = np.full((256, 256), 0.01)
        counts.ravel()[list(pairs)] += list(pairs.values())
        self.logs = np.log(counts / counts.sum(axis=1, keepdims=True)).tolist()

    def log_likelihood(self, run: str) -> float:
        """Of an ASCII run between two spaces."""
        codes = f" {run} ".encode()
        return sum(self.logs[a][b] for a, b in zip(codes, codes[1:]))


def ordinary_text(docs: DataFrame, text_col: str = "text") -> OrdinaryText:
    """Count neighbouring characters in all words too short for a credential."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for text in batch["text"]:
                data = np.frombuffer(b" %b " % b" ".join(x for x in text.as_py().split() if len(x) < LEAST_VALUE), np.uint8)
                for start in range(0, len(data), 1 << 20):
                    part = data[start : start + (1 << 20) + 1].astype(np.int64)
                    total += np.bincount(part[:-1] * 256 + part[1:], minlength=1 << 16)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": found, "n": total[found]})

    pairs = docs.select(utf8(text_col).alias("text")).mapInArrow(count, "pair long, n long")
    return OrdinaryText({r.pair: r.n for r in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect()})


def labelled_credentials(docs: DataFrame, text_col: str = "text", most: int = LEARNED) -> list[tuple[str, str]]:
    """At most ``most`` distinct credentials (kind, value) per kind, by smallest hash.

    Those of a kind have ``LEARNED_CHARACTERS`` together at most.
    """

    def collect(batch: dict) -> dict:
        rows = []
        for text in batch["text"].to_pylist():
            for kind, start, end in base_spans(text):
                rows.append((kind, ASSIGN.match(text, start)[1] if kind == "assign" else text[start:end]))
        rows = list(dict.fromkeys(rows))
        return {"kind": [x for x, _ in rows], "value": [x for _, x in rows]}

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).cast("string").alias("text"))
    found = stored(map_batches(texts, "kind string, value string", collect), "labelled_credentials")
    found = found.withColumn("h", F.xxhash64("value"))
    # Keep about 1 in 2^k values, with k from the number of distinct ones, before the exact choice.
    counted = found.groupBy("kind").agg(F.approx_count_distinct("value").alias("n")).collect()
    kept: list[tuple[str, str]] = []
    for kind, count in sorted(counted):
        limit = int(min(1.0, (2 * most + 50) / max(1, count)) * (1 << 30))
        near = (F.col("kind") == kind) & (F.length("value") <= LEARNED_CHARACTERS) & (F.pmod("h", F.lit(1 << 30)) <= limit)
        rows = found.where(near).select("value", "h").distinct().orderBy("h", "value").limit(most)
        so_far = F.sum(F.length("value")).over(Window.orderBy("h", "value"))  # over ``most`` rows
        kept += [(kind, row.value) for row in rows.withColumn("size", so_far).where(F.col("size") <= LEARNED_CHARACTERS).collect()]
    return kept


class SecretScanner:
    """Finds credentials by the fixed patterns and by learned formats."""

    def __init__(self, labelled: list[tuple[str, str]], ordinary: OrdinaryText | None = None):
        kinds = sorted({kind for kind, _ in labelled})
        self.formats = [FormatAutomaton([value for k, value in labelled if k == kind]) for kind in kinds]
        self.ordinary = ordinary or OrdinaryText({})

    def fits(self, run: str) -> bool:
        """Whether a run has a learned format and isn't an ordinary word."""
        if len(run) < LEAST_VALUE:
            return False
        best = max((y for x in self.formats if (y := x.fit(run)) >= x.threshold), default=-math.inf)
        return best > -math.inf and best * (len(run) + 1) >= self.ordinary.log_likelihood(run) + MARGIN

    def parts(self, run: str) -> list[tuple[int, int]]:
        """Where a run is a credential: the whole, without closing dots if it can be, or between dots."""
        for end in sorted({len(run.rstrip(".")), len(run)}):
            if self.fits(run[:end]):
                return [(0, end)]
        return [m.span() for m in re.finditer(r"[^.]+", run) if self.fits(m[0])] if "." in run else []

    def spans(self, text: str) -> tuple[list, list]:
        """The fixed patterns' spans, and all spans."""
        base = base_spans(text)
        added = []
        for m in CANDIDATE.finditer(text):
            for start, end in self.parts(m[0]):
                start, end = m.start() + start, m.start() + end
                if not any(a < end and start < b for _, a, b in base):
                    added.append(("format", start, end))
        return base, in_order(base + added)

    def masked(self, text: str) -> str:
        """The text with every span replaced by a mask; overlapping spans share one."""
        parts, done = [], 0
        for _, start, end in self.spans(text)[1]:
            if start >= done:
                parts += [text[done:start], MASK]
            done = max(done, end)
        return "".join([*parts, text[done:]])


def scan_secrets(docs: DataFrame, scanner: SecretScanner, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Credentials in every document, one output row per input row.

    n_assign, n_access and n_hex count the fixed patterns' matches, and
    ``base_sha256`` digests their spans. ``spans`` lists all as
    ``kind:start:end`` in code points (end exclusive), joined by commas. A
    missing text counts as empty; other columns of ``docs`` are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(scanner)

    def scan(batch: dict) -> dict:
        found = [sent.value.spans(text) for text in batch["text"].to_pylist()]
        out = {f"n_{k}": [sum(x[0] == k for x in base) for base, _ in found] for k in KINDS[:3]}
        digests = [hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found]
        return out | {"doc_id": batch["doc_id"], "base_sha256": digests, "spans": [written(x) for _, x in found]}

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_batches(rows, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string", scan)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    docs = table(spark, tables_dir, "documents")
    return scan_secrets(docs, learn_scanner(docs))


def learn_scanner(docs: DataFrame, text_col: str = "text") -> SecretScanner:
    """A scanner for the formats of the credentials labelled in ``docs``."""
    labelled = labelled_credentials(docs, text_col)
    return SecretScanner(labelled, ordinary_text(docs, text_col) if labelled else None)


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every credential in its texts masked; missing texts stay missing."""
    sent = docs.sparkSession.sparkContext.broadcast(learn_scanner(docs, text_col))

    def mask(batch: dict) -> dict:
        texts = batch[text_col].to_pylist()
        return batch | {text_col: [x if x is None else sent.value.masked(x) for x in texts]}

    return map_batches(docs, docs.schema, mask)
