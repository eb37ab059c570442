"""SentencePiece encoding and decoding with a batched numpy Viterbi search.

Distinct words of the same length advance together, one character at a time.
Hashes of all their substrings probe the sorted keys of the model's pieces, and
for every prefix the best last piece is stored as a backpointer.

The model file holds a BPE vocabulary, whose encoding isn't the path with the
highest sum of scores: it is the one path whose neighbouring pieces would not
have been merged otherwise. A path therefore scores by whether each piece may
follow the one before, which makes the result equal to the library's.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from gamepulse.llm.common import map_batches, table

SPACE = "▁"
#: Longer words are merged one by one.
LONGEST = 40
#: Words whose ids a worker remembers; a full memory starts afresh.
REMEMBERED = 300_000
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
NEVER = np.iinfo(np.int32).max
LEADING = 20


def _hashes(words: list[str]) -> np.ndarray:
    """Prefix hashes (word x length + 1) of words of equal length."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)
    out = np.zeros((len(words), codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + codes[:, i] + np.uint64(1)
    return out


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.array([1, *[BASE] * length], np.uint64), dtype=np.uint64)


def _probe(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the wanted keys; -1 where a key is missing."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], -1)


class PieceModel:
    """Pieces of a SentencePiece BPE model, ready for encoding and decoding."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_unused(i) for i in range(size)]
        self.bytes = [library.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        if not all(map(library.is_byte, self.bytes)):
            raise ValueError("the model must be able to fall back to bytes")
        if library.normalize("a  ﬁ\n ") != f"{SPACE}a{SPACE}{SPACE}ﬁ\n{SPACE}":
            raise ValueError("the model must keep texts as they are, but for a space before them")
        plain = [i for i in range(size) if not special[i] and not library.is_byte(i)]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {i: library.get_score(i) for i in plain}
        self.surface = [b""] * size
        for i in plain:
            self.surface[i] = self.pieces[i].replace(SPACE, " ").encode()
        for value, i in enumerate(self.bytes):
            self.surface[i] = bytes([value])
        self._prepare()

    def _prepare(self) -> None:
        """Piece keys by length, and how each piece is merged from two others."""
        ordered = sorted(self.ids.values(), key=lambda i: (-self.scores[i], i))
        size = len(self.pieces) + 1  # the last stands for a character without a piece
        self.rank = np.full(size, -1, np.int32)
        self.left, self.right = np.arange(size, dtype=np.int32), np.arange(size, dtype=np.int32)
        made, pairs = [], []
        for rank, i in enumerate(ordered):
            piece = self.pieces[i]
            if len(piece) > 1:
                parts = self.merge(piece, above=self.scores[i])
                if len(parts) != 2:  # never made by merging
                    continue
                self.rank[i], (self.left[i], self.right[i]) = rank, parts
                ids = ((self.ids.get(piece[:k]), self.ids.get(piece[k:])) for k in range(1, len(piece)))
                pairs += [(a * size + b, i) for a, b in ids if a is not None and b is not None]
            made.append(i)
        self.pair_keys, self.pair_ids = (np.array(x, np.int64) for x in zip(*sorted(pairs), strict=True))
        keys = np.array([_hashes([self.pieces[i]])[0, -1] for i in made])
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(made, np.int64)[order]
        self.longest = max(len(self.pieces[i]) for i in made)
        #: Leading bits of all keys: most substrings are no piece and stop here.
        self.leading = np.zeros(1 << LEADING, bool)
        self.leading[keys >> np.uint64(64 - LEADING)] = True
        #: Answers of ``_may_follow`` by hash; a newer pair replaces an older one.
        self.seen_pairs = np.full(1 << 21, -1, np.int64)
        self.seen_valid = np.zeros(1 << 21, bool)
        pieces = [self.surface[i] for i in range(size - 1)]
        self.surface_sizes = np.array([*map(len, pieces)])
        self.surface_starts = np.cumsum(self.surface_sizes) - self.surface_sizes
        self.surface_bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def merge(self, word: str, above: float = -np.inf) -> list[int]:
        """Piece ids of one word by merging the best neighbours first; -1 for characters without a piece."""
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts):
                found = self.ids.get(parts[i] + parts[j])
                if found is not None and self.scores[found] > above:
                    heapq.heappush(waiting, (-self.scores[found], i, j, parts[i] + parts[j]))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while waiting:
            _, i, j, text = heapq.heappop(waiting)
            if parts[i] is None or parts[j] is None or after[i] != j or parts[i] + parts[j] != text:
                continue
            parts[i], parts[j], after[i] = text, None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i], i), offer(i, after[i])
        return [self.ids.get(x, -1) for x in parts if x is not None]

    def _may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of pieces apart.

        Merges are undone from the latest back. The pieces on both sides of the
        border must never have met while their union came before their own next merges.
        """
        size = len(self.rank)
        valid = np.ones(len(first), bool)
        rows = np.arange(len(first))
        a, b = first.astype(np.int64), second.astype(np.int64)
        next_a, next_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(rows):
            union = _probe(self.pair_keys, self.pair_ids, a * size + b)
            rank = np.where(union >= 0, self.rank[union], NEVER)
            meet = (rank < next_a) & (rank <= next_b) & (rank < NEVER)
            valid[rows[meet]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~meet & ((rank_a >= 0) | (rank_b >= 0))
            undo_a = rank_a > rank_b
            next_a, next_b = np.where(undo_a, rank_a, next_a)[go], np.where(undo_a, next_b, rank_b)[go]
            a, b, rows = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go], rows[go]
        return valid

    def _may_follow_seen(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        pairs = first * len(self.rank) + second
        slots = (pairs * 0x9E3779B1 >> 9) & (len(self.seen_pairs) - 1)
        new = np.flatnonzero(self.seen_pairs[slots] != pairs)
        valid = self.seen_valid[slots]
        if len(new):
            valid[new] = self._may_follow(first[new], second[new])
            self.seen_pairs[slots[new]] = pairs[new]
            # Of pairs that share a slot, the one that stayed gets its own answer.
            stayed = new[self.seen_pairs[slots[new]] == pairs[new]]
            self.seen_valid[slots[stayed]] = valid[stayed]
        return valid

    def search(self, words: list[str]) -> list[list[int]]:
        """Piece ids of words of one length; -1 for characters without a piece."""
        count, length, unknown = len(words), len(words[0]), len(self.pieces)
        hashes = _hashes(words)
        last = np.full((count, length + 1), unknown, np.int64)
        back = np.ones((count, length + 1), np.int64)
        powers = _powers(length)
        for end in range(1, length + 1):
            sizes = np.arange(1, min(end, self.longest) + 1)
            found = hashes[:, end, None] - hashes[:, end - sizes] * powers[sizes]
            row, size = np.nonzero(self.leading[found >> np.uint64(64 - LEADING)])
            piece = _probe(self.keys, self.key_ids, found[row, size])
            row, size, piece = row[piece >= 0], size[piece >= 0] + 1, piece[piece >= 0]
            fits = size == end
            inner = ~fits
            fits[inner] = self._may_follow_seen(last[row[inner], end - size[inner]], piece[inner])
            last[row[fits], end], back[row[fits], end] = piece[fits], size[fits]
        found: list[list[int]] = [[] for _ in words]
        place, rows = np.full(count, length), np.arange(count)
        while len(rows):
            for row, piece in zip(rows.tolist(), last[rows, place[rows]].tolist(), strict=True):
                found[row].append(piece if piece != unknown else -1)
            place[rows] -= back[rows, place[rows]]
            rows = rows[place[rows] > 0]
        return [x[::-1] for x in found]

    def _with_bytes(self, word: str, ids: list[int]) -> bytes:
        """Ids as little-endian 32-bit numbers, with bytes for characters without a piece."""
        if -1 in ids:
            out, at = [], 0
            for i in ids:
                out += [i] if i >= 0 else [self.bytes[x] for x in word[at].encode("utf-8", "replace")]
                at += len(self.pieces[i]) if i >= 0 else 1
            ids = out
        return np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        known = self.__dict__.setdefault("known", {})
        split = [_words(text) for text in texts]
        distinct = set().union(*split)
        new = distinct.difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = distinct
        by_length = defaultdict(list)
        for word in new:
            regular = len(word) <= LONGEST and SPACE not in word[1:]
            by_length[len(word) if regular else 0].append(word)
        for length, words in by_length.items():
            if length:
                for start in range(0, len(words), 5000):
                    part = words[start : start + 5000]
                    known.update((w, self._with_bytes(w, ids)) for w, ids in zip(part, self.search(part), strict=True))
            else:
                known.update((w, self._with_bytes(w, self.merge(w))) for w in words)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text, in UTF-8, that the ids stand for."""
        sizes = self.surface_sizes[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(self.surface_starts[ids] - ends + sizes, sizes)
        data = self.surface_bytes[places + np.arange(len(places))].tobytes()
        return data[1:] if data[:1] == b" " else data


def _words(text: str) -> list[str]:
    """A text cut before spaces and around line feeds, which no piece holds with other characters."""
    if not text:
        return []
    marked = SPACE + text.replace(" ", SPACE)
    if SPACE * 2 in marked or "\0" in text or marked[-1] == SPACE:
        # Neighbouring spaces may merge, so they stay with the word after them.
        words, start = [], 0
        for i in range(1, len(marked)):
            if marked[i] == SPACE and marked[i - 1] != SPACE:
                words.append(marked[start:i])
                start = i
        return [*words, marked[start:]]
    return [x for x in marked.replace(SPACE, "\0" + SPACE).replace("\n", "\0\n\0").split("\0") if x]


def encode_texts(docs: DataFrame, model: PieceModel, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of each text in the column ``ids_col``.

    A missing or empty text has no ids. A column of that name is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    others = docs.drop(ids_col)
    schema = StructType([*others.schema.fields, StructField(ids_col, ArrayType(IntegerType()))])

    def encode(batch: dict) -> dict:
        found, texts = [], batch[text_col]
        for start in range(0, len(texts), 500):
            found += sent.value.encode([x or "" for x in texts.slice(start, 500).to_pylist()])
        ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
        return batch | {ids_col: ids}

    return map_batches(others, schema, encode)


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document.

    Returns doc_id, ``n_pieces``, the CRC-32 of the ids as little-endian 32-bit
    numbers, and whether decoding gives back the text.
    """
    sent = spark.sparkContext.broadcast(read_model(tokenizer_dir))

    def convert(batch: dict) -> dict:
        texts = batch["text"].to_pylist()
        ids = [np.frombuffer(x, "<i4") for x in sent.value.encode(texts)]
        same = [sent.value.decode(x) == text.encode() for x, text in zip(ids, texts, strict=True)]
        return {
            "doc_id": batch["doc_id"], "n_pieces": list(map(len, ids)), "ids_crc32": list(map(zlib.crc32, ids)),
            "round_trip": pa.array(same, pa.bool_()),
        }

    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(docs, "doc_id long, n_pieces long, ids_crc32 long, round_trip boolean", convert)


def read_model(tokenizer_dir: str | None = None) -> PieceModel:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return PieceModel(file.read())
