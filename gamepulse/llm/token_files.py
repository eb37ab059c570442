"""Token ids as Parquet list columns that can be read selectively.

Texts are encoded with a ``tokenizers`` definition and written in id order: one
row per document with its ids as a list. Row groups and pages have set sizes and
every file has a page index, so a reader of a few documents, or of the metadata
alone, skips the rest. Ids are delta encoded; ``delta=False`` asks for
dictionary encoding.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm.common import map_batches, table
from gamepulse.sinks.storage import new_run_dir

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
#: Size of the words that a worker remembers, counted as 40 bytes each and their length; a full memory starts afresh.
REMEMBERED = 30 << 20
#: New words that pass through the tokenizer at once.
AT_ONCE = 10_000
PUNCTUATION = ".,;:!?#$%&*"


class PieceEncoder:
    """Encodes texts to little-endian 32-bit ids with a byte-level tokenizer.

    The tokenizer never joins a visible character with one before a space. So
    texts are cut at spaces, each distinct word passes through the tokenizer once,
    with the space before it, and its ids are then copied to all its places. The ids
    equal those of encoding whole texts; texts with neighbouring white space are
    encoded whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        if json.loads(definition)["pre_tokenizer"] != {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True
        }:
            raise ValueError("the tokenizer must be byte-level with its standard splitting pattern")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for piece, i in vocabulary.items() if piece[0] == "Ġ"]] = True
        self._forget()

    def _forget(self) -> None:
        #: Ids of words after a space (None for those that begin with white space); texts' first
        #: words and ends of words are kept apart.
        self.spaced: dict[str, bytes | None] = {}
        self.unspaced: dict[str, bytes] = {}
        self.size = 0

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _spaced(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct words that follow a space: in one text, only the first id of each holds a space."""
        found: dict[str, bytes] = {}
        for start in range(0, len(words), AT_ONCE):
            part = words[start : start + AT_ONCE]
            text = self.tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)[0]
            ids = np.array(text.ids, "<u4")
            data = ids.tobytes()
            ends = [*(4 * np.flatnonzero(self.opens[ids])).tolist(), len(data)]
            found.update((word, data[x:y]) for word, x, y in zip(part, ends[:-1], ends[1:], strict=True))
        return found

    def _without_space(self, text: str) -> bytes:
        if text not in self.unspaced:
            self.unspaced[text] = self._whole(text)
            self.size += 40 + len(text)
        return self.unspaced[text]

    def _learn(self, new: list[str]) -> None:
        """Find the ids of new words."""
        cores = [core if (core := w.rstrip(PUNCTUATION))[-1:].isalnum() else w for w in new]
        found = {c: self.spaced.get(c) for c in cores}
        found |= self._spaced([c for c, ids in found.items() if ids is None and c and not c[0].isspace()])
        for word, core in zip(new, cores, strict=True):
            ids = found[core]
            self.spaced[word] = ids if core is word or ids is None else ids + self._without_space(word[len(core) :])
        self.size += 40 * len(new) + sum(map(len, new))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        if self.size > REMEMBERED:
            self._forget()
        split = pc.split_pattern(texts, " ")
        starts = split.offsets.to_numpy()
        coded = split.values.dictionary_encode()
        words, places = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        self._learn([w for w in words if w not in self.spaced])
        ids = [*map(self.spaced.__getitem__, words), b""]
        # Each text's first word has an entry of its own, which holds the whole text where that is needed.
        first = [self._without_space(words[i]) for i in places[starts[:-1]].tolist()]
        places[starts[:-1]] = np.arange(len(ids), len(ids) + len(first))
        unknown = np.array([x is None for x in ids + first], bool)
        for i in np.unique(np.searchsorted(starts, np.flatnonzero(unknown[places]), "right") - 1).tolist():
            first[i] = self._whole(texts[i].as_py())
            places[starts[i] + 1 : starts[i + 1]] = len(words)
        joined = pa.array(ids + first, pa.binary()).take(pa.array(places))
        ends = np.frombuffer(joined.buffers()[1], np.int32, len(joined) + 1)[starts]
        return np.frombuffer(joined.buffers()[2] or b"", "<i4", ends[-1] // 4), ends[1:] // 4


@lru_cache(maxsize=2)
def _encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def write_token_files(
    docs: DataFrame, definition: str, path: str, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = END_ID, delta: bool = True,
) -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending id order.

    The rows hold doc_id, ``ids`` (list), ``n_tokens``, ``part`` (the place of the
    row's range of ids among the ranges) and ``place`` (an ascending number within it). A
    missing text is empty; missing ids come first; rows that share an id stay
    next to each other, in an order given by their texts. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The hash spreads rows that share an id, or have none, over several tasks.
    order = ["doc_id", F.xxhash64("text"), "text"]
    ordered = rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order)

    def encode(batch: dict) -> dict:
        encoder = _encoder(definition)
        ids, ends = encoder.encode(batch["text"])
        values = pa.array(np.insert(ids, ends, end_id))
        ends = np.append(0, ends + np.arange(1, len(ends) + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), values)
        return {"doc_id": batch["doc_id"], "n_tokens": np.diff(ends), "ids": lists}

    encoded = map_batches(ordered, "doc_id long, n_tokens int, ids array<int>", encode)
    (
        encoded.withColumn("part", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id())
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.writer.version", "v2" if delta else "v1")
        .option("parquet.enable.dictionary", str(not delta).lower())
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str, first_id: int, last_id: int) -> DataFrame:
    """(doc_id, ids) of the stored documents with ids in this range.

    Rows are stored in id order, so files, row groups and pages outside the range are skipped.
    """
    return spark.read.parquet(path).where(F.col("doc_id").between(first_id, last_id)).select("doc_id", "ids")


def read_token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (CRC-32 of its ids as little-endian unsigned 32-bit integers)."""

    def digest(batch: dict) -> dict:
        ids = batch["ids"]
        ends, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return batch | {"ids_crc32": sums}

    stored = spark.read.parquet(path)
    rows = map_batches(stored, "doc_id long, part int, place long, n_tokens long, ids_crc32 long", digest)
    # Running totals in two steps: over the few ranges, and over the documents of each.
    sizes = stored.groupBy(F.col("part").alias("p")).agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(sizes.select("p", before.alias("before")), F.col("part") == F.col("p")).select(
        "doc_id", (F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32",
    )


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files and report what the files hold."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        definition = file.read()
    path = new_run_dir(spark, "token_files")
    write_token_files(table(spark, tables_dir, "documents"), definition, path)
    return read_token_positions(spark, path)
