"""N-gram Jaccard join: group documents that share nearly all word n-grams.

The join works in the metric space of n-gram sets under the Jaccard distance.
Texts that have nothing to do with each other all lie at distance one, where no
pivot tells them apart, so the space is first cut into regions. With its n-grams
ordered from rare to frequent, a set lies in one region for each two neighbours
among the first of them. Two sets within the threshold differ in so few n-grams
that some two neighbours are the same in both, while other texts hardly ever
meet, however many there are. Inside each region

- the most typical document is the pivot, and the others are compared with it;
- documents linked with one pivot need no comparison with each other;
- those that differ in their pivots are compared with each other.

Comparisons start from small sketches that bound the distance from below, so no
link is lost, and only pairs that may be linked are compared n-gram by n-gram.
Groups follow from all links in the end.
Copies with equal sets count as one document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm.common import map_batches, stored, table, utf8

#: Cells of the table of n-gram frequencies, and bits of the filter of wanted documents.
CELLS, FILTER_BITS = 1 << 22, 1 << 25
#: Bits of a set's sketch.
SKETCH_BITS = 512
#: Words whose hashes a task remembers. More of them save hardly any time.
REMEMBERED = 100_000
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class WordHashes(dict):
    """Remembers the 64-bit hashes of words; a full memory starts afresh."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(text: bytes, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams.

    A text with fewer words than ``n`` has one n-gram of all of them, and one
    without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = hashes.of(words)
    n = min(n, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = (out ^ codes[i : len(words) - n + 1 + i]) * MIXERS[i % 5]
        out ^= out >> np.uint64(29)
    return np.unique(out)


def count_cells(cells: np.ndarray, found: np.ndarray) -> None:
    """Add the n-grams ``found`` to the counts in ``cells``, which stop at 65535.

    Only the cells of these n-grams are touched: numbers for all cells would take
    many times the memory of the table itself.
    """
    places, times = np.unique((found & np.uint64(len(cells) - 1)).astype(np.int64), return_counts=True)
    cells[places] = np.minimum(cells[places] + times, 65535)


def ngram_frequencies(texts: DataFrame, n: int) -> np.ndarray:
    """About how many texts hold an n-gram, by the last bits of its hash.

    Frequencies are logarithms in steps of a twelfth of a doubling, so that the
    whole table takes ``CELLS`` bytes. Tasks add up their counts in two steps.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, hashes = np.zeros(CELLS, np.uint16), WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                found = [shingles(x.as_py(), n, hashes) for x in batch["text"].slice(start, 2000)]
                count_cells(cells, np.concatenate(found))
        if cells.any():
            yield pa.RecordBatch.from_pydict({"data": [cells.tobytes()]})

    def add(kind: str, last: bool) -> object:
        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(CELLS, np.uint32)
            for batch in batches:
                for data in batch["data"]:
                    total += np.frombuffer(data.as_buffer(), kind)
            if last:
                total = np.minimum(12 * np.log2(total + 1.0), 255).astype(np.uint8)
            if total.any():
                yield pa.RecordBatch.from_pydict({"data": [total.tobytes()]})

        return added

    parts = texts.mapInArrow(count, "data binary").repartition(12).mapInArrow(add("<u2", False), "data binary")
    found = parts.repartition(1).mapInArrow(add("<u4", True), "data binary").collect()
    return np.frombuffer(found[0].data, np.uint8) if found else np.zeros(CELLS, np.uint8)


def region_keys(ordered: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the regions of a set whose n-grams are ``ordered`` alike for all sets.

    Linked sets of which one lacks ``d`` n-grams of the other, or the other way
    round, share more than ``d + 1`` if ``percent`` is 75 or more. Not every two of
    these can then have a differing one between them, and the first two that have
    none are among the ``2 * spare + 3`` first. Below 75%, single n-grams are the keys.
    """
    spare = len(ordered) - -(-percent * len(ordered) // 100)
    if percent < 75:
        return ordered[: spare + 1]
    first = ordered[: 2 * spare + 3]
    return (first[:-1] * MIXERS[0]) ^ (first[1:] * MIXERS[1])


def describe_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Of (doc_id, row_key, text): the set's size, ``node`` (null if empty), the ``keys`` of its regions and a sketch.

    A node is a hash of the set below eight bits that are the smaller, the more
    typical its n-grams are. So the smallest node of a region is its pivot.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ngram_frequencies(docs.select("text"), n))
    hashes = WordHashes()

    def describe(batch: dict) -> dict:
        out: dict = {k: [] for k in ("n_shingles", "node", "keys", "sketch")}
        for text in batch["text"].to_pylist():
            found = shingles(text, n, hashes)
            size = len(found)
            often = sent.value[(found & np.uint64(CELLS - 1)).astype(np.int64)]
            parity = np.bincount((found >> np.uint64(40)).astype(np.int64) & (SKETCH_BITS - 1), minlength=SKETCH_BITS) & 1
            rare = 255 - int(often.mean()) if size else 0
            out["n_shingles"].append(size)
            out["node"].append((rare << 55) + (_hash(found) >> 9) if size else None)
            out["keys"].append(region_keys(found[np.argsort(often, kind="stable")], percent).view(np.int64))
            out["sketch"].append(np.packbits(parity.astype(bool)).view(np.int64))
        return batch | out

    schema = "doc_id long, row_key long, n_shingles long, node long, keys array<long>, sketch array<long>"
    return map_batches(docs, schema, describe)


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in the distinct stored ``edges`` (hi, lo), where hi > lo.

    A component is named by its smallest node. Nodes are tied to ever smaller
    neighbours until each hangs on the smallest.
    """
    while True:
        # Done when every node hangs on one other, which hangs on none.
        ends = edges.select(F.col("hi").alias("node"), F.lit(2).alias("up")).union(edges.select("lo", F.lit(0)))
        times = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
        if times.where("up > 2 or up = 2 and least = 0").isEmpty():
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
        large = both.join(least, F.col("u") == F.col("w")).where("v > u and v != m").select("v", "m").distinct()
        lowest = large.groupBy("v").agg(F.min("m").alias("lowest")).withColumnRenamed("v", "w")
        small = large.join(lowest, F.col("v") == F.col("w"))
        edges = small.select(F.col("v").alias("hi"), F.col("lowest").alias("lo")).union(
            small.where("m != lowest").select("m", "lowest")
        )
        edges = stored(edges.distinct(), "component_links")


class _Join:
    """Compares documents by their sketches, then by their sets."""

    def __init__(self, docs: DataFrame, sets: DataFrame, n: int, percent: int):
        self.docs, self.sets, self.n, self.percent = docs, sets, n, percent
        one = sets.where("node is not null").groupBy("node")
        self.sketches = stored(
            one.agg(F.first("sketch").alias("sketch"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("size")),
            "sketches",
        )

    def described(self, rows: DataFrame, column: str) -> DataFrame:
        """``rows`` with the struct ``{column}_set`` of what is known about the set of the node in ``column``."""
        known = self.sketches.select(F.col("node").alias(column), F.struct("sketch", "row_key", "size").alias(f"{column}_set"))
        return rows.join(known, column)

    def near(self, x: str, y: str) -> str:
        """Holds if the sizes and sketches of two described sets allow a link."""
        apart = " + ".join(f"bit_count({x}.sketch[{i}] ^ {y}.sketch[{i}])" for i in range(SKETCH_BITS // 64))
        sizes = f"100 * least({x}.size, {y}.size) >= {self.percent} * greatest({x}.size, {y}.size)"
        # Sets of these sizes share at most (both sizes - apart) / 2 n-grams.
        return f"{sizes} and {100 - self.percent} * ({x}.size + {y}.size) >= {100 + self.percent} * ({apart})"

    def sets_of(self, pairs: DataFrame) -> DataFrame:
        """(node, grams) of the documents in ``pairs`` and a few others, with the full hash of every n-gram.

        The texts are read again, and a bit filter of the wanted rows spares
        nearly all others the work.
        """
        n, hashes = self.n, WordHashes()

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.zeros(FILTER_BITS, bool)
            for batch in batches:
                for column in batch.columns:
                    bits[_slots(column.to_numpy())] = True
            if bits.any():
                yield pa.RecordBatch.from_pydict({"data": [np.packbits(bits, bitorder="little").tobytes()]})

        bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for part in pairs.select("p", "q").coalesce(4).mapInArrow(mark, "data binary").toLocalIterator():
            bits |= np.frombuffer(part.data, np.uint8)
        sent = self.docs.sparkSession.sparkContext.broadcast(bits)

        def pick(batch: dict) -> dict:
            slots = _slots(batch["row_key"].to_numpy())
            chosen = np.flatnonzero(sent.value[slots >> 3] >> (slots & 7) & 1)
            found = [shingles(batch["text"][i].as_py(), n, hashes) for i in chosen.tolist()]
            return {"row_key": batch["row_key"].take(pa.array(chosen)), "grams": [x.tobytes() for x in found]}

        picked = map_batches(self.docs.select("row_key", "text"), "row_key long, grams binary", pick)
        return stored(picked.dropDuplicates(["row_key"]), "compared_sets")

    def links(self, pairs: DataFrame) -> DataFrame:
        """The linked pairs (a, b) of the distinct ``pairs`` (a, b, and their row keys p, q), compared n-gram by n-gram."""
        pairs = stored(pairs, "compared_pairs")
        sets = self.sets_of(pairs)
        joined = pairs.join(sets.select(F.col("row_key").alias("p"), F.col("grams").alias("x")), "p")
        joined = joined.join(sets.select(F.col("row_key").alias("q"), F.col("grams").alias("y")), "q")
        percent = self.percent

        def linked(batch: dict) -> dict:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                both = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            return {c: batch[c].filter(pa.array(keep, pa.bool_())) for c in "ab"}

        return stored(map_batches(joined, "a long, b long", linked), "links")

    def run(self) -> DataFrame:
        """(node, component) of all linked documents."""
        region = Window.partitionBy("key")
        keys = self.sets.select("node", F.explode("keys").alias("key"))
        pivots = keys.withColumn("pivot", F.min("node").over(region)).where("node != pivot")
        members = stored(pivots.distinct(), "region_members")
        pairs = members.select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
        pairs = self.described(self.described(pairs, "a"), "b").where(self.near("a_set", "b_set"))
        first = self.links(pairs.select("a", "b", F.col("a_set.row_key").alias("p"), F.col("b_set.row_key").alias("q")))
        # A document takes the label of its most typical pivot, and that of the pivot's own pivot.
        up = stored(first.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up")), "labels")
        top = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
        labels = up.join(top, "up", "left").select("node", F.coalesce("top", "up").alias("label"))
        rest = members.select("key", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        rest = rest.withColumns({"least": F.min("label").over(region), "most": F.max("label").over(region)})
        # Regions of the same documents become one.
        alike = F.bit_xor(F.xxhash64("node")).over(region).alias("key")
        rest = stored(rest.where("least != most").select(alike, "node", "label").distinct(), "region_members")
        before = Window.partitionBy("node").orderBy("key").rowsBetween(-8, -1)
        rest = self.described(rest.withColumn("before", F.collect_list("key").over(before)), "node")
        # Documents that share much but are not linked can be many, and meet in many regions. The join itself
        # leaves out pairs that are far apart, and those that have just met in another region.
        apart = F.expr(
            f"x.key = y.key and x.node > y.node and x.label != y.label and {self.near('x.node_set', 'y.node_set')}"
            " and not arrays_overlap(x.before, y.before)"
        )
        others = rest.alias("x").join(rest.alias("y"), apart).selectExpr(
            "x.node as a", "y.node as b", "x.node_set.row_key as p", "y.node_set.row_key as q"
        )
        links = first.union(self.links(others.distinct()))
        return connected(stored(links.select(F.col("a").alias("hi"), F.col("b").alias("lo")).distinct(), "component_links"))


def _hash(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes())


def _slots(keys: np.ndarray) -> np.ndarray:
    return ((keys.astype(np.uint64) * MIXERS[0]) >> np.uint64(64 - FILTER_BITS.bit_length() + 1)).astype(np.int64)


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart even where ids are missing or repeated."""
    return F.xxhash64(F.col(id_col).cast("long"), utf8(text_col))


def _grouped(docs: DataFrame, n: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Every row's id, key, set size, ``node`` and ``component`` (both null without words)."""
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), _row_key(id_col, text_col).alias("row_key"), utf8(text_col).alias("text")
    )
    sets = stored(describe_sets(texts, n, percent), "ngram_sets")
    join = _Join(texts, sets, n, percent)
    rows = sets.select("doc_id", "row_key", "n_shingles", "node")
    return stored(_with_component(rows, join.run()), "document_components")


def similar_groups(
    docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent``.

    Words are lower-cased (A-Z) and cut at ASCII white space. Returns one row per
    input row: doc_id, ``n_shingles`` (size of its set of word ``n``-grams) and
    ``component_id``, the smallest id that it reaches over links. Texts without
    words are linked with nothing and keep their own id. Rows without an id link
    like others, and have no ``component_id`` only if they reach no id. Other
    columns of ``docs`` are not read.
    """
    grouped = _grouped(docs, n, percent, id_col, text_col)
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("smallest")).withColumnRenamed("component", "_component")
    return grouped.join(smallest, F.col("component") == F.col("_component"), "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    found = rows.join(components.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
    return found.withColumn("component", F.coalesce("component", "node")).drop("_node")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word sequences."""
    return similar_groups(table(spark, tables_dir, "documents"), n=3, percent=90)


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row (doc_id, text) of each group of similar documents: one with the smallest id.

    Rows without an id stay only where their group has none. Texts without words
    are similar to nothing, so of these only repeats of id and text go. All
    columns stay.
    """
    rows = _grouped(docs, n, percent, "doc_id", "text")
    alone = F.when(F.col("node").isNull(), F.col("row_key")).alias("alone")
    different = rows.groupBy("component", alone, "doc_id", "row_key").agg(F.count("*").alias("times"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "times")).alias("first")
    kept = stored(different.groupBy("component", "alone").agg(first).select("first.*"), "kept_rows")
    kept = kept.select(F.col("doc_id").alias("_kept"), F.col("row_key").alias("_key"), "times")
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_kept")) & (_row_key("doc_id", "text") == F.col("_key"))
    repeated = docs.join(kept.where("times > 1"), same, "left_semi")
    one = repeated.groupBy(_row_key("doc_id", "text")).agg(F.first(F.struct("*")).alias("_row")).select("_row.*")
    return docs.join(kept.where("times = 1"), same, "left_semi").unionByName(one)
