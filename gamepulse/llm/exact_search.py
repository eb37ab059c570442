"""Exact top-k search by inner product, located with score histograms.

Queries are taken in blocks of bounded size. For each block every candidate is
scored, and histograms of the scores, summed over all tasks, show in which score
range each query's k-th best lies; each pass narrows that range until it is one
whole number. A last pass keeps the rows at or above it and breaks ties by the
smaller id. No task returns more than a few rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm.common import stored, table
from gamepulse.sinks.storage import new_run_dir

UNITS = 256
TOP = 5
QUERY_STEP = 50
#: Bytes of query vectors, and at most so many queries, sent to every task.
BLOCK_BYTES, BLOCK_QUERIES = 8 << 20, 1024
#: A pass splits a score range into this many bins (as bits).
BIN_BITS = 11
#: Scores up to this size are exact in floating point.
EXACT = 1 << 53
#: Largest whole component: products of vectors with up to 2,048 of them fit 64 bits.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, *others: Column, units: int = UNITS) -> DataFrame:
    """(vec_id, v, others) with components floor(units * x), without unusable rows.

    Unusable are rows without an id, and those with null or non-finite components
    or some beyond ``LARGEST``, whose products don't fit 64 bits.
    """
    x = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & x.isNotNull() & F.forall(
        x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < F.lit(LARGEST / units))
    )
    return vectors.where(usable).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(x, lambda c: F.floor(units * c.cast("double"))).alias("v"),
        *others,
    )


def as_matrix(lists: pa.ListArray, width: int, kind: type) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled with zeros."""
    values, ends = lists.flatten().to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    sizes = np.diff(ends)
    if width and len(sizes) and (sizes == width).all():
        return values.reshape(-1, width).astype(kind)
    out = np.zeros((len(sizes), width), kind)
    for row, a, n in zip(out, ends - ends[0], sizes, strict=False):
        row[: min(n, width)] = values[a : a + min(n, width)]
    return out


class QueryBlock:
    """Query vectors with what is known of their k-th best score."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, largest: int, k: int):
        reach = int(np.abs(vectors).astype(float).sum(axis=1).max(initial=0)) * max(largest, 1)
        self.kind = np.float64 if reach < EXACT else np.int64
        self.ids, self.vectors = ids, vectors.astype(self.kind)
        self.low = np.full(len(ids), -reach - 1, np.int64)
        self.bits = int(2 * reach + 2).bit_length()
        self.need = np.full(len(ids), k, np.int64)

    def scores(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Candidate ids, scores (query x candidate) and which of these count."""
        ids = batch.column(0).to_numpy()
        found = (self.vectors @ as_matrix(batch.column(1), self.vectors.shape[1], self.kind).T).astype(np.int64)
        valid = np.ones(found.shape, bool)
        own = np.flatnonzero(np.isin(ids, self.ids))
        valid[:, own] = self.ids[:, None] != ids[own]
        return ids, found, valid

    def histogram(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per query, the highest bins that hold at least as many scores as are needed."""
        shift = max(0, self.bits - BIN_BITS)
        bins = 1 << (self.bits - shift)
        counts = np.zeros(len(self.ids) * bins, np.int64)
        rows = np.arange(len(self.ids), dtype=np.int64)[:, None] * bins
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                _, found, valid = self.scores(batch.slice(start, 512))
                place = (found - self.low[:, None]) >> shift
                valid &= (place >= 0) & (place < bins)
                counts += np.bincount((place + rows)[valid], minlength=len(counts))
        counts = counts.reshape(-1, bins)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (above < self.need[:, None]))
        yield pa.RecordBatch.from_pydict({"query": query, "bin": place, "n": counts[query, place]})

    def narrow(self, located: list) -> None:
        """Move to the bins (query, bin, above, n) that hold the k-th best scores."""
        shift = max(0, self.bits - BIN_BITS)
        for row in located:
            self.low[row.query] += row.bin << shift
            self.need[row.query] = min(self.need[row.query] - row.above, row.n)
        self.bits = shift

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows above the k-th best score, and of those equal to it the smallest ids."""
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                ids, found, valid = self.scores(batch.slice(start, 512))
                order = np.argsort(ids, kind="stable")
                ids, found, valid = ids[order], found[:, order], valid[:, order]
                equal = valid & (found == self.low[:, None])
                keep = valid & (found > self.low[:, None]) | equal & (equal.cumsum(axis=1) <= self.need[:, None])
                query, place = np.nonzero(keep)
                yield pa.RecordBatch.from_pydict(
                    {"query_id": self.ids[query], "vec_id": ids[place], "score": found[query, place]}
                )


def top_k(
    vectors: DataFrame, query_rows: DataFrame, k: int = TOP, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for every row of ``query_rows``.

    Returns query_id, rank (from 1), vec_id and score; fewer rows where there
    are fewer candidates. Rows with the query's own id are no candidates. Ties
    go to the smaller id, and repeated rows each take a rank. Rows without an id
    or with null, non-finite or huge components take no part; a shorter vector counts
    as filled up with zeros. Query ids are expected to be unique.
    """
    spark = vectors.sparkSession
    rows = stored(whole_vectors(vectors, id_col, vector_col), "vectors")
    queries = stored(whole_vectors(query_rows, id_col, vector_col), "query_vectors")
    largest = rows.agg(F.max(F.array_max(F.transform("v", F.abs)))).first()[0] or 0
    count, width = queries.agg(F.count("*"), F.max(F.size("v"))).first()
    blocks = max(1, -(-count // max(1, min(BLOCK_QUERIES, BLOCK_BYTES // (8 * (width or 1))))))
    path = new_run_dir(spark, "top_k")
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if part.num_rows:
            ids = part["vec_id"].to_numpy()
            matrix = as_matrix(part["v"].combine_chunks(), width, np.int64)
            _search(rows, QueryBlock(ids, matrix, int(largest), k)).write.mode("append").parquet(path)
    schema = "query_id long, vec_id long, score long"
    found = spark.read.schema(schema).parquet(path) if count else spark.createDataFrame([], schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, block: QueryBlock) -> DataFrame:
    context = rows.sparkSession.sparkContext
    highest = Window.partitionBy("query").orderBy(F.desc("bin"))
    while block.bits > 0:
        sent = context.broadcast(block)
        counts = rows.mapInArrow(lambda batches, b=sent: b.value.histogram(batches), "query long, bin long, n long")
        sums = counts.groupBy("query", "bin").agg(F.sum("n").alias("n")).withColumn(
            "above", F.sum("n").over(highest) - F.col("n")
        )
        limits = rows.sparkSession.createDataFrame([(i, int(n)) for i, n in enumerate(block.need)], "q long, need long")
        reached = sums.join(F.broadcast(limits), F.col("query") == F.col("q")).where(F.col("above") < F.col("need"))
        last = reached.groupBy("query").agg(F.max(F.struct("above", "bin", "n")).alias("at"))
        block.narrow(last.select("query", "at.bin", "at.above", "at.n").collect())
    sent = context.broadcast(block)
    return rows.mapInArrow(lambda batches: sent.value.best(batches), "query_id long, vec_id long, score long")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others."""
    vectors = table(spark, tables_dir, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
