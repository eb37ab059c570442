"""Hard-negative mining: for each anchor and positive, rows of other labels that score nearly as high.

Vectors are sorted by length and cut into buckets of similar length. A bucket
keeps, for every coordinate, its directions sorted by that coordinate. A row can
only reach an anchor's current least score if its direction lies within a
certain angle of the anchor's, which bounds each of its coordinates. The ranges
of the anchor's few largest coordinates, its focus, are looked up in the sorted
lists and intersected, and only rows in all of them are scored exactly.

Anchors go to the tasks in blocks of bounded size; each task returns no more than
the best few rows of each anchor and positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.llm.common import stored
from gamepulse.llm.exact_search import as_matrix, whole_vectors
from gamepulse.sinks.storage import new_run_dir

POSITIVES, NEGATIVES = 5, 10
#: A negative scores between these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Rows in a bucket, and coordinates that are looked up for each anchor.
BUCKET, FOCUS = 4096, 3
#: Bytes of anchor vectors sent to every task at once.
BLOCK_BYTES = 16 << 20
#: Stands for "no score yet"; its negative exists too.
NONE = -(1 << 62)
#: Room for rounding when angles are compared.
SLACK = 1e-7


class Bucket:
    """Rows of similar length with their sorted coordinate lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.longest = lengths.max()
        self.directions = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def within(self, focus: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Rows whose focus coordinates all lie between ``low`` and ``high``."""
        starts = [np.searchsorted(self.sorted[:, f], a) for f, a in zip(focus, low, strict=True)]
        ends = [np.searchsorted(self.sorted[:, f], b, "right") for f, b in zip(focus, high, strict=True)]
        best = int(np.argmin(np.subtract(ends, starts)))
        rows = self.order[starts[best] : ends[best], focus[best]]
        near = self.directions[rows[:, None], focus]
        return rows[((near >= low) & (near <= high)).all(axis=1)]


class Anchors:
    """Anchors with what is searched for each: the ``k`` best scores inside one or more score ranges.

    ``owner`` names the anchor (as a place in ``ids``) of every range ``low`` to ``high``.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        directions = vectors / np.maximum(self.lengths, 1)[:, None]
        self.focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS]
        self.angles = np.arccos(np.clip(np.take_along_axis(directions, self.focus, axis=1), -1, 1))

    def search_for(self, owner: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> Anchors:
        order = np.argsort(owner, kind="stable")
        self.owner, self.low, self.high = owner[order], low[order], high[order]
        self.first = np.searchsorted(self.owner, np.arange(len(self.ids) + 1))
        self.k, self.same_label = k, same_label
        return self

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(target, vec_id, score) of this task's best rows for each score range."""
        scores = np.full((len(self.owner), self.k), NONE, np.int64)
        ids = np.full((len(self.owner), self.k), np.iinfo(np.int64).max)
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKET):
                part = batch.slice(start, BUCKET)
                vectors = as_matrix(part.column(2), self.vectors.shape[1], np.int64)
                self._visit(Bucket(part.column(0).to_numpy(), part.column(1).to_numpy(), vectors), scores, ids)
        target, place = np.nonzero(scores > NONE)
        yield pa.RecordBatch.from_pydict(
            {"target": target, "vec_id": ids[target, place], "score": scores[target, place]}
        )

    def _visit(self, bucket: Bucket, scores: np.ndarray, ids: np.ndarray) -> None:
        least = np.full(len(self.ids), -NONE)
        np.minimum.at(least, self.owner, np.maximum(self.low, scores[:, -1]))
        reach = self.lengths * bucket.longest
        least_cosine = np.clip(least / np.maximum(reach, 1) - SLACK, -1, 1)
        for a in np.flatnonzero(least <= reach * (1 + SLACK)).tolist():
            if least_cosine[a] > 0:
                angle = np.arccos(least_cosine[a])
                low = np.cos(np.minimum(np.pi, self.angles[a] + angle)) - SLACK
                high = np.cos(np.maximum(0, self.angles[a] - angle)) + SLACK
                rows = bucket.within(self.focus[a], low, high)
            else:
                rows = np.arange(len(bucket.ids))
            allowed = (bucket.labels[rows] == self.labels[a]) == self.same_label
            rows = rows[allowed & (bucket.ids[rows] != self.ids[a])]
            found = bucket.vectors[rows] @ self.vectors[a]
            for t in range(self.first[a], self.first[a + 1]):
                fits = (found >= max(self.low[t], scores[t, -1])) & (found <= self.high[t])
                if fits.any():
                    s, i = np.append(scores[t], found[fits]), np.append(ids[t], bucket.ids[rows[fits]])
                    order = np.lexsort((i, -s))[: self.k]
                    scores[t], ids[t] = s[order], i[order]


def _ranked(rows: DataFrame, anchors: Anchors) -> DataFrame:
    """(target, rank, vec_id, score) of the best rows over all tasks."""
    sent = rows.sparkSession.sparkContext.broadcast(anchors)
    found = rows.mapInArrow(lambda batches: sent.value.best(batches), "target long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("target").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= anchors.k)


def hard_negatives(
    vectors: DataFrame, anchor_rows: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """The best ``negatives`` rows of another label for every anchor and each of its best ``positives``.

    Scores are inner products of the components floor(256 * x). An anchor's
    positives are the best other rows of its label. A negative scores at least
    ``least_percent`` and at most ``most_percent`` of the positive, so positives
    with a score below zero have none. Ties go to the smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; fewer rows where there are fewer candidates, none for empty
    tables. Rows without an id or label, or with null, non-finite or huge
    components take no part. Shorter vectors count as filled up with zeros.
    Repeated rows each take a rank; repeated anchors are searched once. Other
    columns are not read.
    """
    spark = vectors.sparkSession
    columns = [F.col(label_col).cast("long").alias("label")]
    usable = [whole_vectors(x.where(F.col(label_col).isNotNull()), id_col, vector_col, *columns) for x in (vectors, anchor_rows)]
    usable = [x.select("vec_id", "label", "v") for x in usable]
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    by_length = usable[0].withColumn("length", length).repartitionByRange(F.desc("length"))
    rows = stored(by_length.sortWithinPartitions(F.desc("length"), "vec_id").drop("length"), "length_buckets")
    anchors = stored(usable[1].dropDuplicates(["vec_id"]), "anchors")
    count, width = anchors.agg(F.count("*"), F.max(F.size("v"))).first()
    blocks = -(-count * 8 * (width or 1) // BLOCK_BYTES)
    path = new_run_dir(spark, "hard_negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    written = False
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not part.num_rows:
            continue
        matrix = as_matrix(part["v"].combine_chunks(), width, np.int64)
        found = Anchors(part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix)
        every = np.arange(part.num_rows)
        found.search_for(every, np.full(len(every), NONE + 1), np.full(len(every), -NONE), positives, True)
        near = _ranked(rows, found).toArrow()  # at most ``positives`` rows for each anchor of the block
        owner, positive_ids, scores = (near[c].to_numpy() for c in ("target", "vec_id", "score"))
        low, high = -(-least_percent * scores // 100), most_percent * scores // 100
        order = np.argsort(owner, kind="stable")
        found.search_for(owner, low, high, negatives, False)
        pairs = pa.table({
            "t": np.arange(len(owner)), "anchor_id": found.ids[found.owner],
            "positive_id": positive_ids[order], "positive_score": scores[order],
        })
        mined = _ranked(rows, found).join(spark.createDataFrame(pairs), F.col("target") == F.col("t"))
        mined = mined.select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        )
        mined.write.mode("append").parquet(path)
        written = True
    return spark.read.schema(schema).parquet(path) if written else spark.createDataFrame([], schema)
