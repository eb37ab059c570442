"""Prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

Conversations are sorted by their turns, so those that start alike are
neighbours, and each node of the trie is a run of rows. The common prefix lengths
of neighbours go into a sparse table of minima. Every prefix then finds the ends
of its run by two binary searches in that table, independently of all others.

The sorted rows are cut into parts of bounded size, wherever the cuts fall. Nodes
that reach over a cut are counted in each part and then added up; of these there
are at most as many per cut as a conversation has turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Turns in a part of the sorted conversations.
PART_TURNS = 500_000
NODES = (
    "part int, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends binary"
)
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def conversation_turns(turns: DataFrame) -> DataFrame:
    """One row (conv_id, turns) per conversation of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, nulls first, and ties by content. Each is a
    128-bit fingerprint of role and text (missing ones are empty) with the number
    of words. Rows without a ``conv_id`` are left out; other columns aren't read.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    ordered = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    return ordered.select(F.col("conv_id").cast("long"), F.transform("t", lambda x: F.struct(x.a, x.b, x.words)).alias("turns"))


def _common(x: Column, y: Column) -> Column:
    """Number of turns with which both start; -1 where one is missing."""
    first_other = F.array_position(F.zip_with(x, y, lambda a, b: a.eqNullSafe(b)), F.lit(False))
    return F.coalesce(F.when(first_other == 0, F.size(x)).otherwise(first_other - 1), F.lit(-1)).cast("int")


class RangeMinimum:
    """Sparse table: level k holds the minima of all runs of 2^k values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (half := 1 << len(self.levels) - 1) * 2 <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def minimum(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Minima of the non-empty runs from ``start`` up to, not including, ``end``."""
        out = np.empty(len(start), self.levels[0].dtype)
        level = np.frexp((end - start).astype(float))[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][start[at]], self.levels[k][end[at] - (1 << k)])
        return out

    def reach_right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The end of the longest run from ``start`` on whose values are all at least ``least``."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            values = self.levels[k]
            at += ((values[np.minimum(at, len(values) - 1)] >= least) & (at < len(values))).astype(np.int64) << k
        return at

    def reach_left(self, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The place before the longest run up to and with ``end`` whose values are all at least ``least``."""
        at = end.copy()
        for k in reversed(range(len(self.levels))):
            first = at - (1 << k) + 1
            at -= ((self.levels[k][np.maximum(first, 0)] >= least) & (first >= 0)).astype(np.int64) << k
        return at


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def part_nodes(part: pa.Table) -> pa.Table:
    """The nodes of one part of the sorted conversations; those with a ``key`` may go on in other parts."""
    part = part.take(pa.array(np.argsort(part["place"].to_numpy()))).combine_chunks()
    lists = part["turns"].combine_chunks()
    conv, starts = part["conv_id"].to_numpy(), lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    a, b, words = (x.to_numpy() for x in lists.flatten().flatten())
    size, rows = np.diff(starts), len(conv)
    opened, closing = part["opened"][0].as_py(), part["closing"][0].as_py()

    # Turns that each conversation shares with the one before it.
    row = np.repeat(np.arange(rows), size)
    depth = np.arange(len(a)) - starts[row]
    before = np.where(row > 0, starts[row - 1] + depth, 0)
    same = (row > 0) & (depth < size[row - 1]) & (a[before] == a) & (b[before] == b)
    common = size.copy()
    np.minimum.at(common, row[~same], depth[~same])
    common[0] = opened
    listed = common.copy()
    listed[0] = -1  # the first row lists its nodes anew, also those opened in earlier parts
    table = RangeMinimum(listed)

    # Every node, listed at the first row of its run.
    first_node = _sums(size - listed)
    left = np.repeat(np.arange(rows), size - listed)
    d = np.arange(first_node[-1]) - first_node[left] + listed[left] + 1
    right = table.reach_right(left + 1, d)
    new = (left > 0) | (d > opened)
    above = table.reach_left(left, np.maximum(d - 1, 0))
    parent = first_node[above] + d - 1 - listed[above] - 1

    total, taken = _sums(words), np.maximum(d - 1, 0)
    prefix = total[starts[left] + taken] - total[starts[left]]
    own = total[starts[1:]] - total[starts[:-1]]
    added = total[starts[1:]] - total[starts[:-1] + np.maximum(common, 0)]
    of_rows, of_added = _sums(own), _sums(added)
    of_first = np.where(new, own[left] - prefix, added[left])
    n_convs = right - left
    saved = of_rows[right] - of_rows[left] - n_convs * prefix - (of_added[right] - of_added[left + 1] + of_first)
    children = np.bincount(parent[new & (d > 0)], minlength=len(d))
    leaves = _sums(np.append(common[1:], closing) < size)
    smallest = RangeMinimum(conv).minimum(left, right)

    # Conversations that end at a node come first in its run.
    changes = np.flatnonzero(np.append(True, (common[1:] < size[1:]) | (size[:-1] < size[1:])))
    run_end = np.append(changes[1:], rows)[np.searchsorted(changes, left, "right") - 1]
    run_end = np.where(size[left] == d, run_end, left)
    edge = (left == 0) & (d <= opened) | (right == rows) & (d <= closing)
    keys: list[bytes | None] = [None] * len(d)
    for i in np.flatnonzero(edge).tolist():
        turns = slice(starts[left[i]], starts[left[i]] + d[i])
        keys[i] = hashlib.md5(a[turns].tobytes() + b[turns].tobytes()).digest()
    texts = [",".join(map(str, conv[x:y].tolist())).encode() for x, y in zip(left.tolist(), run_end.tolist(), strict=True)]
    above_root = pa.array(d == 0)
    return pa.table({
        "part": pa.array(np.full(len(d), part["part"][0].as_py()), pa.int32()), "key": pa.array(keys, pa.binary()),
        "parent_key": pa.array([keys[p] if x else None for p, x in zip(parent.tolist(), (d > 0).tolist(), strict=True)], pa.binary()),
        "conv_id": smallest, "depth": d,
        "parent_conv_id": pa.array(smallest[np.maximum(parent, 0)], mask=above_root.to_numpy(zero_copy_only=False)),
        "n_convs": n_convs, "n_children": children, "n_leaves": leaves[right] - leaves[left], "saved_tokens": saved,
        "ends_sha256": [hashlib.sha256(x).hexdigest() for x in texts],
        "ends": pa.array([x if e else None for x, e in zip(texts, edge.tolist(), strict=True)], pa.binary()),
    })


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from its rows of several parts, which follow each other in order."""
    now, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if now is None or row["key"] != now["key"]:
                if now:
                    done.append(now | {"ends_sha256": digest.hexdigest()})
                now, digest, begun = row | {"ends": None}, hashlib.sha256(), False
            else:
                now |= {c: now[c] + row[c] for c in SUMS} | {"conv_id": min(now["conv_id"], row["conv_id"])}
            if row["ends"]:
                digest.update((b"," if begun else b"") + row["ends"])
                begun = True
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=batch.schema)
    if now:
        yield pa.RecordBatch.from_pylist([now | {"ends_sha256": digest.hexdigest()}], schema=batch.schema)


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversations`` (conv_id, turns), as ``conversation_turns`` returns them.

    A node stands for a distinct sequence of first ``depth`` turns; the root has
    none. Returns conv_id (the smallest of its members, the conversations starting
    with it), depth, parent_conv_id (null for the root), n_convs (members),
    n_children, n_leaves (childless nodes below or at it), saved_tokens (words of
    the last turns of the nodes below and at it, for all members but one each) and
    ends_sha256 (SHA-256 of the comma-joined ids, in ascending order, of the
    members that end there).

    Conversations without turns are members of the root. An empty table has no
    nodes. Ids are expected to be unique.
    """
    spark = conversations.sparkSession
    rows = stored(conversations.select("conv_id", "turns"), "conversations")
    turns = rows.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // PART_TURNS)
    ordered = rows.repartitionByRange(parts, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    numbered = ordered.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
    numbered = stored(numbered, "sorted_conversations")

    ends = numbered.groupBy("part").agg(F.min_by("turns", "place").alias("first"), F.max_by("turns", "place").alias("last"))
    in_order = Window.orderBy("part")  # one row for each part
    opened, closing = _common(F.col("first"), F.lag("last").over(in_order)), _common(F.col("last"), F.lead("first").over(in_order))
    cuts = ends.select(F.col("part").alias("p"), opened.alias("opened"), closing.alias("closing"))
    whole = numbered.join(cuts, F.col("part") == F.col("p")).drop("p")
    nodes = stored(whole.groupBy("part").applyInArrow(part_nodes, NODES), "trie_nodes")

    pieces = nodes.where("key is not null").repartition("key").sortWithinPartitions("key", "part")
    joined = stored(pieces.mapInArrow(_add_up, NODES), "joined_nodes")
    parents = joined.select(F.col("key").alias("k"), F.col("conv_id").alias("smallest"))
    found = nodes.where("key is null").unionByName(joined).join(parents, F.col("parent_key") == F.col("k"), "left")
    return found.select(
        "conv_id", "depth", F.coalesce("smallest", "parent_conv_id").alias("parent_conv_id"), *SUMS, "ends_sha256"
    )


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie of the conversations in a table of turns (conv_id, turn, role, text); see ``prefix_nodes``."""
    return prefix_nodes(conversation_turns(turns))
