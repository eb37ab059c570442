"""Stored tables: materialised marts, partitioned event loads, quarantine and upserts.

Without a transactional table format, each writer relies on Spark's commit
protocol: a job's output becomes visible with its ``_SUCCESS`` marker, and a
rerun either replaces the job's own output or writes a fresh attempt folder.
Reading back what was written also cuts the lineage, so later steps never
recompute the inputs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.operators import maintenance
from gamepulse.operators.calendar import merge_calendars
from gamepulse.operators.maintenance import merge_session_spans
from gamepulse.operators.sessions import SPAN_COLUMNS
from gamepulse.sinks import storage

REL_TOLERANCE = 1e-9


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the stored copy."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _values_equal(field: T.StructField, a, b):
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        close = F.abs(a - b) <= F.lit(REL_TOLERANCE) * F.greatest(F.abs(a), F.abs(b))
        return F.coalesce(close, F.lit(False)) | a.eqNullSafe(b)
    return a.eqNullSafe(b)


def compare_tables(expected: DataFrame, actual: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``row_count`` of ``actual`` and whether it holds exactly the rows of ``expected``.

    Rows are matched on ``keys`` (NULL equal to NULL); doubles may differ by a
    relative 1e-9, every other value must be equal.
    """
    values = [f for f in expected.schema.fields if f.name not in keys]
    left = expected.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[F.col(f.name).alias(f"_e_{f.name}") for f in values], F.lit(True).alias("_e"))
    right = actual.select(*[F.col(k).alias(f"_a_k_{k}") for k in keys], *[F.col(f.name).alias(f"_a_{f.name}") for f in values], F.lit(True).alias("_a"))
    cond = [F.col(f"_k_{k}").eqNullSafe(F.col(f"_a_k_{k}")) for k in keys]
    j = left.join(right, cond, "full")
    same = F.lit(True)
    for f in values:
        same = same & _values_equal(f, F.col(f"_e_{f.name}"), F.col(f"_a_{f.name}"))
    bad = F.col("_e").isNull() | F.col("_a").isNull() | ~same
    summary = j.agg(
        F.count_if(F.col("_a").isNotNull()).alias("row_count"),
        F.count_if(F.col("_e").isNotNull()).alias("_expected_rows"),
        F.count_if(bad).alias("_bad"),
    )
    expected_rows = expected.select(F.count(F.lit(1))).scalar()
    actual_rows = actual.select(F.count(F.lit(1))).scalar()
    return summary.select(
        "row_count",
        ((F.col("_bad") == 0) & (F.col("row_count") == actual_rows) & (F.col("_expected_rows") == expected_rows)).alias("matches"),
    )


def write_extract(marts: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each mart as Parquet into the dashboard's extract folder; return its manifest.

    The manifest has one row per mart: name, rows written (observed during the
    write) and the column names joined by commas.
    """
    spark = next(iter(marts.values())).sparkSession
    rows = []
    for name, mart in marts.items():
        obs = Observation()
        mart.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        rows.append((name, int(obs.get["rows"]), ",".join(mart.columns), f"{out_dir}/{name}"))
    return spark.createDataFrame(rows, "mart string, row_count bigint, columns string, path string")


def load_partitioned_by_date(events: DataFrame, path: str) -> DataFrame:
    """Land raw events as a table partitioned by ``server_date``; report rows and players per date.

    Dynamic partition overwrite replaces only the dates present in ``events``,
    so loading the same input again rewrites those dates instead of appending,
    and other dates stay as they were. Rows are grouped by date before the write,
    so a date becomes a few files; adaptive execution splits large dates. The
    report reads the written table, from which only the loaded dates are taken.
    """
    spark, loaded = events.sparkSession, Observation()
    (
        events.hint("rebalance", "server_date")
        .observe(loaded, F.collect_set("server_date").alias("dates"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("server_date")
        .parquet(path)
    )
    written = spark.createDataFrame([], events.schema)
    if dates := loaded.get["dates"]:
        written = spark.read.schema(events.schema).parquet(path).where(F.col("server_date").isin(dates))
    per_device = written.groupBy("server_date", "device_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_device.groupBy("server_date").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("devices")
    )


def quarantine_events(events: DataFrame, out_dir: str) -> DataFrame:
    """Split events into a clean table and a quarantine table, in one pass.

    Read the clean events (their original columns) from ``clean_events_path`` and
    the others, with their ``reason``, from ``quarantined_events_path``. A table
    without rows has no folder. Counts per reason are observed during the write.
    Returns one row per reason that occurs.
    """
    spark = events.sparkSession
    reasons = (maintenance.UNKNOWN_EVENT, maintenance.MISSING_LEVEL, maintenance.VALID)
    classified = maintenance.quarantine_reason(events)
    obs = Observation()
    observed = classified.observe(obs, *[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    kind = F.when(F.col("reason") == maintenance.VALID, "clean").otherwise("quarantine")
    observed.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind", "reason").parquet(f"{out_dir}/events")
    counts = obs.get
    rows = [(r, int(counts[r])) for r in reasons if int(counts[r]) > 0]
    return spark.createDataFrame(rows, "reason string, rows bigint")


def clean_events_path(out_dir: str) -> str:
    return f"{out_dir}/events/kind=clean/reason={maintenance.VALID}"


def quarantined_events_path(out_dir: str) -> str:
    return f"{out_dir}/events/kind=quarantine"


class BatchVersions:
    """A table kept as one committed version per batch number.

    Version ``n`` is written into a fresh attempt folder under ``batch=n`` and
    counts as committed once Spark's ``_SUCCESS`` marker is there. Writing an
    already committed version is a no-op, so replaying a batch after a restart
    neither duplicates nor changes anything, and nothing is ever deleted.
    Readers take the highest committed version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _batch_dir(self, n: int) -> str:
        return f"{self.root}/batch={n:010d}"

    def committed(self, n: int) -> str | None:
        d = self._batch_dir(n)
        for name in sorted(storage.list_names(self.spark, d)):
            if storage.exists(self.spark, f"{d}/{name}/_SUCCESS"):
                return f"{d}/{name}"
        return None

    def numbers(self) -> list[int]:
        """Batch numbers with a committed version, ascending."""
        found = []
        for name in storage.list_names(self.spark, self.root):
            if name.startswith("batch=") and self.committed(int(name[len("batch="):])) is not None:
                found.append(int(name[len("batch="):]))
        return sorted(found)

    def latest(self) -> DataFrame | None:
        nums = self.numbers()
        return None if not nums else self.spark.read.parquet(self.committed(nums[-1]))

    def write(self, n: int, df: DataFrame) -> bool:
        """Commit ``df`` as version ``n``; False when that version was already committed."""
        if self.committed(n) is not None:
            return False
        df.write.mode("errorifexists").parquet(f"{self._batch_dir(n)}/attempt={uuid.uuid4().hex}")
        return True


class PlayerTable:
    """The stored player table, whose calendars are updated from batches of events.

    Each merge starts from the stored players and commits a new version, so a
    stopped merge leaves the previous version in place and is simply repeated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.versions = BatchVersions(spark, root)

    def create(self, devices: DataFrame) -> None:
        """Store the first players, unless the table exists."""
        self.versions.write(0, devices)

    def current(self) -> DataFrame | None:
        return self.versions.latest()

    def merge(self, n: int, events: DataFrame) -> DataFrame:
        """Update and insert the players of event batch ``n`` (1, 2, ...), once, and return the table."""
        if self.versions.committed(n) is None:
            before = self.versions.committed(n - 1)
            if before is None:
                raise ValueError(f"version {n - 1} must be stored before batch {n} is merged")
            self.versions.write(n, merge_calendars(self.versions.spark.read.parquet(before), events))
        return self.current()


class SpanStore:
    """A stored session-span table that event batches are merged into.

    A plain Parquet table, partitioned by a hash bucket of ``device_id``. A batch
    reads and replaces only the buckets of the players that it touches. Merging
    takes the earliest start and the latest end, so a batch that was merged before,
    or only in part before a stop, is simply merged again. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("device_id"), F.lit(self.buckets)).cast("int").alias("bucket")

    def _stored(self) -> DataFrame | None:
        if not storage.exists(self.spark, self.path):
            return None
        return self.spark.read.schema(f"{SPAN_SCHEMA}, bucket int").parquet(self.path)

    def current(self) -> DataFrame:
        stored = self._stored()
        return self.spark.createDataFrame([], SPAN_SCHEMA) if stored is None else stored.select(*SPAN_COLUMNS)

    def merge(self, events: DataFrame) -> None:
        """Widen stored spans by the rows of a batch, and insert new ones."""
        stored = self._stored()
        if stored is not None:
            touched = [r.bucket for r in events.select(self.bucket()).distinct().collect()]  # at most ``buckets`` numbers
            stored = stored.where(F.col("bucket").isin(touched))
        merged = merge_session_spans(stored, events).select("*", self.bucket())
        # Stored first: the buckets can't be read and replaced in one step.
        merged = materialize(merged, f"{storage.new_run_dir(self.spark, 'merged_spans')}/spans")
        writer = merged.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket").parquet(self.path)

    def merge_all(self, batches: Iterable[DataFrame]) -> DataFrame:
        for batch in batches:
            self.merge(batch)
        return self.current()


SPAN_SCHEMA = (
    "device_id bigint, session bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    "session_duration_sec bigint"
)


def save_players_bucketed(devices: DataFrame, table: str, buckets: int) -> DataFrame:
    """Store the player table as a catalog table bucketed and sorted by ``device_id``.

    Every mart joins ``devices`` on ``device_id``. Stored this way, the join
    reads each bucket in place instead of shuffling the whole player table for
    every mart; only the (already reduced) event side is shuffled, into
    ``buckets`` partitions. Choose ``buckets`` like the shuffle partition count
    of the jobs that read it. Replaces the table if it exists.
    """
    devices.write.bucketBy(buckets, "device_id").sortBy("device_id").mode("overwrite").saveAsTable(table)
    return devices.sparkSession.table(table)
