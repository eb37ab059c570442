"""Keep the three marts current while input files keep arriving.

Each stream watches a folder for new Parquet files (``pathGlobFilter`` picks
the table's files) and, after every micro-batch, publishes the whole current
mart as a new committed version of a table (``BatchVersions``). File progress
lives in the stream's checkpoint folder, so a stopped stream restarts where it
left off and a replayed micro-batch carries the same batch id and files.

- Lose rate and retention are additive counts. Each micro-batch is reduced
  with the batch operators (events first per player and level, so a very
  active player never reaches the join with ``devices`` as raw rows), and the
  small delta is added to the previous committed counts, stored as version
  ``batch_id`` next to the checkpoint. A version that is already committed is
  never recomputed, so a replayed batch is counted exactly once. The counts
  keep groups the mart hides (a level seen only failing so far), so later
  starts complete them. A cohort that receives more players is updated in
  place, never duplicated.
- Session duration: a late row can widen an earlier session and renumber
  all of that player's later sessions, so numbering needs the player's whole
  span history. Each batch is first reduced to its session spans, which are
  stored; a session's parts from several batches are joined when they are read.
  The players with new rows are then numbered without and with the new spans, and
  the difference is added to stored totals like the other marts' counts. A batch
  reads the stored spans once, but only numbers the sessions of its own players.

No watermark is set: late rows must count whenever they arrive, so nothing is
ever evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gamepulse.functions.columns import normalized_country, percent, ratio
from gamepulse.operators import levels, retention, sessions
from gamepulse.sinks.tables import BatchVersions
from gamepulse.sources import schemas


def watch(spark: SparkSession, folder: str, table: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of ``table`` as its Parquet files land in ``folder``.

    The table may be a file ``<table>.parquet``, a folder of that name with part
    files, or any number of files ``<table>-*.parquet``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}{{.parquet*,-*.parquet}}")


class _AddCounts:
    """foreachBatch handler: add one batch's counts to the stored totals and publish the mart."""

    def __init__(self, spark: SparkSession, state_root: str, publish_root: str, keys, counts, delta, finish):
        self.spark = spark
        self.state = BatchVersions(spark, state_root)
        self.published = BatchVersions(spark, publish_root)
        self.keys, self.counts, self.delta, self.finish = list(keys), list(counts), delta, finish

    def _totals_before(self, batch_id: int) -> DataFrame | None:
        earlier = [n for n in self.state.numbers() if n < batch_id]
        return None if not earlier else self.spark.read.parquet(self.state.committed(earlier[-1]))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.committed(batch_id) is None:
            totals = self.delta(batch, batch_id)
            previous = self._totals_before(batch_id)
            if previous is not None:
                totals = totals.unionByName(previous).groupBy(*self.keys).agg(
                    *[F.sum(c).cast("long").alias(c) for c in self.counts]
                )
            self.state.write(batch_id, totals)
        if self.published.committed(batch_id) is None:
            self.published.write(batch_id, self.finish(self.spark.read.parquet(self.state.committed(batch_id))))


def start_batches(
    source: DataFrame, handler, checkpoint_dir: str, available_now: bool, processing_time: str | None
) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def lose_rate_stream(
    events: DataFrame,
    devices: DataFrame,
    checkpoint_dir: str,
    publish_root: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain ``lose_rate_by_level`` over a stream of event rows; see the module notes."""

    def delta(batch: DataFrame, batch_id: int) -> DataFrame:
        per_player = levels.with_country(levels.attempts_per_player(batch), devices)
        return per_player.groupBy("level", "country").agg(
            F.sum("starts").cast("long").alias("level_starts"), F.sum("fails").cast("long").alias("level_fails")
        )

    handler = _AddCounts(
        events.sparkSession,
        f"{checkpoint_dir.rstrip('/')}/mart_counts",
        publish_root,
        ["level", "country"],
        ["level_starts", "level_fails"],
        delta,
        lambda totals: levels.with_lose_rate(totals, ["level", "country"]),
    )
    return start_batches(events, handler, checkpoint_dir, available_now, processing_time)


def retention_stream(
    devices: DataFrame,
    checkpoint_dir: str,
    publish_root: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain ``cohort_retention`` over a stream of arriving player rows."""

    def delta(batch: DataFrame, batch_id: int) -> DataFrame:
        return retention.cohort_retention(batch).select("first_date", "country", "installs", "retained_d1", "retained_d7")

    def finish(totals: DataFrame) -> DataFrame:
        return totals.select(
            "first_date",
            "country",
            "installs",
            "retained_d1",
            "retained_d7",
            ratio("retained_d1", "installs").alias("retention_d1"),
            ratio("retained_d7", "installs").alias("retention_d7"),
            percent("retained_d1", "installs").alias("retention_d1_percent"),
            percent("retained_d7", "installs").alias("retention_d7_percent"),
        )

    handler = _AddCounts(
        devices.sparkSession,
        f"{checkpoint_dir.rstrip('/')}/mart_counts",
        publish_root,
        ["first_date", "country"],
        ["installs", "retained_d1", "retained_d7"],
        delta,
        finish,
    )
    return start_batches(devices, handler, checkpoint_dir, available_now, processing_time)


def change_of_numbers(earlier: DataFrame | None, added: DataFrame, devices: DataFrame) -> DataFrame:
    """How new spans change the count and seconds of each session number and country.

    ``earlier`` and ``added`` hold device_id, session, session_start and session_end;
    a session may be in both, and several times in ``earlier``.
    """

    def numbered(spans: DataFrame, sign: int) -> DataFrame:
        valid = sessions.numbered_sessions(spans, devices)
        return valid.select("session_number", "country", F.lit(sign).alias("n"), (sign * F.col("session_duration_sec")).alias("sec"))

    if earlier is None:
        changes = numbered(sessions.with_duration(added), 1)
    else:
        players = added.select(F.col("device_id").alias("_player")).distinct()
        known = earlier.join(players, F.col("device_id").eqNullSafe(F.col("_player")), "left_semi")
        changes = numbered(sessions.joined_spans(known), -1).unionByName(
            numbered(sessions.joined_spans(known.unionByName(added)), 1)
        )
    return changes.groupBy("session_number", "country").agg(
        F.sum("n").alias("sessions_count"), F.sum("sec").alias("total_sec")
    )


def session_duration_stream(
    events: DataFrame,
    devices: DataFrame,
    checkpoint_dir: str,
    publish_root: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain ``session_duration_by_number`` over a stream of event rows; see the module notes."""
    spark = events.sparkSession
    spans = BatchVersions(spark, f"{checkpoint_dir.rstrip('/')}/session_spans")

    def delta(batch: DataFrame, batch_id: int) -> DataFrame:
        spans.write(batch_id, sessions.session_spans(batch).drop("session_duration_sec"))
        earlier = [spans.committed(n) for n in spans.numbers() if n < batch_id]
        added = spark.read.parquet(spans.committed(batch_id))
        return change_of_numbers(spark.read.parquet(*earlier) if earlier else None, added, devices)

    def finish(totals: DataFrame) -> DataFrame:
        mean = ratio("total_sec", "sessions_count")
        return totals.where("sessions_count > 0").select(
            "session_number", "country", "sessions_count",
            mean.alias("avg_session_duration_sec"), (mean / F.lit(60.0)).alias("avg_session_duration_min"),
        )

    handler = _AddCounts(
        spark,
        f"{checkpoint_dir.rstrip('/')}/mart_counts",
        publish_root,
        ["session_number", "country"],
        ["sessions_count", "total_sec"],
        delta,
        finish,
    )
    return start_batches(events, handler, checkpoint_dir, available_now, processing_time)


def published(spark: SparkSession, publish_root: str) -> DataFrame | None:
    """The latest published version of a streamed mart (None before the first batch)."""
    return BatchVersions(spark, publish_root).latest()


def event_source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return watch(spark, folder, "game_events", schemas.GAME_EVENTS, max_files_per_trigger)


def devices_source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return watch(spark, folder, "devices", schemas.DEVICES, max_files_per_trigger)
