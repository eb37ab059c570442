"""Land arriving event files in a clean table.

Event names that differ from a known one only in case or outer white space are
mended. Rows equal in every column are client retries, of which one stays, however
far apart they arrive. Rows that no metric can use are set aside with a reason.

Equal rows share a ``server_date``, so a batch is only compared with what was
landed earlier under its own dates; the stored table is the memory, and nothing
has to be kept in streaming state for good. Each batch writes partitions of its
own. A batch that is repeated after a stop replaces them and is compared with
earlier batches only, so rows are neither lost nor doubled.

Rows are moved between tasks once: dealt by ranges of date and a slice of the date's
rows, equal ones meet and each task writes few dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gamepulse.functions.columns import KNOWN_EVENTS
from gamepulse.operators.maintenance import VALID, quarantine_reason
from gamepulse.sinks import storage
from gamepulse.sources import schemas
from gamepulse.streaming.marts import start_batches

OUTER_SPACE = " \t\r\n"
COLUMNS = schemas.GAME_EVENTS.fieldNames()
#: Parts of a date's rows that can go to different tasks.
SLICES = 4096


def mended_names(events: DataFrame) -> DataFrame:
    """Replace event names by the known name they spell; others stay as they are."""
    name = F.lower(F.btrim("event", F.lit(OUTER_SPACE)))
    return events.withColumn("event", F.when(name.isin(*KNOWN_EVENTS), name).otherwise(F.col("event")))


def new_rows(events: DataFrame, earlier: DataFrame) -> DataFrame:
    """One of each of the different rows in ``events`` that ``earlier`` doesn't hold."""
    both = events.select(*COLUMNS, F.lit(False).alias("_known")).unionByName(earlier.select(*COLUMNS, F.lit(True).alias("_known")))
    part = F.pmod(F.xxhash64("device_id", "server_time"), F.lit(SLICES)).cast("short")
    dealt = both.withColumn("_slice", part).repartitionByRange("server_date", "_slice")
    return dealt.groupBy(*COLUMNS, "_slice").agg(F.max("_known").alias("_known")).where("not _known").select(*COLUMNS)


class EventStore:
    """The clean event table, the table of unusable rows, and the counts of received rows.

    ``table`` is partitioned by kind ('clean' or 'quarantine'), reason, batch and
    date; ``received`` holds the rows received per batch and date.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table, self.received = f"{root.rstrip('/')}/events", f"{root.rstrip('/')}/received"

    def _read(self, path: str, schema: str) -> DataFrame:
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def rows(self) -> DataFrame:
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.GAME_EVENTS)
        return self._read(self.table, f"{fields}, kind string, reason string, batch bigint")

    def clean(self) -> DataFrame:
        return self.rows().where("kind = 'clean'").select(*COLUMNS)

    def quarantined(self) -> DataFrame:
        return self.rows().where("kind = 'quarantine'").select(*COLUMNS, "reason")

    def add(self, events: DataFrame, batch: int) -> None:
        """Land the rows of one batch; repeating the latest batch changes nothing."""
        per_date = events.groupBy("server_date").agg(F.count("*").alias("received")).withColumn("batch", F.lit(batch))
        _replace(per_date.coalesce(1), self.received, "batch")
        dates = [r.server_date for r in self._received().where(F.col("batch") == batch).collect()]  # calendar days
        earlier = self.rows().where((F.col("batch") < batch) & F.col("server_date").isin(dates))
        _replace(self.landed(events, earlier, batch), self.table, "kind", "reason", "batch", "server_date")

    @staticmethod
    def landed(events: DataFrame, earlier: DataFrame, batch: int) -> DataFrame:
        """The rows that a batch adds to the stored table."""
        kind = F.when(F.col("reason") == VALID, "clean").otherwise("quarantine")
        return quarantine_reason(new_rows(mended_names(events), earlier)).withColumns({"kind": kind, "batch": F.lit(batch)})

    def _received(self) -> DataFrame:
        return self._read(self.received, "server_date date, received bigint, batch bigint")

    def report(self) -> DataFrame:
        """What became of the rows of each date: received = repeats + quarantined + landed."""
        received = self._received().groupBy("server_date").agg(F.sum("received").alias("received"))
        kept = self.rows().groupBy("server_date").agg(
            F.count_if(F.col("kind") == "quarantine").alias("quarantined"), F.count_if(F.col("kind") == "clean").alias("landed")
        )
        return received.join(kept, "server_date").select(
            "server_date", "received", (F.col("received") - F.col("quarantined") - F.col("landed")).alias("repeats"),
            "quarantined", "landed",
        )


def _replace(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write ``rows``, replacing only the partitions that they fall into."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def ingest_stream(
    events: DataFrame, store: EventStore, checkpoint_dir: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Land a stream of event rows in ``store``; see the module notes."""
    return start_batches(events, store.add, checkpoint_dir, available_now, processing_time)
