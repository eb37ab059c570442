"""Pure parts of table maintenance: event classification and span merging.

The writers that store their results live in ``gamepulse.sinks``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.columns import KNOWN_EVENTS, LEVEL_COMPLETED, LEVEL_FAILED, LEVEL_STARTED
from gamepulse.operators.sessions import SPAN_COLUMNS, seconds_between

VALID = "valid"
UNKNOWN_EVENT = "unknown_event"
MISSING_LEVEL = "missing_level"


def quarantine_reason(events: DataFrame) -> DataFrame:
    """Add ``reason``: 'unknown_event', else 'missing_level', else 'valid'.

    Event names must match one of the four known names exactly; a level event
    (started, completed or failed) without a level is unusable for level metrics.
    """
    e = F.col("event")
    level_event = e.isin(LEVEL_STARTED, LEVEL_COMPLETED, LEVEL_FAILED)
    reason = (
        F.when(~F.coalesce(e.isin(*KNOWN_EVENTS), F.lit(False)), F.lit(UNKNOWN_EVENT))
        .when(level_event & F.col("level").isNull(), F.lit(MISSING_LEVEL))
        .otherwise(F.lit(VALID))
    )
    return events.withColumn("reason", reason)


def merge_session_spans(stored: DataFrame | None, batch_events: DataFrame) -> DataFrame:
    """Merge a batch of raw events into stored spans keyed by (device_id, session).

    A late row can move a start earlier or an end later, never add a second
    row for a pair. Min and max are idempotent, so merging the same batch
    twice, or a batch with repeated rows, changes nothing.
    """
    fresh = batch_events.groupBy("device_id", "session").agg(
        F.min("server_time").alias("session_start"), F.max("server_time").alias("session_end")
    )
    if stored is not None:
        fresh = fresh.unionByName(stored.select("device_id", "session", "session_start", "session_end"))
        fresh = fresh.groupBy("device_id", "session").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end")
        )
    out = fresh.withColumn("session_duration_sec", seconds_between("session_start", "session_end").cast("long"))
    return out.select(*SPAN_COLUMNS)
