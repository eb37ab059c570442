"""gamepulse: product analytics for a mobile puzzle game, built on Spark.

From a player table (``devices``) and a raw gameplay event log (``game_events``)
it computes the three dashboard marts - cohort retention, lose rate by level
and session duration by session number, all by country - plus the dashboard's
roll-ups, rankings and filters, data-quality audits, CSV exports, incremental
table maintenance and streaming versions of the marts.

Every operator is a function from DataFrames to a DataFrame built with the
DataFrame API, so Catalyst plans, prunes and pushes filters down; only sinks
and maintenance jobs run actions.
"""

from gamepulse.functions import columns
from gamepulse.operators import (
    calendar,
    dashboard,
    funnel,
    levels,
    maintenance,
    quality,
    retention,
    sessions,
)
from gamepulse.sources import tables

__all__ = [
    "calendar",
    "columns",
    "dashboard",
    "funnel",
    "levels",
    "maintenance",
    "quality",
    "retention",
    "sessions",
    "tables",
]
