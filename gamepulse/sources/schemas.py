"""Declared schemas of the input tables and of the three marts."""

from __future__ import annotations

from pyspark.sql import types as T

DEVICES = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("dates", T.ArrayType(T.DateType())),
        T.StructField("country", T.StringType()),
    ]
)

GAME_EVENTS = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("session", T.LongType()),
        T.StructField("server_time", T.TimestampNTZType()),
        T.StructField("server_date", T.DateType()),
        T.StructField("event", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("param1", T.DoubleType()),
    ]
)

DASHBOARD_COUNTRIES = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

RETENTION_MART = T.StructType(
    [
        T.StructField("first_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("installs", T.LongType()),
        T.StructField("retained_d1", T.LongType()),
        T.StructField("retained_d7", T.LongType()),
        T.StructField("retention_d1", T.DoubleType()),
        T.StructField("retention_d7", T.DoubleType()),
        T.StructField("retention_d1_percent", T.DoubleType()),
        T.StructField("retention_d7_percent", T.DoubleType()),
    ]
)

LOSE_RATE_MART = T.StructType(
    [
        T.StructField("level", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("level_starts", T.LongType()),
        T.StructField("level_fails", T.LongType()),
        T.StructField("lose_rate", T.DoubleType()),
        T.StructField("lose_rate_percent", T.DoubleType()),
    ]
)

SESSION_DURATION_MART = T.StructType(
    [
        T.StructField("session_number", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("sessions_count", T.LongType()),
        T.StructField("avg_session_duration_sec", T.DoubleType()),
        T.StructField("avg_session_duration_min", T.DoubleType()),
    ]
)

# Mart name -> (schema, key columns), as the dashboard knows them.
MARTS = {
    "retention_by_country": (RETENTION_MART, ("first_date", "country")),
    "lose_rate_by_level": (LOSE_RATE_MART, ("level", "country")),
    "session_duration_by_number": (SESSION_DURATION_MART, ("session_number", "country")),
}


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for readers that take one."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
