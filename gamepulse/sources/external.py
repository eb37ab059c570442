"""Read a table from an external relational database in parallel ranges.

Spark's JDBC source splits the read on a numeric column into
``num_partitions`` ranges between a lower and an upper bound. The first range
is open below (and takes NULLs) and the last is open above, so no row is lost
at the edges or read twice, whatever the bounds; the bounds only shape how
evenly rows spread. Here they are the column's actual minimum and maximum,
fetched with one small aggregate query pushed to the database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gamepulse.sources.tables import conform


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple[int, int]:
    """Minimum and maximum of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    if row is None or row["lo"] is None:
        return 0, 0
    return int(row["lo"]), int(row["hi"])


def read_table_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of ``column``.

    ``properties`` holds the driver and credentials. When ``schema`` is given
    the result is checked and cast to it (timestamps are read without a time
    zone, so they keep their wall-clock value).
    """
    props = {"preferTimestampNTZ": "true", **dict(properties or {})}
    lo, hi = column_bounds(spark, url, table, column, props)
    df = spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lo,
        upperBound=hi,
        numPartitions=max(1, num_partitions),
        properties=props,
    )
    return conform(df, schema, table) if schema is not None else df


def stage_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                column_types: str | None = None) -> None:
    """Write ``df`` into the database as ``table``, replacing it."""
    writer = df.write.mode("overwrite")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))
