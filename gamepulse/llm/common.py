"""Helpers shared by the corpus operators.

Words are runs of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). ``bytes.split()`` splits on exactly
these, so texts travel to Python as UTF-8 bytes and are never decoded whole.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gamepulse.sinks.storage import new_run_dir

#: UTF-8 continuation bytes: a text has as many code points as other bytes.
CONTINUATION = bytes(range(0x80, 0xC0))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def utf8(text: str) -> Column:
    """The text column as bytes; a missing text is empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def code_points(text: bytes) -> int:
    return len(text.translate(None, CONTINUATION))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then read files that survive a lost executor instead of
    repeating the work that led to them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give memory that Arrow, numpy and Python have freed back to the system.

    Spark reuses its Python workers, and each would otherwise stay as large as the
    largest task it has run.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it, and only glibc needs it
    if trim:
        trim(0)


def map_batches(df: DataFrame, schema: str | StructType, function: Callable[[dict], dict]) -> DataFrame:
    """Apply ``function`` to Arrow batches given and returned as column dicts.

    Spark hands over as many rows at once as
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` says (lower it for tables of
    very long texts). They are cut to about 8 MB of data each, so that what
    ``function`` makes of them stays small. A returned column may be a list, a
    numpy array or an Arrow array.
    """
    returned = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = to_arrow_schema(returned)

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, int(batch.num_rows * (8 << 20) / max(batch.nbytes, 8 << 20)))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                out = function(dict(zip(part.schema.names, part.columns, strict=True)))
                columns = [
                    x.cast(f.type) if isinstance(x := out[f.name], pa.Array) else pa.array(x, f.type)
                    for f in fields
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from applied(batches)
        release_memory()

    return df.mapInArrow(run, returned)
