"""Single-file CSV exports of the marts, as the dashboard reads them.

Spark sorts a mart in parallel and writes part files to a staging folder in the
shared work folder. Their bytes are then joined in order behind one header, and
the finished file takes its place in one step: a stopped run leaves the older
file as it was. The row count is observed during the write itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.sinks import storage

# Writer and reader options that keep text exactly as it is (spaces included)
# and quote the way common CSV readers expect.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


@dataclass(frozen=True)
class ExportReport:
    path: str
    row_count: int
    columns: tuple[str, ...]

    @property
    def file(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def export_csv(df: DataFrame, out_dir: str, file_name: str, order_by: Sequence[str]) -> ExportReport:
    """Write ``df`` as one CSV file ``out_dir/file_name``, sorted by ``order_by``, header included.

    The folder is created when missing and an existing file is replaced.
    """
    spark = df.sparkSession
    storage.mkdirs(spark, out_dir)
    staging = storage.new_run_dir(spark, "csv_staging")
    obs = Observation()
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    ordered = ordered.observe(obs, F.count(F.lit(1)).alias("rows"))
    ordered.write.mode("errorifexists").options(**CSV_OPTIONS | {"header": "false"}).csv(staging)
    parts = sorted(n for n in storage.list_names(spark, staging) if n.startswith("part-"))
    header = ",".join(_quoted(c) for c in df.columns) + "\n"
    target = f"{out_dir}/{file_name}"
    storage.join_files(spark, header.encode(), [f"{staging}/{n}" for n in parts], target)
    storage.remove_own(spark, staging)
    return ExportReport(target, int(obs.get["rows"]), tuple(df.columns))


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"' if any(c in name for c in ',"\r\n') else name


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parse an exported file back with the mart's column types."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").option("multiLine", "true").csv(path)


def reports_frame(spark: SparkSession, reports: Sequence[ExportReport]) -> DataFrame:
    """One row per written file: name, data rows and comma-joined column names."""
    rows = [(r.file, r.row_count, ",".join(r.columns)) for r in reports]
    return spark.createDataFrame(rows, "file string, row_count bigint, columns string")
