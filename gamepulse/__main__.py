"""Command line: export the dashboard marts as CSV files.

    python -m gamepulse export --tables /data/game --out /exports/dashboard
    python -m gamepulse export --tables /data/game --out /exports/dashboard --mart lose_rate_by_level

Each export computes its mart from ``devices.parquet`` and
``game_events.parquet`` in ``--tables``, writes one sorted CSV file with a
header into ``--out`` (created when missing, an older file replaced) and
prints the file's path, row count and columns.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from gamepulse.plans import jobs
from gamepulse.sinks.csv_export import export_csv
from gamepulse.sources.tables import Tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gamepulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    export = sub.add_parser("export", help="write the dashboard marts as CSV files")
    export.add_argument("--tables", required=True, help="folder holding devices.parquet and game_events.parquet")
    export.add_argument("--out", required=True, help="folder for the CSV files")
    export.add_argument("--mart", choices=sorted(jobs.MART_ORDER), action="append",
                        help="mart to export (repeatable); all three by default")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("gamepulse-export").getOrCreate()
    wanted = args.mart or list(jobs.MART_ORDER)
    for name, mart in jobs.marts(Tables(spark, args.tables)).items():
        if name in wanted:
            report = export_csv(mart, args.out, f"{name}.csv", jobs.MART_ORDER[name])
            print(f"{report.path}\t{report.row_count} rows\t{','.join(report.columns)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
