"""Command line: ``python -m pollwise <job> ...`` (submit with spark-submit on a cluster).

Jobs:
  refresh  --snapshots PATH --out DIR [--as-of ISO] [--zone TZ]
  ingest   --responses PATH --store DIR
  replay   --archive PATH --table DIR --invalid DIR [--files]
  inspect  --table PATH [--sample N] [--edge N]
  convert  --snapshots PATH --table DIR --rejected DIR
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pollwise")
    jobs = parser.add_subparsers(dest="job", required=True)
    refresh = jobs.add_parser("refresh", help="publish every chart view, the manifest and the refresh time")
    refresh.add_argument("--snapshots", required=True)
    refresh.add_argument("--out", required=True)
    refresh.add_argument("--as-of", default=None, help="ISO-8601 instant; default: now")
    refresh.add_argument("--zone", default="America/New_York")
    ingest = jobs.add_parser("ingest", help="ingest landed responses into primary, backup, archive and audit")
    ingest.add_argument("--responses", required=True)
    ingest.add_argument("--store", required=True)
    replay = jobs.add_parser("replay", help="rebuild snapshot rows from the raw archive")
    replay.add_argument("--archive", required=True)
    replay.add_argument("--table", required=True)
    replay.add_argument("--invalid", required=True, help="where files whose payload is not valid JSON are listed")
    replay.add_argument("--files", action="store_true", help="the archive is a folder of data_<stamp>.json files")
    inspect = jobs.add_parser("inspect", help="print a sample, head, tail and row count of a table")
    inspect.add_argument("--table", required=True)
    inspect.add_argument("--sample", type=int, default=50)
    inspect.add_argument("--edge", type=int, default=25)
    convert = jobs.add_parser("convert", help="rewrite text-layout history as a date-partitioned native table")
    convert.add_argument("--snapshots", required=True)
    convert.add_argument("--table", required=True)
    convert.add_argument("--rejected", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"pollwise-{args.job}").getOrCreate()
    if args.job == "refresh":
        from pollwise.plans.views import refresh_charts

        as_of = args.as_of or datetime.now(timezone.utc).isoformat()
        print("published run", refresh_charts(spark.read.parquet(args.snapshots), args.out, as_of, args.zone))
    elif args.job == "ingest":
        from pollwise.plans.ingest import IngestTargets, ingest_responses

        print(ingest_responses(spark.read.parquet(args.responses), IngestTargets.under(args.store)))
    elif args.job == "replay":
        from pollwise.plans.ingest import replay
        from pollwise.sources.archive import read_archive_files

        archive = read_archive_files(spark, args.archive) if args.files else spark.read.parquet(args.archive)
        print(replay(archive, args.table, args.invalid), "rows appended")
    elif args.job == "convert":
        from pollwise.plans.ingest import convert_text_history

        converted, rejected = convert_text_history(spark.read.parquet(args.snapshots), args.table, args.rejected)
        print(converted, "rows converted,", rejected, "rows with unusable stamps set aside")
    elif args.job == "inspect":
        from pollwise.plans.history import print_inspection

        print_inspection(spark, args.table, args.sample, args.edge)


if __name__ == "__main__":
    main()
