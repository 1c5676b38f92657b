"""Command line: run the recommendation job with spark-submit or python -m recspark.

    python -m recspark daily    --landing ROOT --manifest PATH --advertisers PATH --store PATH --stage PATH --day 2025-10-30
    python -m recspark range    ... --start 2025-11-08 --end 2025-11-20
    python -m recspark backfill ...
    python -m recspark refresh  ... --state PATH [--files-per-batch N]

``--manifest`` and ``--advertisers`` name Parquet tables: the listing of
landed files (file_path relative to the landing root, log, folder_date,
header) and the active advertiser list. Intermediate files go under the
session's checkpoint directory and the given stage or state folders.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from recspark.plans.daily import LandedLogs, run_backfill, run_daily, run_range
from recspark.schemas import ADVERTISERS_SCHEMA, LANDED_FILES_SCHEMA, TOP_N
from recspark.sources.store import RecommendationStore
from recspark.streaming.refresh import run_refresh


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="recspark", description="Daily product recommendations for advertisers.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily", "range", "backfill", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True, help="landing root holding raw/<log>/date=YYYY-MM-DD/")
        p.add_argument("--manifest", required=True, help="Parquet table listing the landed files")
        p.add_argument("--advertisers", required=True, help="Parquet table of active advertiser ids")
        p.add_argument("--store", required=True, help="date-partitioned recommendation store")
        p.add_argument("--top-n", type=int, default=TOP_N)
        if name == "refresh":
            p.add_argument("--state", required=True, help="state folder kept across refresh runs")
            p.add_argument("--files-per-batch", type=int, default=None)
        else:
            p.add_argument("--stage", required=True, help="stage folder for intermediate outputs")
        if name == "daily":
            p.add_argument("--day", required=True, help="serving day, YYYY-MM-DD")
        if name == "range":
            p.add_argument("--start", required=True)
            p.add_argument("--end", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    # A batch job needs no web UI; stage and task times are in the event log.
    spark = (
        SparkSession.builder.appName(f"recspark-{args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    manifest = spark.read.schema(LANDED_FILES_SCHEMA).parquet(args.manifest)
    advertisers = spark.read.schema(ADVERTISERS_SCHEMA).parquet(args.advertisers)
    store = RecommendationStore(spark, args.store)
    logs = LandedLogs(spark, args.landing, manifest)
    if args.command == "refresh":
        run_refresh(spark, args.landing, manifest, advertisers, store, args.state, args.files_per_batch, args.top_n)
        return 0
    if args.command == "daily":
        report = run_daily(spark, logs, advertisers, store, args.stage, args.day, n=args.top_n)
    elif args.command == "range":
        report = run_range(spark, logs, advertisers, store, args.stage, args.start, args.end, n=args.top_n)
    else:
        report = run_backfill(spark, logs, advertisers, store, args.stage, n=args.top_n)
    for day, log_name in report.skipped:
        print(f"skipped {day.isoformat()}: no {log_name} files", file=sys.stderr)
    print(f"ran {len(report.ran)} serving day(s); rewrote {len(report.rewritten)} date folder(s)")
    return 0


if __name__ == "__main__":
    sys.exit(main())
