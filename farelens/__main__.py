"""Run a job by name.

    python -m farelens run window_averages --data hdfs:///taxi --output hdfs:///out/q3
    python -m farelens run profile_trip_data --data /data/taxi --output /out/profile
    python -m farelens ingest --source /landing/trips --table /tables/clean \\
        --quarantine /tables/quarantine --checkpoint /chk/ingest [--once]
    python -m farelens list

``run`` saves the job's result to ``--output`` (Parquet, or CSV with a
header); jobs that write their own tables take ``--output`` (or ``--table``
and ``--quarantine``) as their destination.  ``ingest`` keeps appending clean
trips from a landing folder until stopped, or with ``--once`` takes the files
present and stops (for runs started by a scheduler; the checkpoint makes
each run continue where the last one ended).  Session settings (master,
memory, ``spark.checkpoint.dir``) come from the environment, e.g.
``PYSPARK_SUBMIT_ARGS`` or ``spark-defaults.conf``; nothing here changes them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from farelens.plans.catalog import JOBS, WRITING_JOBS
from farelens.sources.sinks import write_result


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farelens", description="Trip analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and save its result")
    run.add_argument("job", choices=sorted(JOBS) + sorted(WRITING_JOBS))
    run.add_argument("--data", required=True, help="dataset folder holding taxi_trips, taxi_zones, ...")
    run.add_argument("--output", help="where the result goes")
    run.add_argument("--table", help="clean table (load_clean_trips, write_trips_by_month, backfill_month)")
    run.add_argument("--quarantine", help="quarantine folder (load_clean_trips, quarantine_rejected_trips)")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--year", type=int, default=2022, help="backfill_month: year")
    run.add_argument("--month", type=int, default=3, help="backfill_month: month")
    ingest = sub.add_parser("ingest", help="stream clean trips from a landing folder into a table")
    for name in ("source", "table", "quarantine", "checkpoint"):
        ingest.add_argument(f"--{name}", required=True)
    ingest.add_argument("--interval", default="1 minute")
    ingest.add_argument("--files-per-batch", type=int, help="most files that one micro-batch takes in (default: all that wait)")
    ingest.add_argument("--report", help="check each arriving file as a whole, set bad ones aside and report on all of them here")
    ingest.add_argument("--once", action="store_true", help="process the files present, then stop")
    return parser


def _run(spark: SparkSession, args) -> None:
    if args.job in JOBS:
        if not args.output:
            raise SystemExit("run: --output is required")
        job = JOBS[args.job]
        if "output" in inspect.signature(job).parameters and args.format == "parquet":
            job(spark, args.data, output=args.output)
        else:
            write_result(job(spark, args.data), args.output, args.format)
        return
    job = WRITING_JOBS[args.job]
    if args.job == "load_clean_trips":
        job(spark, args.data, table=args.table, quarantine=args.quarantine)
    elif args.job == "quarantine_rejected_trips":
        job(spark, args.data, quarantine=args.quarantine or args.output)
    elif args.job == "write_trips_by_month":
        job(spark, args.data, table=args.table or args.output)
    elif args.job == "backfill_month":
        job(spark, args.data, year=args.year, month=args.month, table=args.table or args.output)
    else:
        job(spark, args.data, output=args.output)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS) + sorted(WRITING_JOBS)))
        return
    spark = SparkSession.builder.appName(f"farelens-{getattr(args, 'job', args.command)}").getOrCreate()
    if args.command == "run":
        _run(spark, args)
    else:
        from farelens.streaming.checked_ingest import FILES_PER_BATCH, start_checked_ingest
        from farelens.streaming.jobs import run_until_caught_up, start_clean_ingest
        from farelens.streaming.sources import trip_stream

        if args.report:
            places = (args.source, args.table, args.quarantine, args.report, args.checkpoint)
            limit = args.files_per_batch or FILES_PER_BATCH
            run_until_caught_up(start_checked_ingest(spark, *places, files_per_batch=limit, available_now=args.once, interval=args.interval))
            return
        queries = start_clean_ingest(
            trip_stream(spark, args.source, args.files_per_batch),
            args.table,
            args.quarantine,
            args.checkpoint,
            available_now=args.once,
            interval=args.interval,
        )
        run_until_caught_up(*queries)


if __name__ == "__main__":
    main(sys.argv[1:])
