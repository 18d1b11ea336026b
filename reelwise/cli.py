"""Command line: run one job over a folder of tables, or keep a stream current.

    spark-submit -m reelwise.cli run most_viewed --tables /data/tables --out /data/out/mv
    python -m reelwise run report_suite --tables /data/tables --out /data/reports
    python -m reelwise warehouse-load --url jdbc:mysql://db/wh --source-table party_source \\
        --password-env DB_PASSWORD --target-table wh.party_history --target-location /wh/ph
    python -m reelwise stream-party --landing /land/party --table /wh/party_rows \\
        --quarantine /wh/party_rejects --checkpoint /ck/party

Batch jobs write their result as Parquet under ``--out`` (the report suite
writes its text reports there). Intermediates go below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import os
import sys

from reelwise.plans import (activity, catalog, dat_load, drop_reports, drops, ingest, movie_master,
                            party, quality, rating_mart, recommend, reports, segments, similar,
                            sketches, suite)
from reelwise.session import build_session
from reelwise.sources.jdbc import JdbcSource
from reelwise.streaming import files, ratings

BATCH_MODULES = (activity, catalog, dat_load, drop_reports, drops, ingest, movie_master, party,
                 quality, rating_mart, recommend, reports, segments, similar, sketches)


def batch_jobs() -> dict:
    """Every ``run_<name>(spark, tables_dir)`` job by name."""
    jobs = {}
    for module in BATCH_MODULES:
        for attr in dir(module):
            if attr.startswith("run_") and attr != "run_warehouse_load":
                jobs[attr[len("run_"):]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelwise")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a batch job over a tables folder")
    run.add_argument("job", choices=sorted(batch_jobs()) + ["report_suite"])
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    for name in ("stream-party", "stream-rating-drops"):
        s = sub.add_parser(name, help="ingest landed files until caught up")
        s.add_argument("--landing", required=True)
        s.add_argument("--table", required=True)
        s.add_argument("--quarantine", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--max-files-per-trigger", type=int, default=None)
        s.add_argument("--interval", default=None,
                       help="keep running, e.g. '1 hour'; without it, catch up and stop")
    for name in ("stream-movie-views", "stream-daily-ratings", "stream-rating-dedup"):
        s = sub.add_parser(name, help="keep a rating stream result current")
        s.add_argument("--landing", required=True)
        s.add_argument("--table", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--max-files-per-trigger", type=int, default=None)
        s.add_argument("--interval", default=None,
                       help="keep running, e.g. '1 hour'; without it, catch up and stop")
    load = sub.add_parser("warehouse-load", help="resume the party history load from JDBC")
    load.add_argument("--url", required=True)
    load.add_argument("--source-table", required=True)
    load.add_argument("--driver", default=None)
    load.add_argument("--user", default=None)
    load.add_argument("--password-env", default=None,
                      help="name of an environment variable holding the password")
    load.add_argument("--target-table", required=True)
    load.add_argument("--target-location", required=True)
    load.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    load.add_argument("--initial", default="1960-01-01")
    load.add_argument("--num-partitions", type=int, default=1,
                      help="parallel range queries on valid_from for the extract")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "run":
        if args.job == "report_suite":
            suite.write_report_suite(spark, args.tables, args.out)
        else:
            batch_jobs()[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command == "warehouse-load":
        options = {k: v for k, v in {"driver": args.driver, "user": args.user}.items() if v}
        if args.password_env:
            options["password"] = os.environ[args.password_env]
        source = JdbcSource(url=args.url, table=args.source_table, options=options)
        target = ingest.WarehouseTable(args.target_table, args.target_location, fmt=args.format)
        position = ingest.warehouse_load_jdbc(spark, source, target, args.initial,
                                              args.num_partitions)
        print(f"loaded rows after {position}")
    elif args.command in ("stream-party", "stream-rating-drops"):
        job = (files.ingest_party_files if args.command == "stream-party"
               else files.ingest_rating_drops)
        query = job(spark, args.landing, args.table, args.quarantine, args.checkpoint,
                    args.max_files_per_trigger, args.interval)
        query.awaitTermination()
    else:
        job = {"stream-movie-views": ratings.keep_movie_views,
               "stream-daily-ratings": ratings.keep_daily_ratings,
               "stream-rating-dedup": ratings.append_distinct}[args.command]
        query = job(spark, args.landing, args.table, args.checkpoint,
                    args.max_files_per_trigger, args.interval)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
