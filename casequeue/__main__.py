"""Command line: run the review jobs on a folder of landed tables.

    python -m casequeue full-run --data /landing/review --out /shared/review/2026-05
    python -m casequeue requests --data /landing/review --out /shared/review/2026-05
    python -m casequeue load-csv --landing /landing/csv --out /shared/review/2026-05
    python -m casequeue review-csv --landing /landing/csv --out /shared/review/2026-05
    python -m casequeue case --data /landing/review --account C1715283297 --day 264
    python -m casequeue query daily_queue --data /landing/review --show 20

``full-run`` builds the six review tables under ``--out`` (resuming a run
that was stopped), ``requests`` answers the open review requests against
a finished run, ``load-csv`` loads delivery files into the transactions
table, ``review-csv`` goes on to build all review tables from them, ``case``
shows one queued case with its payments, and ``query`` shows any named query.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from casequeue import queries
from casequeue.plans import ingest, jobs
from casequeue.sources.payments import read_payments, read_review_requests


def _session() -> SparkSession:
    return (
        SparkSession.builder.appName("casequeue")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="casequeue", description="Payment review jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-run", help="build the six review tables")
    full.add_argument("--data", required=True, help="folder holding payments.parquet")
    full.add_argument("--out", required=True, help="folder for the review tables")
    req = sub.add_parser("requests", help="answer review requests against a finished run")
    req.add_argument("--data", required=True, help="folder holding review_requests.parquet")
    req.add_argument("--out", required=True, help="folder of a finished full run")
    load = sub.add_parser("load-csv", help="load landing CSV files into the transactions table")
    load.add_argument("--landing", required=True)
    load.add_argument("--out", required=True)
    review = sub.add_parser("review-csv", help="load landing CSV files and build the review tables from them")
    review.add_argument("--landing", required=True)
    review.add_argument("--out", required=True)
    case = sub.add_parser("case", help="show one queued case with its evidence and context")
    case.add_argument("--data", required=True, help="folder holding payments.parquet")
    case.add_argument("--account", required=True)
    case.add_argument("--day", required=True, help="first step of the day")
    one = sub.add_parser("query", help="show a named query")
    one.add_argument("name")
    one.add_argument("--data", required=True)
    one.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = _session()
    spark.sparkContext.setLogLevel("WARN")
    if args.command == "full-run":
        jobs.review_full_run(spark, read_payments(spark, args.data), args.out).show(truncate=False)
    elif args.command == "requests":
        answered = jobs.investigate_requests_job(spark, args.out, read_review_requests(spark, args.data)).table
        answered.orderBy("request_id").show(truncate=False)
    elif args.command == "load-csv":
        result = ingest.load_payments_csv(spark, args.landing, args.out)
        print(f"loaded {result.table.count()} rows, quarantined {result.reports[ingest.QUARANTINE].count()} lines")
    elif args.command == "review-csv":
        ingest.feed_to_queue_job(spark, args.landing, args.out)
        jobs.run_report(spark, args.out).show(100, truncate=False)
    elif args.command == "case":
        rows = queries.case_report_job(spark, args.data, args.account, args.day).orderBy("section", "position").collect()
        if not rows:
            print(f"no queued case for account {args.account.strip()} on day {args.day.strip()}")
        for row in rows:
            print(*row, sep="\t")
    else:
        getattr(queries, args.name)(spark, args.data).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
