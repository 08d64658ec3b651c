"""Load the landing folder's CSV files into the stored transactions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casequeue import schemas
from casequeue.config import DEFAULT_PARAMS, ReviewParams
from casequeue.functions import bucket_start
from casequeue.plans.jobs import DAY_COLUMN, ENRICHED, TRANSACTIONS, JobResult, build_review_tables
from casequeue.sources import feed
from casequeue.sources import tables as store

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = schemas.struct(
    ("file_name", schemas.S), ("line_no", schemas.L), ("line", schemas.S), ("reason", schemas.S)
)

# The stored table also names each row's file, which tells a feed stream what is already loaded.
SOURCE_FILE = "source_file"
STORED_TRANSACTIONS = schemas.struct(
    *[(f.name, f.dataType) for f in schemas.FEED_TRANSACTIONS.fields], (SOURCE_FILE, schemas.S)
)


def stored_rows(parsed: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """The valid parsed lines as rows of the stored transactions table, with the day it is laid out by."""
    return feed.typed_rows(parsed, "file_name").withColumnRenamed("file_name", SOURCE_FILE).withColumn(
        DAY_COLUMN, bucket_start("step", params.day_hours))


def load_payments_csv(spark: SparkSession, landing: str, root: str,
                      params: ReviewParams = DEFAULT_PARAMS) -> JobResult:
    """Parse every file under ``landing`` against its own header and store the valid rows.

    Valid rows become the transactions table, laid out by day and sorted by
    account and step; rejected lines go to the quarantine table with the
    first check they failed.  Row ids count every non-empty data line of all
    files in file-name and line order, rejected ones included.  Fails if the
    landing folder does not exist.
    """
    parsed = feed.parse_lines(feed.read_landing_lines(spark, landing)).checkpoint(eager=True)
    rows = stored_rows(parsed, params)
    quarantine = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    source = {"source": landing, "data_lines": str(parsed.count())}
    tx_commit = store.write_table(rows, root, TRANSACTIONS, partition_by=(DAY_COLUMN,), sort_by=("nameorig", "step"),
                                  inputs=source, params=params.fingerprint())
    q_commit = store.write_table(quarantine, root, QUARANTINE, inputs=source)
    return JobResult(
        store.read_table(spark, root, TRANSACTIONS, schemas.FEED_TRANSACTIONS),
        {QUARANTINE: store.read_table(spark, root, QUARANTINE, QUARANTINE_SCHEMA)},
        {TRANSACTIONS: tx_commit, QUARANTINE: q_commit},
    )


def feed_to_queue_job(spark: SparkSession, landing: str, root: str,
                      params: ReviewParams = DEFAULT_PARAMS) -> JobResult:
    """Load the landing folder, then build every review table from it; the stored enriched queue.

    Each run loads the files as they are now and replaces all tables.
    """
    loaded = load_payments_csv(spark, landing, root, params)
    build_review_tables(spark, root, params)
    return JobResult(store.read_table(spark, root, ENRICHED, schemas.ENRICHED), loaded.reports, loaded.commits)
