"""Load landing CSV files into the transactions table as they appear.

A file stream watches the landing folder; its checkpoint remembers every
file already taken, so a file is loaded once even across restarts.  Each
micro-batch numbers its files' lines, parses and checks them exactly as
the batch load does, and appends the valid rows to the transactions table
and the rejected lines to the quarantine table.  Row ids continue from the
previous batch: every commit of the transactions table records how many
data lines the deliveries so far held.  Files arrive in name order, so the
ids equal those of one batch load over all files.  A micro-batch takes all files
that wait, up to ``FILES``: its fixed cost is paid once for many small files.

Each table remembers the last batch it took, so a batch that was stopped
between its two writes is finished, not repeated.  A stream started with a new
checkpoint is handed all files again and skips those the tables hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casequeue.config import DEFAULT_PARAMS, ReviewParams
from casequeue.plans.ingest import QUARANTINE, QUARANTINE_SCHEMA, SOURCE_FILE, STORED_TRANSACTIONS, stored_rows
from casequeue.plans.jobs import DAY_COLUMN, TRANSACTIONS
from casequeue.sources import feed
from casequeue.sources import tables as store
from casequeue import schemas
from casequeue.streaming.progress import applied, stream_id

# Waiting files that one micro-batch takes at most.
FILES = 2_000


def _not_stored(lines: DataFrame, stored: DataFrame, column: str) -> DataFrame:
    """The lines of files that ``stored`` does not name in ``column``."""
    names = [r[0] for r in lines.select("file_name").distinct().collect()]
    done = stored.where(F.col(column).isin(names)).select(F.col(column).alias("file_name")).distinct()
    return lines.join(done, "file_name", "left_anti")


def _batch_handler(root: str, params: ReviewParams):
    def handle(raw: DataFrame, batch_id: int) -> None:
        spark = raw.sparkSession
        batch = {"stream": stream_id(raw), "batch": str(batch_id)}
        loaded, rejected = store.latest_commit(spark, root, TRANSACTIONS), store.latest_commit(spark, root, QUARANTINE)
        lines = feed.number_lines(raw).checkpoint(eager=True)
        parsed = feed.parse_lines(lines, with_ids=False).checkpoint(eager=True)
        # One checkpoint hands out each file once.  Tables that another one has
        # filled, or a batch load, may hold this batch's files already.
        shared = any(c is not None and (c.inputs.get("stream") != batch["stream"] or c.inputs.get("shared") == "yes")
                     for c in (loaded, rejected))
        batch["shared"] = "yes" if shared else "no"

        if not applied(loaded, batch):
            new = lines
            if shared and loaded is not None:
                new = _not_stored(new, store.read_table(spark, root, TRANSACTIONS, STORED_TRANSACTIONS), SOURCE_FILE)
            if shared and rejected is not None:
                new = _not_stored(new, read_quarantine(spark, root), "file_name")
            before = int(loaded.inputs.get("data_lines", 0)) if loaded is not None else 0
            ids = feed.feed_row_ids(new, first_id=before + 1)
            rows = stored_rows(parsed.drop("tx_rowid").join(ids, ["file_name", "line_no"]), params)
            meta = {**batch, "data_lines": str(before + feed.data_lines(new).count())}
            store.write_table(rows, root, TRANSACTIONS, mode="append", partition_by=(DAY_COLUMN,),
                              sort_by=("nameorig", "step"), inputs=meta, params=params.fingerprint())
        # After the transactions, so that a file named here has been loaded.
        if not applied(rejected, batch):
            bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
            if shared and rejected is not None:
                bad = _not_stored(bad, read_quarantine(spark, root), "file_name")
            store.write_table(bad, root, QUARANTINE, mode="append", inputs=batch)

    return handle


def start_feed_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                      params: ReviewParams = DEFAULT_PARAMS, available_now: bool = True,
                      files_per_batch: int = FILES) -> StreamingQuery:
    """Watch ``landing`` and load each new CSV file once into the tables under ``root``."""
    writer = (
        feed.landing_text(spark, landing, stream=True, files_per_batch=files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_handler(root, params))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_loaded(spark: SparkSession, root: str) -> DataFrame:
    """The transactions loaded so far."""
    return store.read_table(spark, root, TRANSACTIONS, schemas.FEED_TRANSACTIONS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return store.read_table(spark, root, QUARANTINE, QUARANTINE_SCHEMA)
