"""Structured Streaming versions of the review rules.

Payments arrive as Parquet files in a landing folder, in landing order.  No
watermark is set: payments can land weeks late, and none may be dropped, so
every (account, day) and (account, bucket) group stays open for good in the
state store.  Each stream records its progress in its own checkpoint
folder and resumes from it after a stop.

* Signals are judged one payment at a time and appended to a file sink,
  whose commit log makes every signal appear exactly once.
* Daily cases keep running counts, exact decimal totals, the largest
  ratio and the best evidence signal per (account, day) in the state
  store.  After each micro-batch the changed groups are merged into the
  stored cases; only the days those changes touch are re-ranked, and only
  those days' queue and enriched-queue rows are replaced.
* Velocity alerts keep a running count per (account, bucket) and replace
  the alerts of the days whose buckets changed.

Micro-batch handlers work from absolute running values, not increments,
and skip a batch already committed, so replaying a batch after a failure
changes nothing.  A stream started with a new checkpoint numbers its batches
anew and reads the landing folder from the start, so keep landed files there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from casequeue import schemas
from casequeue.config import DEFAULT_PARAMS, DRAINS_BALANCE, IMPOSSIBLE_OLD_BALANCE, ReviewParams
from casequeue.functions import bucket_end, bucket_start, money_sum, primary_reason_text
from casequeue.operators import queueing, rules
from casequeue.sources import tables as store
from casequeue.streaming.progress import applied, stream_id

SIGNALS = "signals_balance_anomaly"
CASES = "alerts_balance_anomaly"
QUEUE = "queue_balance_anomaly"
ENRICHED = "queue_balance_anomaly_enriched"
VELOCITY = "alerts_velocity_out"

EVIDENCE_FIELDS = ["step", "type", "namedest", "reason_code", "drain_ratio"]

# Stored cases carry the best evidence signal next to the case columns, so the
# enriched queue is rebuilt from the cases alone.
STREAM_CASES = schemas.struct(
    *[(f.name, f.dataType) for f in schemas.CASES.fields],
    ("total_exact", DecimalType(38, 2)),
    ("evidence_amount", schemas.D), ("evidence_tx_rowid", schemas.L), ("evidence_step", schemas.L),
    ("evidence_type", schemas.S), ("evidence_namedest", schemas.S), ("evidence_reason_code", schemas.S),
    ("evidence_drain_ratio", schemas.D),
)


@dataclass(frozen=True)
class StreamFolders:
    """Where a review stream reads, stores its tables, and checkpoints."""

    source: str
    tables: str
    checkpoints: str


def payment_stream(spark: SparkSession, source: str, files_per_batch: int = 10) -> DataFrame:
    """Payments landing in ``source`` as Parquet files, read as a stream in landing order."""
    return (
        spark.readStream.schema(schemas.TRANSACTIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


# Groups stay open for good, so their state is kept on the workers' disks and takes a bounded part of their memory.
STATE = "spark.sql.streaming.stateStore"
STATE_OPTIONS = {
    f"{STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE}.rocksdb.boundedMemoryUsage": "true",
}


def run_stream(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    """Start a stream with its state on disk, unless the session names a state store; the session's options stay as they are."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    conf = spark.conf
    if conf.get(f"{STATE}.providerClass", None) is not None:
        return writer.start()
    before = {name: conf.get(name, None) for name in STATE_OPTIONS}
    try:
        for name, value in STATE_OPTIONS.items():
            conf.set(name, value)
        # A stream takes the options it starts with.
        return writer.start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def start_signal_stream(spark: SparkSession, folders: StreamFolders, params: ReviewParams = DEFAULT_PARAMS,
                        available_now: bool = True, files_per_batch: int = 10) -> StreamingQuery:
    """Append rule 2 signals of arriving payments to the signals file sink."""
    signals = rules.balance_signals(payment_stream(spark, folders.source, files_per_batch), params)
    writer = (
        signals.writeStream.format("parquet")
        .option("path", f"{folders.tables}/{SIGNALS}")
        .option("checkpointLocation", f"{folders.checkpoints}/{SIGNALS}")
        .outputMode("append")
    )
    return run_stream(spark, writer, available_now)


def read_stream_signals(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The signals committed by the signal stream so far."""
    return spark.read.schema(schemas.SIGNALS).parquet(f"{folders.tables}/{SIGNALS}")


def case_state(signals: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Running per-(account, day) aggregates of a signal stream, with the best evidence signal.

    The best signal is the largest amount, then the lowest row id, among the
    signals inside the day's bounds.
    """
    start = bucket_start("step", params.day_hours)
    end = bucket_end("step", params.day_hours)
    in_window = F.col("step").between(start, end)
    best = F.when(
        in_window,
        F.struct(
            F.col("amount").alias("amount"), (-F.col("tx_rowid")).alias("neg_rowid"), F.col("tx_rowid").alias("tx_rowid"),
            *[F.col(c).alias(c) for c in EVIDENCE_FIELDS],
        ),
    )
    return signals.groupBy("subject_entity_id", start.alias("start_step"), end.alias("end_step")).agg(
        F.count(F.lit(1)).alias("signal_count"),
        money_sum("amount", params.amount_scale).alias("total_exact"),
        F.max("drain_ratio").alias("max_drain_ratio"),
        F.count_if(F.col("reason_code") == IMPOSSIBLE_OLD_BALANCE).alias("impossible_count"),
        F.count_if(F.col("reason_code") == DRAINS_BALANCE).alias("drain_count"),
        F.max(best).alias("_best"),
    )


def _as_stored_cases(df: DataFrame) -> DataFrame:
    return df.select(
        "subject_entity_id", "start_step", "end_step", "signal_count",
        F.col("total_exact").cast("double").alias("total_amount"), "max_drain_ratio", "impossible_count",
        "drain_count", F.col("total_exact").cast("decimal(38,2)").alias("total_exact"),
        F.col("_best.amount").alias("evidence_amount"), F.col("_best.tx_rowid").alias("evidence_tx_rowid"),
        *[F.col(f"_best.{c}").alias(f"evidence_{c}") for c in EVIDENCE_FIELDS],
    )


def _null_safe_keys(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(right[k])
        cond = e if cond is None else cond & e
    return left.join(right, cond, "left_anti")


def _enriched_from(queue: DataFrame, cases: DataFrame, params: ReviewParams) -> DataFrame:
    q, c = queue.alias("q"), cases.alias("c")
    joined = q.join(
        c,
        (F.col("q.subject_entity_id") == F.col("c.subject_entity_id")) & (F.col("q.day_start_step") == F.col("c.start_step")),
        "inner",
    ).where(F.col("c.evidence_tx_rowid").isNotNull())
    return joined.select(
        *[F.col(f"q.{n}").alias(n) for n in ["subject_entity_id", "day_start_step", "day_end_step", "day_rank",
                                               "priority_score", "signal_count", "total_amount", "impossible_count",
                                               "drain_count"]],
        F.col("c.evidence_step").alias("evidence_step"), F.col("c.evidence_type").alias("evidence_type"),
        F.col("c.evidence_amount").alias("evidence_amount"), F.col("c.evidence_namedest").alias("evidence_namedest"),
        F.col("c.evidence_reason_code").alias("evidence_reason_code"),
        F.col("c.evidence_drain_ratio").alias("evidence_drain_ratio"),
        primary_reason_text("q.impossible_count", "q.drain_count", params.min_drains).alias("primary_reason_text"),
    )


class BatchStopped(RuntimeError):
    """Raised inside a micro-batch told to stop part-way, to rehearse recovery."""


def _case_batch_handler(folders: StreamFolders, params: ReviewParams, stop_inside_batch: int | None = None):
    root = folders.tables

    def handle(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        meta = {"stream": stream_id(updates), "batch": str(batch_id)}
        if applied(store.latest_commit(spark, root, ENRICHED), meta):
            return
        changed = _as_stored_cases(updates).where(rules.case_condition(params)).persist()
        try:
            days = [r[0] for r in changed.select("start_step").distinct().collect()]
            if days:
                old = store.read_segments(spark, root, CASES, STREAM_CASES, days)
                merged = _null_safe_keys(old, changed, ["subject_entity_id", "start_step"]).unionByName(changed)
                store.replace_partitions(store.spread(merged, "start_step", days, "subject_entity_id"), root, CASES, "start_step", days, inputs=meta)
                if stop_inside_batch == batch_id:
                    raise BatchStopped(f"stopped inside batch {batch_id}, after storing its cases")
                day_cases = store.read_segments(spark, root, CASES, STREAM_CASES, days)
                queue = queueing.daily_queue(day_cases, params)
                store.replace_partitions(queue, root, QUEUE, "day_start_step", days, inputs=meta)
                day_queue = store.read_segments(spark, root, QUEUE, schemas.QUEUE, days)
                store.replace_partitions(_enriched_from(day_queue, day_cases, params), root, ENRICHED,
                                         "day_start_step", days, inputs=meta)
        finally:
            changed.unpersist()

    return handle


def start_case_stream(spark: SparkSession, folders: StreamFolders, params: ReviewParams = DEFAULT_PARAMS,
                      available_now: bool = True, files_per_batch: int = 10,
                      stop_inside_batch: int | None = None) -> StreamingQuery:
    """Maintain the stored cases, queue and enriched queue as payments arrive.

    ``stop_inside_batch`` stops the stream in the middle of that micro-batch,
    after its cases are stored and before its queue is, to rehearse
    recovery: a restart replays the batch and reaches the same tables.
    """
    signals = rules.balance_signals(payment_stream(spark, folders.source, files_per_batch), params)
    writer = (
        case_state(signals, params).writeStream.outputMode("update")
        .option("checkpointLocation", f"{folders.checkpoints}/{CASES}")
        .foreachBatch(_case_batch_handler(folders, params, stop_inside_batch))
    )
    return run_stream(spark, writer, available_now)


def _velocity_batch_handler(folders: StreamFolders, params: ReviewParams):
    root = folders.tables

    def handle(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        meta = {"stream": stream_id(updates), "batch": str(batch_id)}
        if applied(store.latest_commit(spark, root, VELOCITY), meta):
            return
        changed = (
            updates.where(F.col("out_tx_count") >= params.min_out_tx)
            .withColumn("_day", bucket_start("start_step", params.day_hours))
            .persist()
        )
        try:
            days = [r[0] for r in changed.select("_day").distinct().collect()]
            stored_schema = schemas.struct(*[(f.name, f.dataType) for f in schemas.VELOCITY_ALERTS.fields],
                                           ("_day", schemas.L))
            old = store.read_segments(spark, root, VELOCITY, stored_schema, days)
            merged = _null_safe_keys(old, changed, ["subject_entity_id", "start_step"]).unionByName(changed)
            store.replace_partitions(store.spread(merged, "_day", days, "subject_entity_id"), root, VELOCITY, "_day", days, inputs=meta)
        finally:
            changed.unpersist()

    return handle


def start_velocity_stream(spark: SparkSession, folders: StreamFolders, params: ReviewParams = DEFAULT_PARAMS,
                          available_now: bool = True, files_per_batch: int = 10) -> StreamingQuery:
    """Maintain the stored velocity alerts as payments arrive; counts only grow."""
    counts = rules.velocity_counts(payment_stream(spark, folders.source, files_per_batch), params)
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folders.checkpoints}/{VELOCITY}")
        .foreachBatch(_velocity_batch_handler(folders, params))
    )
    return run_stream(spark, writer, available_now)


def read_stream_table(spark: SparkSession, folders: StreamFolders, name: str) -> DataFrame:
    """A table maintained by the case or velocity stream, with its declared columns."""
    schema = {
        CASES: schemas.CASES, QUEUE: schemas.QUEUE, ENRICHED: schemas.ENRICHED, VELOCITY: schemas.VELOCITY_ALERTS,
    }[name]
    stored = {CASES: STREAM_CASES, VELOCITY: schemas.struct(*[(f.name, f.dataType) for f in schemas.VELOCITY_ALERTS.fields],
                                                             ("_day", schemas.L))}.get(name, schema)
    return store.read_segments(spark, folders.tables, name, stored).select(*schema.fieldNames())
