"""Daily incremental refresh of the stored signals, cases and queue.

Each day's newly landed payments are merged into the stored tables instead
of rebuilding them:

* new signals are merged into their days, skipping any ``tx_rowid`` already
  stored, so re-running a batch adds nothing;
* the cases of every day whose signals changed are recomputed from that
  day's stored signals;
* every day whose cases changed is re-ranked and its queue rows are
  replaced, which drops cases pushed past rank ``k``.

Cases and queue record which stored version of each day they were built
from.  A refresh rebuilds all days that are behind, not only those its batch
touched, so a refresh that was stopped between two writes is made up for by
the next one.

All three tables are kept in segments by day, so a batch reads only its days.
Late payments simply touch older days: their signals are added beside those
stored, which are not written again, while a day's cases and queue are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casequeue import schemas
from casequeue.config import DEFAULT_PARAMS, ReviewParams
from casequeue.functions import bucket_start
from casequeue.operators import queueing, rules
from casequeue.session import new_work_dir
from casequeue.sources import tables as store

SIGNALS = "signals_balance_anomaly"
CASES = "alerts_balance_anomaly"
QUEUE = "queue_balance_anomaly"
DAY = "day"
LANDED = "_landed"


def _stored_signals(spark: SparkSession, root: str, days) -> DataFrame:
    return store.read_segments(spark, root, SIGNALS, schemas.SIGNALS, days)


def refresh_batch(spark: SparkSession, batch: DataFrame, root: str, params: ReviewParams = DEFAULT_PARAMS,
                  label: str = "") -> int:
    """Merge one batch of landed payments into the stored signals, cases and queue.

    Returns the number of days whose cases or queue were rebuilt (0 when the
    batch brings no new signal and nothing was left behind by a stopped
    refresh, for example when it is run again).
    """
    merge_signals(spark, batch, root, params, label)
    return catch_up(spark, root, params, label)


def merge_signals(spark: SparkSession, batch: DataFrame, root: str, params: ReviewParams = DEFAULT_PARAMS,
                  label: str = "") -> None:
    """Add the batch's signals that are not stored yet."""
    signals = rules.balance_signals(batch, params).withColumn(DAY, bucket_start("step", params.day_hours)).persist()
    try:
        days = [r[0] for r in signals.select(DAY).distinct().collect()]
        fresh = signals.join(_stored_signals(spark, root, days).select("tx_rowid"), "tx_rowid", "left_anti").persist()
        touched = [r[0] for r in fresh.select(DAY).distinct().collect()]
        if touched:
            store.replace_partitions(fresh, root, SIGNALS, DAY, touched, inputs={"batch": label}, append=True)
        fresh.unpersist()
    finally:
        signals.unpersist()


def catch_up(spark: SparkSession, root: str, params: ReviewParams = DEFAULT_PARAMS, label: str = "") -> int:
    """Rebuild the cases, then the queue, of every day whose source has changed since; returns how many days."""
    case_days, built_from = _days_behind(spark, root, SIGNALS, CASES)
    if case_days:
        cases = rules.balance_cases(_stored_signals(spark, root, case_days), params)
        store.replace_partitions(cases, root, CASES, "start_step", case_days,
                                 inputs={"batch": label, "built_from": built_from})
    queue_days, built_from = _days_behind(spark, root, CASES, QUEUE)
    if queue_days:
        day_cases = store.read_segments(spark, root, CASES, schemas.CASES, queue_days)
        store.replace_partitions(queueing.daily_queue(day_cases, params), root, QUEUE, "day_start_step", queue_days,
                                 inputs={"batch": label, "built_from": built_from})
    return len(set(case_days) | set(queue_days))


def _days_behind(spark: SparkSession, root: str, source: str, target: str) -> tuple[list[int | None], dict[str, str]]:
    """The days of ``target`` not built from the current rows of ``source``, and the current version of each day."""
    stored, built = store.latest_commit(spark, root, source), store.latest_commit(spark, root, target)
    current = dict(zip(stored.segment_keys, stored.segments)) if stored else {}
    used = built.inputs.get("built_from", {}) if built else {}
    behind = [day for day in sorted({*current, *used}) if current.get(day) != used.get(day)]
    return [store.key_value(day) for day in behind], current


def landing_dates(payments: DataFrame) -> list:
    """The UTC dates of ``loaded_at`` present in ``payments``, oldest first."""
    return [r[0] for r in payments.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]


def refresh_by_landing_date(spark: SparkSession, payments: DataFrame, root: str,
                            params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Replay ``payments`` as daily batches by landing date, oldest first, and return the stored queue."""
    # Laid out by date once, so that a batch does not read the payments of all others.
    landed = new_work_dir(spark, "landed_payments")
    payments.withColumn(LANDED, F.to_date("loaded_at")).write.partitionBy(LANDED).parquet(landed)
    for d in landing_dates(payments):
        refresh_batch(spark, spark.read.schema(payments.schema).parquet(f"{landed}/{LANDED}={d}"), root, params, label=str(d))
    return read_queue(spark, root)


def read_queue(spark: SparkSession, root: str) -> DataFrame:
    return store.read_segments(spark, root, QUEUE, schemas.QUEUE)


def read_cases(spark: SparkSession, root: str) -> DataFrame:
    return store.read_segments(spark, root, CASES, schemas.CASES)
