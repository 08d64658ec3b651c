"""Batch jobs that build, store and report the review tables.

Each job reads its inputs from stored tables and stores its output under a
tables root, as the review team's runbook does stage by stage: load the
transactions, run rule 1, run rule 2, build the queue, enrich it, and drill
into cases.  Stored tables are committed atomically (see
:mod:`casequeue.sources.tables`), so a job can read a table while it writes
its replacement, readers never see half a table, and a rerun replaces
rather than appends.

Every commit records the versions of the tables it was built from and the
parameters, which is what lets :func:`review_full_run` resume after a stop:
a stage whose stored table was built from the current versions of its inputs
with the same parameters is skipped, and any stage rebuilt makes every stage
below it stale.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casequeue import schemas
from casequeue.config import DEFAULT_PARAMS, ReviewParams
from casequeue.functions import bucket_start
from casequeue.operators import investigate, queueing, reports, rules
from casequeue.sources import tables as store

TRANSACTIONS = "transactions"
VELOCITY = "alerts_velocity_out"
SIGNALS = "signals_balance_anomaly"
CASES = "alerts_balance_anomaly"
QUEUE = "queue_balance_anomaly"
ENRICHED = "queue_balance_anomaly_enriched"
BATCH_EVIDENCE = "investigation_evidence"
BATCH_CONTEXT = "investigation_context"

STAGE_ORDER = (TRANSACTIONS, VELOCITY, SIGNALS, CASES, QUEUE, ENRICHED)
STAGE_INPUTS = {
    TRANSACTIONS: (),
    VELOCITY: (TRANSACTIONS,),
    SIGNALS: (TRANSACTIONS,),
    CASES: (SIGNALS,),
    QUEUE: (CASES,),
    ENRICHED: (QUEUE, SIGNALS),
}

# The transactions table is laid out in one folder per day and sorted by
# account and step inside it, so an account-day lookup reads one folder.
DAY_COLUMN = "day"


@dataclass
class JobResult:
    """A job's stored table as read back, its reports, and the commits it made."""

    table: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
    commits: dict[str, store.Commit] = field(default_factory=dict)


class RunStopped(RuntimeError):
    """Raised by a run told to stop part-way, to rehearse recovery."""


def _inputs(spark: SparkSession, root: str, names) -> dict:
    out = {}
    for n in names:
        c = store.latest_commit(spark, root, n)
        if c is None:
            raise FileNotFoundError(f"table {n} must be built before the stages that read it")
        out[n] = c.version
    return out


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return store.read_table(spark, root, name, schemas.REVIEW_TABLES[name])


def store_transactions(payments: DataFrame, root: str, params: ReviewParams = DEFAULT_PARAMS,
                       source: str = "") -> store.Commit:
    """Store payments as the transactions table, laid out by day and sorted by account and step."""
    laid_out = payments.withColumn(DAY_COLUMN, bucket_start("step", params.day_hours))
    return store.write_table(
        laid_out, root, TRANSACTIONS, partition_by=(DAY_COLUMN,), sort_by=("nameorig", "step"),
        inputs={"source": source}, params=params.fingerprint(),
    )


def read_transactions_day(spark: SparkSession, root: str, day_start: int) -> DataFrame:
    """The stored transactions of one day, reading only that day's folder."""
    df = store.read_table(spark, root, TRANSACTIONS, schemas.TRANSACTIONS, keep_partition_columns=True)
    return df.where(F.col(DAY_COLUMN) == int(day_start)).drop(DAY_COLUMN)


def build_velocity(spark: SparkSession, root: str, params: ReviewParams = DEFAULT_PARAMS) -> store.Commit:
    """Store rule 1's velocity alerts from the stored transactions."""
    inputs = _inputs(spark, root, STAGE_INPUTS[VELOCITY])
    alerts = rules.velocity_alerts(_read(spark, root, TRANSACTIONS), params)
    return store.write_table(alerts, root, VELOCITY, sort_by=("subject_entity_id",), inputs=inputs,
                             params=params.fingerprint())


def velocity_rule_job(spark: SparkSession, root: str, params: ReviewParams = DEFAULT_PARAMS) -> JobResult:
    """Rule 1: velocity alerts from the stored transactions, stored and reported."""
    commit = build_velocity(spark, root, params)
    stored = _read(spark, root, VELOCITY)
    return JobResult(
        stored,
        {
            "alert_count": stored.agg(F.count(F.lit(1)).alias("alert_count")),
            "top_velocity": reports.top_velocity(stored, params.preview_n),
            "peak_velocity": rules.peak_velocity(_read(spark, root, TRANSACTIONS), params),
        },
        {VELOCITY: commit},
    )


def build_signals(spark: SparkSession, root: str, params: ReviewParams = DEFAULT_PARAMS) -> store.Commit:
    """Store rule 2 signals from the stored transactions."""
    inputs = _inputs(spark, root, STAGE_INPUTS[SIGNALS])
    signals = rules.balance_signals(_read(spark, root, TRANSACTIONS), params)
    return store.write_table(signals, root, SIGNALS, sort_by=("subject_entity_id", "step"), inputs=inputs,
                             params=params.fingerprint())


def build_cases(spark: SparkSession, root: str, params: ReviewParams = DEFAULT_PARAMS) -> store.Commit:
    """Store rule 2 daily cases from the stored signals."""
    inputs = _inputs(spark, root, STAGE_INPUTS[CASES])
    cases = rules.balance_cases(_read(spark, root, SIGNALS), params)
    return store.write_table(cases, root, CASES, sort_by=("subject_entity_id",), inputs=inputs,
                             params=params.fingerprint())


def balance_anomaly_job(spark: SparkSession, root: str, params: ReviewParams = DEFAULT_PARAMS) -> JobResult:
    """Rule 2: signals and daily cases from the stored transactions, both stored, with reports."""
    sig_commit = build_signals(spark, root, params)
    case_commit = build_cases(spark, root, params)
    stored_signals = _read(spark, root, SIGNALS)
    stored_cases = _read(spark, root, CASES)
    return JobResult(
        stored_cases,
        {
            "counts": stored_stage_counts(spark, root, (SIGNALS, CASES)),
            "signal_breakdown": reports.signal_breakdown(stored_signals),
            "top_cases": reports.top_cases(stored_cases, params.preview_n),
        },
        {SIGNALS: sig_commit, CASES: case_commit},
    )


def build_queue(spark: SparkSession, root: str, params: ReviewParams = DEFAULT_PARAMS) -> store.Commit:
    """Store the daily top-``k`` queue from the stored cases."""
    inputs = _inputs(spark, root, STAGE_INPUTS[QUEUE])
    queue = queueing.daily_queue(_read(spark, root, CASES), params)
    return store.write_table(queue, root, QUEUE, sort_by=("day_start_step", "day_rank"), inputs=inputs,
                             params=params.fingerprint())


def daily_queue_job(spark: SparkSession, root: str, params: ReviewParams = DEFAULT_PARAMS) -> JobResult:
    """The daily top-``k`` queue from the stored cases, stored, with its summary and top scores."""
    commit = build_queue(spark, root, params)
    stored = _read(spark, root, QUEUE)
    return JobResult(
        stored,
        {"queue_summary": reports.queue_summary(stored), "top_queue": reports.top_queue(stored, params.preview_n)},
        {QUEUE: commit},
    )


def build_enriched(spark: SparkSession, root: str, params: ReviewParams = DEFAULT_PARAMS) -> store.Commit:
    """Store each stored queued case with its evidence payment and reason text."""
    inputs = _inputs(spark, root, STAGE_INPUTS[ENRICHED])
    enriched = queueing.enriched_queue(_read(spark, root, QUEUE), _read(spark, root, SIGNALS), params)
    return store.write_table(enriched, root, ENRICHED, sort_by=("day_start_step", "day_rank"), inputs=inputs,
                             params=params.fingerprint())


def enrich_queue_job(spark: SparkSession, root: str, params: ReviewParams = DEFAULT_PARAMS) -> JobResult:
    """Evidence and reason text for each stored queued case, stored and audited for duplicates."""
    commit = build_enriched(spark, root, params)
    stored = _read(spark, root, ENRICHED)
    return JobResult(
        stored,
        {
            "row_count": stored.agg(F.count(F.lit(1)).alias("row_count")),
            "latest_enriched": reports.latest_enriched(stored, params.preview_n),
            "duplicate_cases": reports.duplicate_cases(stored),
        },
        {ENRICHED: commit},
    )


def investigate_case_job(spark: SparkSession, root: str, keys: DataFrame,
                         params: ReviewParams = DEFAULT_PARAMS) -> JobResult:
    """Drill into queued cases: the case rows, their evidence signals and their outgoing payments.

    Nothing is looked up for a key outside the queue: its three results are
    empty.  Context reads the stored transactions joined on the day column,
    so Spark prunes the day folders it does not need.
    """
    queue = _read(spark, root, QUEUE)
    cases = investigate.batch_cases(queue, keys)
    evidence = investigate.batch_evidence(cases, _read(spark, root, SIGNALS), params)
    tx = store.read_table(spark, root, TRANSACTIONS, schemas.TRANSACTIONS, keep_partition_columns=True)
    days = cases.select(F.col("day_start_step").alias(DAY_COLUMN)).distinct()
    tx = tx.join(days, DAY_COLUMN, "left_semi").drop(DAY_COLUMN)
    context = investigate.batch_context(cases, tx, params)
    return JobResult(cases, {"evidence": evidence, "context": context})


def investigate_requests_job(spark: SparkSession, root: str, requests: DataFrame,
                             params: ReviewParams = DEFAULT_PARAMS) -> JobResult:
    """Answer every review request in one run and store the evidence and context delivered.

    Requests are reduced to distinct case keys first, so a case asked for
    many times is looked up once; each request then gets its resolution and
    the number of rows delivered for its case.
    """
    queue = _read(spark, root, QUEUE)
    drill = investigate_case_job(spark, root, investigate.requested_keys(requests), params)
    inputs = {QUEUE: store.latest_commit(spark, root, QUEUE).version}
    ev_commit = store.write_table(drill.reports["evidence"], root, BATCH_EVIDENCE, inputs=inputs)
    cx_commit = store.write_table(drill.reports["context"], root, BATCH_CONTEXT, inputs=inputs)
    evidence = store.read_table(spark, root, BATCH_EVIDENCE, drill.reports["evidence"].schema)
    context = store.read_table(spark, root, BATCH_CONTEXT, drill.reports["context"].schema)
    resolution = investigate.review_request_resolution(requests, queue, params)
    answered = investigate.request_drilldown_counts(resolution, evidence, context)
    return JobResult(answered, {"evidence": evidence, "context": context},
                     {BATCH_EVIDENCE: ev_commit, BATCH_CONTEXT: cx_commit})


def _stage_is_current(spark: SparkSession, root: str, name: str, params: ReviewParams, source: str = "") -> bool:
    commit = store.latest_commit(spark, root, name)
    if commit is None or commit.params != params.fingerprint():
        return False
    if name == TRANSACTIONS:
        return commit.inputs == {"source": source}
    expected = {}
    for n in STAGE_INPUTS[name]:
        c = store.latest_commit(spark, root, n)
        if c is None:
            return False
        expected[n] = c.version
    return commit.inputs == expected


def content_fingerprint(payments: DataFrame) -> str:
    """A short text that changes when any row is added, removed or changed, however the rows are read or ordered.

    The hash skips NULLs, so it also takes which columns are NULL.
    """
    missing = [F.isnull(c) for c in payments.columns]
    rows, total = payments.select(F.xxhash64(*payments.columns, *missing).cast("decimal(20,0)").alias("_hash")).agg(
        F.count(F.lit(1)), F.sum("_hash")).first()
    return f"{','.join(payments.columns)}:{rows}:{total}"


def review_full_run(spark: SparkSession, payments: DataFrame, root: str, params: ReviewParams = DEFAULT_PARAMS,
                    stop_after: str | None = None) -> DataFrame:
    """Build the six review tables in order under ``root`` and report their row counts.

    Stages already built from the current inputs with the same parameters
    are skipped, so a run that was stopped resumes where it stopped and a
    rerun over unchanged payments rebuilds nothing.  Whether the payments
    changed is told from their content, which takes one scan without a
    shuffle.  ``stop_after`` stops the run once the named stage is stored, to
    rehearse recovery.
    """
    source = content_fingerprint(payments)
    if not _stage_is_current(spark, root, TRANSACTIONS, params, source):
        store_transactions(payments, root, params, source)
    if stop_after == TRANSACTIONS:
        raise RunStopped(f"stopped after {TRANSACTIONS}")
    build_review_tables(spark, root, params, stop_after)
    return stored_stage_counts(spark, root)


def build_review_tables(spark: SparkSession, root: str, params: ReviewParams = DEFAULT_PARAMS,
                        stop_after: str | None = None) -> None:
    """Build the five tables that follow from the stored transactions, skipping those that are up to date."""
    builders = {VELOCITY: build_velocity, SIGNALS: build_signals, CASES: build_cases, QUEUE: build_queue,
                ENRICHED: build_enriched}
    for name, build in builders.items():
        if not _stage_is_current(spark, root, name, params):
            build(spark, root, params)
        if stop_after == name:
            raise RunStopped(f"stopped after {name}")


def run_report(spark: SparkSession, root: str, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """The reports of every stage of a finished run in one listing, each read from the stage's stored table."""
    tables = {name: _read(spark, root, name) for name in STAGE_ORDER}
    return reports.run_report(tables, stored_stage_counts(spark, root), params)


def stored_stage_counts(spark: SparkSession, root: str, names: tuple[str, ...] = STAGE_ORDER) -> DataFrame:
    """Row counts of stored review tables, as counted while they were written; no table is read."""
    counts = [(name, store.latest_commit(spark, root, name).rows) for name in names]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def replace_table_roundtrip(signals: DataFrame, root: str) -> DataFrame:
    """Store the signals table twice under one name and read it back with its declared schema."""
    store.write_table(signals, root, SIGNALS)
    store.write_table(signals, root, SIGNALS)
    return store.read_table(signals.sparkSession, root, SIGNALS, schemas.SIGNALS)


def day_partitioned_layout(payments: DataFrame, root: str, day_start: int = 24,
                           params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Store payments laid out by day, then read back one day's rows from that day's folder only."""
    store_transactions(payments, root, params)
    return read_transactions_day(payments.sparkSession, root, day_start)


# DuckDB statement over ``payments``: the rows a read of day 24 of the laid-out table returns.
DAY_24_TRANSACTIONS_SQL = "SELECT * FROM payments WHERE step BETWEEN 24 AND 47"
