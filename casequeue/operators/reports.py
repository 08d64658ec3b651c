"""Reports on the review tables: counts, breakdowns, audits and previews.

Previews are ``orderBy(...).limit(n)``, planned as a per-task top-N
(``TakeOrderedAndProject``), with ties settled by the account and start step
so the same rows come back every run.  Positions are numbered after the cut,
over at most ``n`` rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casequeue.config import DEFAULT_PARAMS, ReviewParams
from casequeue.operators import queueing, rules


def _numbered(df: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """The first ``n`` rows in ``order`` (all if ``n`` is None) with a 1-based ``position``."""
    head = df.orderBy(*order).limit(n) if n is not None else df
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def signal_breakdown(signals: DataFrame) -> DataFrame:
    """Signals per reason code, largest count first."""
    counts = signals.groupBy("reason_code").agg(F.count(F.lit(1)).alias("signal_count"))
    order = [F.col("signal_count").desc(), F.col("reason_code").asc_nulls_first()]
    return _numbered(counts, order, None).select("position", "reason_code", "signal_count")


def stage_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def queue_summary(queue: DataFrame) -> DataFrame:
    """The queue's row count and the number of distinct non-NULL days it covers."""
    return queue.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("day_start_step").alias("day_count"),
    )


def duplicate_cases(enriched: DataFrame) -> DataFrame:
    """Number of case keys occurring in more than one enriched row; 0 for a correct table."""
    return (
        enriched.groupBy("subject_entity_id", "day_start_step")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
    )


def top_velocity(alerts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` busiest velocity alerts."""
    order = [F.col("out_tx_count").desc(), F.col("subject_entity_id").asc_nulls_first(), F.col("start_step").asc_nulls_first()]
    return _numbered(alerts, order, n).select("position", "subject_entity_id", "start_step", "end_step", "out_tx_count")


def top_cases(cases: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest cases by total amount across all days."""
    order = [F.col("total_amount").desc(), F.col("subject_entity_id").asc_nulls_first(), F.col("start_step").asc_nulls_first()]
    return _numbered(cases, order, n).select(
        "position", "subject_entity_id", "start_step", "end_step", "signal_count", "total_amount",
        "impossible_count", "drain_count",
    )


def top_queue(queue: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-scoring queued cases across all days; deliberately not the rank order."""
    order = [F.col("priority_score").desc(), F.col("subject_entity_id").asc_nulls_first(),
             F.col("day_start_step").asc_nulls_first()]
    return _numbered(queue, order, n).select(
        "position", "subject_entity_id", "day_start_step", "total_amount", "impossible_count", "drain_count",
        "priority_score", "day_rank",
    )


def latest_enriched(enriched: DataFrame, n: int = 5) -> DataFrame:
    """Head of the latest day's enriched queue, running into earlier days if that day is short."""
    order = [F.col("day_start_step").desc(), F.col("day_rank").asc()]
    return _numbered(enriched, order, n).select(
        "position", "subject_entity_id", "day_start_step", "day_rank", "evidence_step", "evidence_type",
        "evidence_amount", "evidence_namedest", "primary_reason_text",
    )


# Where each report of a run keeps its item, account, first step and value; the others have one row or none of these.
_RUN_REPORTS = {
    "stage_counts": ("table_name", None, None, "row_count"),
    "peak_velocity": (None, None, None, "max_out_tx_count"),
    "top_velocity": (None, "subject_entity_id", "start_step", "out_tx_count"),
    "signal_breakdown": ("reason_code", None, None, "signal_count"),
    "top_cases": (None, "subject_entity_id", "start_step", "total_amount"),
    "queue_summary": (None, None, None, "day_count"),
    "top_queue": (None, "subject_entity_id", "day_start_step", "priority_score"),
    "latest_enriched": (None, "subject_entity_id", "day_start_step", "evidence_amount"),
    "duplicate_cases": (None, None, None, "duplicate_count"),
}


def run_report(tables: Mapping[str, DataFrame], counts: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """All reports of a review run as rows of one listing: report, position, item, account, first step and value.

    ``tables`` holds the six review tables by name, in build order; that order
    is the position of their row counts, which ``counts`` has as :func:`stage_counts` returns them.
    """
    payments, alerts, signals, cases, queue, enriched = tables.values()
    order = F.array_position(F.lit(list(tables)), F.col("table_name")).cast("long")
    found = {
        "stage_counts": counts.withColumn("position", order),
        "peak_velocity": rules.peak_velocity(payments, params),
        "top_velocity": top_velocity(alerts, params.preview_n),
        "signal_breakdown": signal_breakdown(signals),
        "top_cases": top_cases(cases, params.preview_n),
        "queue_summary": queue_summary(queue),
        "top_queue": top_queue(queue, params.preview_n),
        "latest_enriched": latest_enriched(enriched, params.preview_n),
        "duplicate_cases": duplicate_cases(enriched),
    }
    parts = []
    for name, (item, account, step, value) in _RUN_REPORTS.items():
        position = "position" if "position" in found[name].columns else "1L"
        parts.append(found[name].selectExpr(
            f"'{name}' AS report", f"{position} AS position", f"CAST({item or 'NULL'} AS STRING) AS item",
            f"CAST({account or 'NULL'} AS STRING) AS subject_entity_id", f"CAST({step or 'NULL'} AS BIGINT) AS start_step",
            f"CAST({value} AS DOUBLE) AS value"))
    return reduce(DataFrame.unionByName, parts)


def queue_day_profile(cases: DataFrame, queue: DataFrame) -> DataFrame:
    """Per case day: cases, queued cases, and how many of those are impossible or drain-only."""
    per_day = cases.groupBy(F.col("start_step").alias("day_start_step")).agg(
        F.count(F.lit(1)).alias("case_count")
    )
    queued = queue.groupBy("day_start_step").agg(
        F.count(F.lit(1)).alias("queued_count"),
        F.count_if(F.col("impossible_count") >= 1).alias("impossible_queued"),
        F.count_if(F.col("impossible_count") == 0).alias("drain_only_queued"),
        F.sum(F.col("total_amount").cast("decimal(38,2)")).cast("double").alias("queued_total_amount"),
    )
    d, q = per_day.alias("d"), queued.alias("q")
    joined = d.join(q, F.col("d.day_start_step").eqNullSafe(F.col("q.day_start_step")), "left")
    return joined.select(
        F.col("d.day_start_step").alias("day_start_step"),
        "d.case_count",
        F.coalesce("q.queued_count", F.lit(0)).alias("queued_count"),
        F.coalesce("q.impossible_queued", F.lit(0)).alias("impossible_queued"),
        F.coalesce("q.drain_only_queued", F.lit(0)).alias("drain_only_queued"),
        "q.queued_total_amount",
    )


def review_tables(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> dict[str, DataFrame]:
    """The six review tables as lazy DataFrames, in build order."""
    signals = rules.balance_signals(payments, params)
    cases = rules.balance_cases(signals, params)
    queue = queueing.daily_queue(cases, params)
    return {
        "transactions": payments,
        "alerts_velocity_out": rules.velocity_alerts(payments, params),
        "signals_balance_anomaly": signals,
        "alerts_balance_anomaly": cases,
        "queue_balance_anomaly": queue,
        "queue_balance_anomaly_enriched": queueing.enriched_queue(queue, signals, params),
    }


# DuckDB statements stating the same results over ``payments``.

SIGNAL_BREAKDOWN_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, reason_code ASC NULLS FIRST) AS position,
       reason_code, count(*) AS signal_count
FROM ({rules.BALANCE_SIGNALS_SQL}) s GROUP BY reason_code
"""

STAGE_COUNTS_SQL = f"""
SELECT 'transactions' AS table_name, count(*) AS row_count FROM payments
UNION ALL SELECT 'alerts_velocity_out', count(*) FROM ({rules.VELOCITY_ALERTS_SQL}) a
UNION ALL SELECT 'signals_balance_anomaly', count(*) FROM ({rules.BALANCE_SIGNALS_SQL}) s
UNION ALL SELECT 'alerts_balance_anomaly', count(*) FROM ({rules.BALANCE_CASES_SQL}) c
UNION ALL SELECT 'queue_balance_anomaly', count(*) FROM ({queueing.DAILY_QUEUE_SQL}) q
UNION ALL SELECT 'queue_balance_anomaly_enriched', count(*) FROM ({queueing.ENRICHED_QUEUE_SQL}) e
"""

QUEUE_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, count(DISTINCT day_start_step) AS day_count FROM ({queueing.DAILY_QUEUE_SQL}) q
"""

DUPLICATE_CASES_SQL = f"""
SELECT count(*) AS duplicate_count FROM (
  SELECT subject_entity_id, day_start_step FROM ({queueing.ENRICHED_QUEUE_SQL}) e GROUP BY 1, 2 HAVING count(*) > 1) d
"""

TOP_VELOCITY_SQL = f"""
SELECT row_number() OVER (ORDER BY out_tx_count DESC, subject_entity_id ASC NULLS FIRST, start_step ASC NULLS FIRST)
         AS position, subject_entity_id, start_step, end_step, out_tx_count
FROM ({rules.VELOCITY_ALERTS_SQL}) a
ORDER BY position LIMIT 5
"""

TOP_CASES_SQL = f"""
SELECT row_number() OVER (ORDER BY total_amount DESC, subject_entity_id ASC NULLS FIRST, start_step ASC NULLS FIRST)
         AS position, subject_entity_id, start_step, end_step, signal_count, total_amount, impossible_count, drain_count
FROM ({rules.BALANCE_CASES_SQL}) c
ORDER BY position LIMIT 5
"""

TOP_QUEUE_SQL = f"""
SELECT row_number() OVER (ORDER BY priority_score DESC, subject_entity_id ASC NULLS FIRST,
                          day_start_step ASC NULLS FIRST) AS position,
       subject_entity_id, day_start_step, total_amount, impossible_count, drain_count, priority_score, day_rank
FROM ({queueing.DAILY_QUEUE_SQL}) q
ORDER BY position LIMIT 5
"""

LATEST_ENRICHED_SQL = f"""
SELECT row_number() OVER (ORDER BY day_start_step DESC, day_rank ASC) AS position,
       subject_entity_id, day_start_step, day_rank, evidence_step, evidence_type, evidence_amount,
       evidence_namedest, primary_reason_text
FROM ({queueing.ENRICHED_QUEUE_SQL}) e
ORDER BY position LIMIT 5
"""

QUEUE_DAY_PROFILE_SQL = f"""
WITH c AS ({rules.BALANCE_CASES_SQL}), q AS ({queueing.DAILY_QUEUE_SQL}),
     d AS (SELECT start_step AS day_start_step, count(*) AS case_count FROM c GROUP BY 1),
     qd AS (SELECT day_start_step, count(*) AS queued_count,
                   count(*) FILTER (WHERE impossible_count >= 1) AS impossible_queued,
                   count(*) FILTER (WHERE impossible_count = 0) AS drain_only_queued,
                   CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS queued_total_amount
            FROM q GROUP BY 1)
SELECT d.day_start_step, d.case_count, coalesce(qd.queued_count, 0) AS queued_count,
       coalesce(qd.impossible_queued, 0) AS impossible_queued, coalesce(qd.drain_only_queued, 0) AS drain_only_queued,
       qd.queued_total_amount
FROM d LEFT JOIN qd ON d.day_start_step IS NOT DISTINCT FROM qd.day_start_step
"""
