"""The two detection rules.

Rule 1 (velocity) counts an account's outgoing payments per fixed 12-hour
bucket.  Rule 2 (balance anomaly) flags outgoing payments that start from a
zero balance or drain most of a positive one, rolls the flags up per account
and day, and keeps the account-days that pass a threshold as cases.

All operators are lazy ``DataFrame -> DataFrame`` transformations built from
Spark expressions.  The grouping operators aggregate partially before the
shuffle, so an account that holds a large share of all rows costs one partial
row per task, not a hot reducer.

Each operator has a DuckDB statement beside it that states the same result
over the ``payments`` table; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casequeue import schemas
from casequeue.config import DEFAULT_PARAMS, DRAINS_BALANCE, IMPOSSIBLE_OLD_BALANCE, OTHER, ReviewParams
from casequeue.functions import (
    bucket_end,
    bucket_start,
    drain_ratio,
    is_outgoing,
    money_sum,
    nan_to_null,
    reason_code,
)

PAYMENT_COLUMNS = schemas.TRANSACTIONS.fieldNames()


def outgoing_payments(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """The payments whose stored type is exactly one of the outgoing codes; all columns unchanged."""
    return payments.where(is_outgoing("type", params.outgoing_types))


def payment_day_buckets(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Each payment's fixed velocity bucket and day, bounds inclusive and aligned to step 0."""
    return payments.select(
        "tx_rowid",
        "step",
        bucket_start("step", params.window_hours).alias("bucket_start"),
        bucket_end("step", params.window_hours).alias("bucket_end"),
        bucket_start("step", params.day_hours).alias("day_start"),
        bucket_end("step", params.day_hours).alias("day_end"),
    )


def drain_ratios(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Each outgoing payment's amount as a share of the originator's prior balance."""
    return outgoing_payments(payments, params).select(
        "tx_rowid",
        "amount",
        "oldbalanceorg",
        drain_ratio("amount", "oldbalanceorg").alias("drain_ratio"),
    )


def reason_codes(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Each outgoing payment's balance-anomaly reason, ``OTHER`` included."""
    return outgoing_payments(payments, params).select(
        "tx_rowid", reason_code("amount", "oldbalanceorg", params.min_drain_ratio).alias("reason_code")
    )


def balance_signals(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS, keep: Sequence[str] = ()) -> DataFrame:
    """Rule 2 signals: outgoing payments from a zero balance, or draining at least the ratio of a positive one.

    A narrow filter and projection with no shuffle; the type filter reaches
    the Parquet scan.  The fraud label is not read.  ``keep`` names further
    columns of the payments to carry along.
    """
    code = reason_code("amount", "oldbalanceorg", params.min_drain_ratio)
    return (
        outgoing_payments(payments, params)
        .select(
            "tx_rowid",
            "step",
            "type",
            nan_to_null("amount").alias("amount"),
            F.col("nameorig").alias("subject_entity_id"),
            "namedest",
            nan_to_null("oldbalanceorg").alias("oldbalanceorg"),
            "newbalanceorig",
            code.alias("reason_code"),
            drain_ratio("amount", "oldbalanceorg").alias("drain_ratio"),
            *keep,
        )
        .where(F.col("reason_code") != OTHER)
    )


def signal_rollup_exact(signals: DataFrame, params: ReviewParams = DEFAULT_PARAMS, by: Sequence[str] = ()) -> DataFrame:
    """Per account and day, and the columns of ``by``: counts, exact decimal total ``total_exact``, largest ratio.

    The decimal total is kept for threshold tests; ``total_amount`` is its
    double value.  NULL accounts and NULL days form their own groups.
    """
    return (
        signals.groupBy(
            "subject_entity_id",
            bucket_start("step", params.day_hours).alias("start_step"),
            bucket_end("step", params.day_hours).alias("end_step"),
            *by,
        )
        .agg(
            F.count(F.lit(1)).alias("signal_count"),
            money_sum("amount", params.amount_scale).alias("total_exact"),
            F.max("drain_ratio").alias("max_drain_ratio"),
            F.count_if(F.col("reason_code") == IMPOSSIBLE_OLD_BALANCE).alias("impossible_count"),
            F.count_if(F.col("reason_code") == DRAINS_BALANCE).alias("drain_count"),
        )
        .withColumn("total_amount", F.col("total_exact").cast("double"))
    )


def signal_day_rollup(signals: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Signals rolled up per account and day, before any case threshold."""
    return schemas.conform(signal_rollup_exact(signals, params), schemas.CASES)


def case_condition(params: ReviewParams = DEFAULT_PARAMS, min_large_amount: float | None = None):
    """The case threshold over a rollup row, comparing the exact decimal total."""
    large = F.col("total_exact") >= F.lit(params.min_large_amount if min_large_amount is None else min_large_amount).cast(
        f"decimal(38,{params.amount_scale})"
    )
    return (
        (F.col("impossible_count") >= params.min_impossible)
        | ((F.col("impossible_count") >= 1) & large)
        | ((F.col("drain_count") >= params.min_drains) & large)
    )


def balance_cases_exact(signals: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Cases with the exact decimal total still attached."""
    return signal_rollup_exact(signals, params).where(case_condition(params))


def balance_cases(signals: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Rule 2 cases: account-days whose signals pass one of the three thresholds."""
    return schemas.conform(balance_cases_exact(signals, params), schemas.CASES)


def velocity_counts(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Outgoing payments per account and fixed bucket, with no threshold."""
    return (
        outgoing_payments(payments, params)
        .groupBy(
            F.col("nameorig").alias("subject_entity_id"),
            bucket_start("step", params.window_hours).alias("start_step"),
            bucket_end("step", params.window_hours).alias("end_step"),
        )
        .agg(F.count(F.lit(1)).alias("out_tx_count"))
    )


def velocity_alerts(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Rule 1 alerts: account-buckets with at least ``min_out_tx`` outgoing payments."""
    return velocity_counts(payments, params).where(F.col("out_tx_count") >= params.min_out_tx)


def peak_velocity(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """The highest outgoing count of any account in any bucket; 0 without outgoing payments."""
    return velocity_counts(payments, params).agg(
        F.coalesce(F.max("out_tx_count"), F.lit(0)).cast("long").alias("max_out_tx_count")
    )


# DuckDB statements over the ``payments`` table stating the same results.

CLEAN_PAYMENTS_SQL = """
SELECT *,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
       CASE WHEN isnan(oldbalanceorg) THEN NULL ELSE oldbalanceorg END AS bal
FROM payments
"""

OUTGOING_PAYMENTS_SQL = """
SELECT tx_rowid, step, type, amount, nameorig, oldbalanceorg, newbalanceorig, namedest,
       oldbalancedest, newbalancedest, isfraud, isflaggedfraud, loaded_at
FROM payments WHERE type IN ('TRANSFER', 'CASH_OUT')
"""

PAYMENT_DAY_BUCKETS_SQL = """
SELECT tx_rowid, step,
       (step // 12) * 12 AS bucket_start, (step // 12) * 12 + 11 AS bucket_end,
       (step // 24) * 24 AS day_start, (step // 24) * 24 + 23 AS day_end
FROM payments
"""

DRAIN_RATIOS_SQL = f"""
SELECT tx_rowid, amount, oldbalanceorg,
       CASE WHEN bal > 0 AND amt IS NOT NULL THEN amt / bal END AS drain_ratio
FROM ({CLEAN_PAYMENTS_SQL}) p WHERE type IN ('TRANSFER', 'CASH_OUT')
"""

REASON_CODES_SQL = f"""
SELECT tx_rowid,
       CASE WHEN bal = 0 AND amt > 0 THEN 'IMPOSSIBLE_OLD_BALANCE'
            WHEN bal > 0 AND amt / bal >= 0.9 THEN 'DRAINS_BALANCE'
            ELSE 'OTHER' END AS reason_code
FROM ({CLEAN_PAYMENTS_SQL}) p WHERE type IN ('TRANSFER', 'CASH_OUT')
"""

BALANCE_SIGNALS_SQL = f"""
SELECT tx_rowid, step, type, amt AS amount, nameorig AS subject_entity_id, namedest,
       bal AS oldbalanceorg, newbalanceorig,
       CASE WHEN bal = 0 AND amt > 0 THEN 'IMPOSSIBLE_OLD_BALANCE' ELSE 'DRAINS_BALANCE' END AS reason_code,
       CASE WHEN bal > 0 THEN amt / bal END AS drain_ratio
FROM ({CLEAN_PAYMENTS_SQL}) p
WHERE type IN ('TRANSFER', 'CASH_OUT')
  AND ((bal = 0 AND amt > 0) OR (bal > 0 AND amt / bal >= 0.9))
"""

SIGNAL_ROLLUP_EXACT_SQL = f"""
SELECT subject_entity_id, (step // 24) * 24 AS start_step, (step // 24) * 24 + 23 AS end_step,
       count(*) AS signal_count,
       sum(CAST(amount AS DECIMAL(18, 2))) AS total_exact,
       max(drain_ratio) AS max_drain_ratio,
       count(*) FILTER (WHERE reason_code = 'IMPOSSIBLE_OLD_BALANCE') AS impossible_count,
       count(*) FILTER (WHERE reason_code = 'DRAINS_BALANCE') AS drain_count
FROM ({BALANCE_SIGNALS_SQL}) s
GROUP BY 1, 2, 3
"""

SIGNAL_DAY_ROLLUP_SQL = f"""
SELECT subject_entity_id, start_step, end_step, signal_count, CAST(total_exact AS DOUBLE) AS total_amount,
       max_drain_ratio, impossible_count, drain_count
FROM ({SIGNAL_ROLLUP_EXACT_SQL}) r
"""

CASE_CONDITION_SQL = """(impossible_count >= 2
   OR (impossible_count >= 1 AND total_exact >= 200000)
   OR (drain_count >= 2 AND total_exact >= 200000))"""

BALANCE_CASES_SQL = f"""
SELECT subject_entity_id, start_step, end_step, signal_count, CAST(total_exact AS DOUBLE) AS total_amount,
       max_drain_ratio, impossible_count, drain_count
FROM ({SIGNAL_ROLLUP_EXACT_SQL}) r
WHERE {CASE_CONDITION_SQL}
"""

VELOCITY_COUNTS_SQL = """
SELECT nameorig AS subject_entity_id, (step // 12) * 12 AS start_step, (step // 12) * 12 + 11 AS end_step,
       count(*) AS out_tx_count
FROM payments WHERE type IN ('TRANSFER', 'CASH_OUT')
GROUP BY 1, 2, 3
"""

VELOCITY_ALERTS_SQL = f"SELECT * FROM ({VELOCITY_COUNTS_SQL}) v WHERE out_tx_count >= 6"

PEAK_VELOCITY_SQL = f"SELECT CAST(coalesce(max(out_tx_count), 0) AS BIGINT) AS max_out_tx_count FROM ({VELOCITY_COUNTS_SQL}) v"
