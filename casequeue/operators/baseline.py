"""Queued cases against what their accounts usually do.

Payments are reduced to one row per account and day before anything is
compared, so even the busiest account is a few rows.  Those days, the
account's cases and the queued cases then share one window per account: what
lies before a queued case's day is its baseline.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casequeue.config import DEFAULT_PARAMS, ReviewParams
from casequeue.functions import money_sum, nan_to_null
from casequeue.operators import queueing, rules


def queued_case_baseline(queue: DataFrame, cases: DataFrame, payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Each queued case's outgoing payments of the day beside the account's earlier days, amounts and cases.

    ``amount_ratio`` is the day's amount over the average of the earlier days
    with payments; it is NULL where nothing was sent before.  Queued cases
    without an account or a day are left out.
    """
    hours = params.day_hours
    # A day by its number, rounded down; ``counted`` is the whole quotient, which puts hours just before step 0 into day 0.
    account = F.col("nameorig").alias("subject_entity_id")
    days = rules.outgoing_payments(payments, params).where("nameorig IS NOT NULL AND step IS NOT NULL").groupBy(
        account, F.expr(f"CAST(floor(step / {hours}) AS BIGINT)").alias("day"), F.expr(f"step DIV {hours}").alias("counted")).agg(
        F.count(F.lit(1)).alias("n"), money_sum("amount", params.amount_scale).alias("amount"), F.max(nan_to_null("amount")).alias("largest"))
    new = F.min("day").over(Window.partitionBy("subject_entity_id", "counted")) == F.col("day")
    days = days.withColumn("new_day", new.cast("long")).drop("counted")

    asked = queue.where("subject_entity_id IS NOT NULL AND day_start_step IS NOT NULL")
    marks = asked.selectExpr("subject_entity_id", f"day_start_step DIV {hours} AS day", "day_start_step")
    found = cases.where("start_step IS NOT NULL").selectExpr("subject_entity_id", f"start_step DIV {hours} AS day", "1L AS is_case")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [days, marks, found])
    rows = rows.join(marks.select("subject_entity_id").distinct(), "subject_entity_id", "left_semi")

    order = Window.partitionBy("subject_entity_id").orderBy("day")
    today, before = order.rangeBetween(0, 0), order.rangeBetween(Window.unboundedPreceding, -1)
    total = lambda column, span: F.coalesce(F.sum(column).over(span), F.lit(0))
    out = rows.select(
        "subject_entity_id", "day_start_step", total("n", today).alias("out_count"), total("amount", today).cast("double").alias("out_amount"),
        total("new_day", before).alias("prior_days"), total("n", before).alias("prior_count"), total("amount", before).cast("double").alias("prior_amount"),
        F.max("largest").over(before).alias("prior_max_amount"), total("is_case", before).alias("prior_case_days"))
    ratio = F.expr("CASE WHEN prior_amount > 0 THEN out_amount / (prior_amount / prior_days) END")
    return out.where("day_start_step IS NOT NULL").withColumn("amount_ratio", ratio)


# DuckDB statement over ``payments``: every figure looked up on its own.
QUEUED_CASE_BASELINE_SQL = f"""
WITH queued AS (SELECT subject_entity_id, day_start_step FROM ({queueing.DAILY_QUEUE_SQL}) q
                WHERE subject_entity_id IS NOT NULL AND day_start_step IS NOT NULL),
     outgoing AS (SELECT nameorig, step, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
                  FROM payments WHERE type IN ('TRANSFER', 'CASH_OUT')),
     cases AS ({rules.BALANCE_CASES_SQL}),
     figures AS (
       SELECT q.subject_entity_id, q.day_start_step,
              count(*) FILTER (WHERE step >= day_start_step) AS out_count,
              CAST(coalesce(sum(CAST(amount AS DECIMAL(28, 2))) FILTER (WHERE step >= day_start_step), 0) AS DOUBLE) AS out_amount,
              count(DISTINCT step // 24) FILTER (WHERE step < day_start_step) AS prior_days,
              count(*) FILTER (WHERE step < day_start_step) AS prior_count,
              CAST(coalesce(sum(CAST(amount AS DECIMAL(28, 2))) FILTER (WHERE step < day_start_step), 0) AS DOUBLE) AS prior_amount,
              max(amount) FILTER (WHERE step < day_start_step) AS prior_max_amount
       FROM queued q JOIN outgoing o ON o.nameorig = q.subject_entity_id AND o.step <= q.day_start_step + 23
       GROUP BY 1, 2)
SELECT f.*, (SELECT count(*) FROM cases c WHERE c.subject_entity_id = f.subject_entity_id AND c.start_step < f.day_start_step) AS prior_case_days,
       CASE WHEN prior_amount > 0 THEN out_amount / (prior_amount / prior_days) END AS amount_ratio
FROM figures f
"""
