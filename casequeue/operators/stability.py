"""How much investigators' queues move from one refresh to the next.

The queue is refreshed once for each date on which payments landed.  Instead
of building every queue from all payments up to its date, signals are reduced
once to account, day and landing date.  Running sums over the landing dates
give each account-day's case as it stood after every refresh, and only days
that a refresh touched are ranked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casequeue.config import DEFAULT_PARAMS, ReviewParams
from casequeue.functions import day_rank_order
from casequeue.operators import rules

COUNTS = ["signal_count", "impossible_count", "drain_count"]


def queue_stability(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Per refresh and day: queue rows before and after, and how many cases entered, left or changed rank.

    Refreshes are the UTC dates of ``loaded_at``.  Only days whose queue
    changed have a row.  Cases match by exact account and day, NULL equal to
    NULL.
    """
    signals = rules.balance_signals(payments, params, keep=["loaded_at"]).withColumn("refresh_date", F.to_date("loaded_at"))
    parts = rules.signal_rollup_exact(signals, params, by=["refresh_date"])

    # Each account-day after every refresh that touched it, until the next one that did.
    account_day = Window.partitionBy("subject_entity_id", "start_step").orderBy("refresh_date")
    so_far = account_day.rowsBetween(Window.unboundedPreceding, 0)
    states = parts.select(
        "subject_entity_id", "start_step", "refresh_date", F.lead("refresh_date").over(account_day).alias("until"),
        *[F.sum(c).over(so_far).alias(c) for c in [*COUNTS, "total_exact"]])
    cases = states.where(rules.case_condition(params)).withColumn("total_amount", F.col("total_exact").cast("double"))

    # The refreshes of each day, numbered; a few rows a day.
    refreshes = parts.groupBy("start_step").agg(F.sort_array(F.collect_set("refresh_date")).alias("dates")).withColumnRenamed("start_step", "day")
    lasting = cases.join(refreshes, F.col("start_step").eqNullSafe(F.col("day"))).select(
        "*", F.posexplode("dates").alias("number", "at")).where("at >= refresh_date AND (until IS NULL OR at < until)")
    rank = F.row_number().over(Window.partitionBy("start_step", "number").orderBy(*day_rank_order()))
    queued = lasting.withColumn("day_rank", rank).where(F.col("day_rank") <= params.k)

    # A queue is the one after its own refresh and the one before the next.
    after = queued.selectExpr("at AS refresh_date", "start_step", "subject_entity_id", "day_rank AS new_rank")
    before = queued.where("number + 1 < size(dates)").selectExpr("dates[number + 1] AS refresh_date", "start_step", "subject_entity_id", "day_rank AS old_rank")
    pairs = after.unionByName(before, allowMissingColumns=True).groupBy("refresh_date", "start_step", "subject_entity_id").agg(
        F.max("old_rank").alias("old_rank"), F.max("new_rank").alias("new_rank"))
    changes = pairs.groupBy("refresh_date", F.col("start_step").alias("day_start_step")).agg(
        F.count("old_rank").alias("previous_count"), F.count("new_rank").alias("queued_count"),
        F.expr("count_if(old_rank IS NULL)").alias("entered_count"), F.expr("count_if(new_rank IS NULL)").alias("left_count"),
        F.expr("count_if(old_rank <> new_rank)").alias("moved_count"))
    return changes.where("entered_count + left_count + moved_count > 0")


# DuckDB statement over ``payments``: every refresh's queue from all payments landed until then, compared in pairs.
QUEUE_STABILITY_SQL = f"""
WITH refreshes AS (SELECT d, lead(d) OVER (ORDER BY d) AS following FROM (SELECT DISTINCT CAST(loaded_at AS DATE) AS d FROM payments) x),
     signals AS (SELECT s.*, CAST(p.loaded_at AS DATE) AS landed FROM ({rules.BALANCE_SIGNALS_SQL}) s JOIN payments p USING (tx_rowid)),
     rollup_by_refresh AS (
       SELECT d, following, subject_entity_id, (step // 24) * 24 AS day_start_step, count(*) AS signal_count,
              sum(CAST(amount AS DECIMAL(28, 2))) AS total_exact,
              count(*) FILTER (WHERE reason_code = 'IMPOSSIBLE_OLD_BALANCE') AS impossible_count,
              count(*) FILTER (WHERE reason_code = 'DRAINS_BALANCE') AS drain_count
       FROM refreshes JOIN signals ON landed <= d GROUP BY 1, 2, 3, 4),
     queues AS (
       SELECT * FROM (
         SELECT d, following, subject_entity_id, day_start_step,
                row_number() OVER (PARTITION BY d, day_start_step ORDER BY (impossible_count >= 1) DESC, CAST(total_exact AS DOUBLE) DESC,
                                   signal_count DESC, subject_entity_id ASC NULLS FIRST) AS day_rank
         FROM rollup_by_refresh WHERE {rules.CASE_CONDITION_SQL}) r WHERE day_rank <= 200),
     compared AS (
       SELECT coalesce(a.d, b.following) AS refresh_date, CASE WHEN a.d IS NULL THEN b.day_start_step ELSE a.day_start_step END AS day_start_step,
              b.day_rank AS old_rank, a.day_rank AS new_rank
       FROM queues a FULL JOIN (SELECT * FROM queues WHERE following IS NOT NULL) b
         ON a.d = b.following AND a.subject_entity_id IS NOT DISTINCT FROM b.subject_entity_id
        AND a.day_start_step IS NOT DISTINCT FROM b.day_start_step)
SELECT refresh_date, day_start_step, count(old_rank) AS previous_count, count(new_rank) AS queued_count,
       count(*) FILTER (WHERE old_rank IS NULL) AS entered_count, count(*) FILTER (WHERE new_rank IS NULL) AS left_count,
       count(*) FILTER (WHERE old_rank <> new_rank) AS moved_count
FROM compared GROUP BY 1, 2 HAVING entered_count + left_count + moved_count > 0
"""
