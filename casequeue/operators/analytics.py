"""Analyses around the queue: sizing, tuning, evaluation and account history.

Approximate statistics use Spark's sketches (HyperLogLog++ for distinct
counts, the Greenwald-Khanna summary behind ``percentile_approx`` for
quantiles), which merge partially per task and never gather a group's
values in one place.  Per-day top lists are bounded by the queue size and
planned as ``WindowGroupLimit``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casequeue.config import DEFAULT_PARAMS, STANDARD_TYPES, ReviewParams
from casequeue.functions import bucket_end, bucket_start, day_rank_order, money_sum, nan_to_null, priority_score
from casequeue.operators import queueing, rules
from casequeue.operators.quality import STEP_ORIGIN

AMOUNT_QUANTILES = (0.5, 0.9, 0.99, 0.999)
DRAIN_RATIO_QUANTILES = (0.5, 0.75, 0.9, 0.95, 0.99)
SWEEP_THRESHOLDS = (50000.0, 100000.0, 200000.0, 500000.0, 1000000.0)
# Relative standard deviation of the distinct-count sketch and rank accuracy of the quantile summary.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_daily_active_accounts(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Estimated distinct originating accounts with outgoing payments, per day."""
    out = rules.outgoing_payments(payments, params).where(F.col("nameorig").isNotNull() & F.col("step").isNotNull())
    return out.groupBy(bucket_start("step", params.day_hours).alias("day_start_step")).agg(
        F.approx_count_distinct("nameorig", DISTINCT_RSD).cast("double").alias("active_accounts")
    )


def approx_signal_accounts_per_day(signals: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Estimated distinct accounts raising at least one balance-anomaly signal, per day."""
    s = signals.where(F.col("subject_entity_id").isNotNull() & F.col("step").isNotNull())
    return s.groupBy(bucket_start("step", params.day_hours).alias("day_start_step")).agg(
        F.approx_count_distinct("subject_entity_id", DISTINCT_RSD).cast("double").alias("flagged_accounts")
    )


def approx_amount_quantiles(payments: DataFrame, quantiles: Sequence[float] = AMOUNT_QUANTILES) -> DataFrame:
    """Approximate amount quantiles per standard payment type."""
    qs = [float(q) for q in quantiles]
    valid = payments.where(F.col("type").isin(*STANDARD_TYPES) & nan_to_null("amount").isNotNull())
    per_type = valid.groupBy("type").agg(
        F.percentile_approx("amount", qs, QUANTILE_ACCURACY).alias("_values")
    )
    return per_type.select(
        "type", F.posexplode("_values").alias("_i", "amount")
    ).select("type", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "amount")


def approx_drain_ratio_quantiles(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS,
                                 quantiles: Sequence[float] = DRAIN_RATIO_QUANTILES) -> DataFrame:
    """Approximate drain-ratio quantiles over outgoing payments, with the exact share at or above 0.9."""
    qs = [float(q) for q in quantiles]
    ratios = rules.drain_ratios(payments, params).where(F.col("drain_ratio").isNotNull())
    agg = ratios.agg(
        F.percentile_approx("drain_ratio", qs, QUANTILE_ACCURACY).alias("_values"),
        (F.count_if(F.col("drain_ratio") >= 0.9) / F.count(F.lit(1))).alias("share_at_least_09"),
    )
    return agg.select(F.posexplode("_values").alias("_i", "ratio"), "share_at_least_09").where(
        F.col("ratio").isNotNull()
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "ratio", "share_at_least_09"
    )


def approx_top_counterparties(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS, n: int = 20) -> DataFrame:
    """The ``n`` counterparties receiving the most outgoing payments.

    Counted exactly: a partial count per task, one shuffle of (counterparty,
    count) pairs and a per-task top ``n``.  That is within any error bound an
    estimate would be held to, at the cost of one aggregate.
    """
    counts = (
        rules.outgoing_payments(payments, params)
        .where(F.col("namedest").isNotNull())
        .groupBy("namedest")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    order = [F.col("_n").desc(), F.col("namedest").asc()]
    head = counts.orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
        "namedest",
        F.col("_n").cast("double").alias("payment_count"),
    )


def counterparty_pairs(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Per (account, counterparty): the first outgoing payment by step then row id, and the pair's count."""
    out = rules.outgoing_payments(payments, params).where(
        F.col("nameorig").isNotNull() & F.col("namedest").isNotNull() & F.col("step").isNotNull()
    )
    return out.groupBy("nameorig", "namedest").agg(
        F.min(F.struct("step", "tx_rowid", nan_to_null("amount").alias("amount"))).alias("_first"),
        F.count(F.lit(1)).alias("pair_tx_count"),
    )


def counterparty_novelty(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Each account's first outgoing payment to each counterparty."""
    return counterparty_pairs(payments, params).select(
        "nameorig", "namedest",
        F.col("_first.tx_rowid").alias("first_tx_rowid"),
        F.col("_first.step").alias("first_step"),
        "pair_tx_count",
    )


def novel_counterparty_days(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Per account and day: payments to never-paid-before counterparties, and all outgoing payments."""
    novel = counterparty_pairs(payments, params).groupBy(
        "nameorig", bucket_start("_first.step", params.day_hours).alias("day_start_step")
    ).agg(
        F.count(F.lit(1)).alias("novel_count"),
        money_sum("_first.amount", params.amount_scale).cast("double").alias("novel_amount"),
    )
    out_counts = (
        rules.outgoing_payments(payments, params)
        .where(F.col("nameorig").isNotNull() & F.col("step").isNotNull())
        .groupBy("nameorig", bucket_start("step", params.day_hours).alias("day_start_step"))
        .agg(F.count(F.lit(1)).alias("out_count"))
    )
    return novel.join(out_counts, ["nameorig", "day_start_step"], "inner").select(
        "nameorig", "day_start_step", "novel_count", "novel_amount", "out_count"
    )


def novelty_cases(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS, min_novel: int = 3,
                  min_novel_amount: float = 200000.0) -> DataFrame:
    """Account-days that pay several never-paid counterparties a large amount: a counterparty-novelty rule.

    From :func:`novel_counterparty_days`, the account-days with at least
    ``min_novel`` payments to new counterparties whose exact total reaches
    ``min_novel_amount``; ``novel_share`` is the share of that day's
    outgoing payments that went to new counterparties.
    """
    days = novel_counterparty_days(payments, params)
    return days.where(
        (F.col("novel_count") >= int(min_novel)) & (F.col("novel_amount") >= F.lit(float(min_novel_amount)))
    ).select(
        F.col("nameorig").alias("subject_entity_id"), "day_start_step", "novel_count", "novel_amount", "out_count",
        (F.col("novel_count").cast("double") / F.col("out_count").cast("double")).alias("novel_share"),
    )

def queue_hits(queue: DataFrame, signals: DataFrame, payments: DataFrame,
               params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """The queue with ``hit``: whether one of the case's signals is a payment labelled as fraud.

    This is the only place the label is read.  Labelled payments are few, so
    the semi-join reads a small filtered side.
    """
    fraud = payments.where(F.col("isfraud") == 1).select("tx_rowid")
    hit_keys = (
        queueing.case_signals(queue, signals, params)
        .join(fraud, "tx_rowid", "left_semi")
        .select("subject_entity_id", "day_start_step")
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    q, h = queue.alias("q"), hit_keys.alias("h")
    joined = q.join(
        h,
        (F.col("q.subject_entity_id") == F.col("h.subject_entity_id")) & (F.col("q.day_start_step") == F.col("h.day_start_step")),
        "left",
    )
    return joined.select("q.*", F.coalesce(F.col("h.hit"), F.lit(False)).alias("hit"))


def hit_rate_at_k(queue: DataFrame, signals: DataFrame, payments: DataFrame,
                  params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Per queue day: queued cases, cases with a fraudulent signal, and their share."""
    return queue_hits(queue, signals, payments, params).groupBy("day_start_step").agg(
        F.count(F.lit(1)).alias("queued_cases"),
        F.count_if("hit").alias("hit_cases"),
    ).withColumn("hit_rate", F.col("hit_cases").cast("double") / F.col("queued_cases").cast("double"))


def precision_at_k(queue: DataFrame, signals: DataFrame, payments: DataFrame,
                   params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """For every review budget k up to the deepest rank: cases ranked within k over all days, and hits."""
    per_rank = queue_hits(queue, signals, payments, params).groupBy(F.col("day_rank").alias("k")).agg(
        F.count(F.lit(1)).alias("_cases"), F.count_if("hit").alias("_hits")
    )
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return per_rank.select(
        F.col("k").cast("long").alias("k"),
        F.sum("_cases").over(upto).cast("long").alias("cases"),
        F.sum("_hits").over(upto).cast("long").alias("hits"),
    ).withColumn("precision", F.col("hits").cast("double") / F.col("cases").cast("double"))


def _large_free(params: ReviewParams):
    return F.col("impossible_count") >= params.min_impossible


def _large_eligible(params: ReviewParams):
    return ~_large_free(params) & ((F.col("impossible_count") >= 1) | (F.col("drain_count") >= params.min_drains))


def case_threshold_sweep(rollup_exact: DataFrame, params: ReviewParams = DEFAULT_PARAMS,
                         thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Cases per day under several large-amount thresholds, from one pass over the rollup."""
    counts = rollup_exact.groupBy(F.col("start_step").alias("day_start_step")).agg(
        *[F.count_if(rules.case_condition(params, t)).alias(f"_c{i}") for i, t in enumerate(thresholds)]
    )
    pairs = F.array(*[F.struct(F.lit(float(t)).alias("min_large_amount"), F.col(f"_c{i}").alias("case_count"))
                      for i, t in enumerate(thresholds)])
    return counts.select("day_start_step", F.inline(pairs)).select("min_large_amount", "day_start_step", "case_count")


def large_amount_calibration(rollup_exact: DataFrame, params: ReviewParams = DEFAULT_PARAMS,
                             step_size: float = 10000.0) -> DataFrame:
    """Per day, the smallest multiple of ``step_size`` as large-amount threshold that keeps cases within ``k``.

    Rows passing by impossible signals alone do not depend on the threshold
    (the floor).  Of the rest, only the ``k + 1`` largest totals matter: the
    threshold must exceed the ``(k - floor + 1)``-th largest, so each day
    keeps a top list bounded by the queue size.
    """
    k = params.k
    day_stats = rollup_exact.groupBy(F.col("start_step").alias("day_start_step")).agg(
        F.count_if(_large_free(params)).alias("_floor"),
        F.count_if(rules.case_condition(params)).alias("default_count"),
    )
    w = Window.partitionBy("start_step").orderBy(F.col("total_exact").desc())
    tops = (
        rollup_exact.where(_large_eligible(params))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k + 1)
        .groupBy(F.col("start_step").alias("day_start_step"))
        .agg(F.sort_array(F.collect_list("total_exact"), asc=False).alias("_tops"))
    )
    d, t = day_stats.alias("d"), tops.alias("t")
    j = d.join(t, F.col("d.day_start_step").eqNullSafe(F.col("t.day_start_step")), "left").select(
        F.col("d.day_start_step").alias("day_start_step"), "_floor", "default_count",
        F.coalesce(F.col("_tops"), F.array().cast("array<decimal(28,2)>")).alias("_tops"),
    )
    room = F.lit(k) - F.col("_floor")
    cut = F.when(F.size("_tops") > room, F.element_at("_tops", (room + 1).cast("int")))
    unit = F.lit(step_size).cast("decimal(28,2)")
    threshold = (
        F.when(F.col("_floor") > k, F.lit(None).cast("decimal(38,2)"))
        .when(cut.isNull(), unit)
        .otherwise((F.floor(cut / unit) + 1) * unit)
    )
    j = j.withColumn("_t", threshold)
    above = F.size(F.filter("_tops", lambda x: x >= F.col("_t")))
    return j.select(
        "day_start_step",
        F.col("_t").cast("double").alias("threshold"),
        F.when(F.col("_t").isNull(), F.col("_floor")).otherwise(F.col("_floor") + above).cast("long").alias("case_count"),
        F.col("default_count").cast("long").alias("default_count"),
    )


def account_case_history(cases: DataFrame, queue: DataFrame) -> DataFrame:
    """Per account: case days, queued days, first and last case day, and total signals."""
    c, q = cases.alias("c"), queue.select("subject_entity_id", "day_start_step", "day_rank").alias("q")
    joined = c.join(
        q,
        F.col("c.subject_entity_id").eqNullSafe(F.col("q.subject_entity_id"))
        & F.col("c.start_step").eqNullSafe(F.col("q.day_start_step")),
        "left",
    )
    return joined.groupBy(F.col("c.subject_entity_id").alias("subject_entity_id")).agg(
        F.count(F.lit(1)).alias("case_days"),
        F.count("q.day_rank").alias("queued_days"),
        F.min("c.start_step").alias("first_day"),
        F.max("c.start_step").alias("last_day"),
        F.sum("c.signal_count").cast("long").alias("total_signals"),
    )


def rule_overlap_accounts(cases: DataFrame, alerts: DataFrame, queue: DataFrame,
                          params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Account-days that are a balance-anomaly case and also have a velocity alert inside the day."""
    c = cases.where(F.col("subject_entity_id").isNotNull() & F.col("start_step").isNotNull()).alias("c")
    a = alerts.withColumn("_day", bucket_start("start_step", params.day_hours)).alias("a")
    pairs = c.join(
        a,
        (F.col("a.subject_entity_id") == F.col("c.subject_entity_id"))
        & (F.col("a._day") == F.col("c.start_step"))
        & F.col("a.start_step").between(F.col("c.start_step"), F.col("c.end_step")),
        "inner",
    )
    overlap = pairs.groupBy(
        F.col("c.subject_entity_id").alias("subject_entity_id"), F.col("c.start_step").alias("day_start_step")
    ).agg(
        F.count(F.lit(1)).alias("velocity_buckets"),
        F.max("a.out_tx_count").alias("max_out_tx_count"),
        F.first("c.signal_count").alias("signal_count"),
        F.first("c.total_amount").alias("total_amount"),
    )
    qk = queue.select("subject_entity_id", "day_start_step").withColumn("queued", F.lit(True))
    return overlap.join(qk, ["subject_entity_id", "day_start_step"], "left").select(
        "subject_entity_id", "day_start_step", "velocity_buckets", "max_out_tx_count", "signal_count",
        "total_amount", F.coalesce("queued", F.lit(False)).alias("queued"),
    )


def master_queue(cases: DataFrame, alerts: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """One daily queue over both rules, per account and day, ranked and cut at ``k``.

    Rule 2 cases and rule 1 alerts (rolled up from 12-hour buckets to days)
    are unioned and merged per account and day.  Review order: account-days
    firing both rules first, then the balance-anomaly order (impossible
    first, total, signal count), then the day's busiest velocity bucket,
    then account.  The score adds the weighted velocity count to the
    balance-anomaly score.
    """
    bal = cases.select(
        "subject_entity_id", F.col("start_step").alias("day_start_step"),
        F.lit(1).alias("_bal"), F.lit(0).alias("_vel"),
        "signal_count", "total_amount", "impossible_count", "drain_count",
        F.lit(None).cast("long").alias("out_tx_count"),
    )
    vel = alerts.select(
        "subject_entity_id", bucket_start("start_step", params.day_hours).alias("day_start_step"),
        F.lit(0).alias("_bal"), F.lit(1).alias("_vel"),
        F.lit(None).cast("long").alias("signal_count"), F.lit(None).cast("double").alias("total_amount"),
        F.lit(None).cast("long").alias("impossible_count"), F.lit(None).cast("long").alias("drain_count"),
        "out_tx_count",
    )
    merged = bal.unionByName(vel).groupBy("subject_entity_id", "day_start_step").agg(
        (F.max("_bal") == 1).alias("balance_case"),
        F.sum("_vel").cast("long").alias("velocity_buckets"),
        F.coalesce(F.max("signal_count"), F.lit(0)).cast("long").alias("signal_count"),
        F.coalesce(F.max("total_amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.max("impossible_count"), F.lit(0)).cast("long").alias("impossible_count"),
        F.coalesce(F.max("drain_count"), F.lit(0)).cast("long").alias("drain_count"),
        F.coalesce(F.sum("out_tx_count"), F.lit(0)).cast("long").alias("velocity_tx_count"),
        F.coalesce(F.max("out_tx_count"), F.lit(0)).cast("long").alias("max_out_tx_count"),
    )
    merged = merged.withColumn("velocity_alert", F.col("velocity_buckets") > 0).withColumn(
        "rules_fired", (F.col("balance_case").cast("int") + F.col("velocity_alert").cast("int")).cast("long")
    )
    score = F.when(F.col("balance_case"), priority_score(
        "impossible_count", "total_amount", "signal_count", params.impossible_bonus, params.signal_weight
    )).otherwise(F.lit(0.0)) + F.lit(params.signal_weight) * F.col("velocity_tx_count").cast("double")
    order = [F.col("rules_fired").desc()] + day_rank_order()[:3] + [
        F.col("max_out_tx_count").desc(), F.col("subject_entity_id").asc_nulls_first()
    ]
    w = Window.partitionBy("day_start_step").orderBy(*order)
    ranked = merged.withColumn("priority_score", score).withColumn("day_rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("day_rank") <= params.k).select(
        "subject_entity_id", "day_start_step",
        bucket_end("day_start_step", params.day_hours).alias("day_end_step"),
        "rules_fired", "balance_case", "velocity_alert", "signal_count", "total_amount", "impossible_count",
        "drain_count", "velocity_buckets", "max_out_tx_count", "priority_score", "day_rank",
    )


# DuckDB statements stating the same results over ``payments``.

APPROX_TOP_COUNTERPARTIES_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, namedest ASC) AS position, namedest,
       CAST(count(*) AS DOUBLE) AS payment_count
FROM payments WHERE type IN ('TRANSFER', 'CASH_OUT') AND namedest IS NOT NULL
GROUP BY namedest ORDER BY position LIMIT 20
"""

_PAIRS_SQL = """
SELECT nameorig, namedest, step, tx_rowid, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       row_number() OVER (PARTITION BY nameorig, namedest ORDER BY step, tx_rowid) AS rn,
       count(*) OVER (PARTITION BY nameorig, namedest) AS pair_tx_count
FROM payments
WHERE type IN ('TRANSFER', 'CASH_OUT') AND nameorig IS NOT NULL AND namedest IS NOT NULL AND step IS NOT NULL
"""

COUNTERPARTY_NOVELTY_SQL = f"""
SELECT nameorig, namedest, tx_rowid AS first_tx_rowid, step AS first_step, pair_tx_count
FROM ({_PAIRS_SQL}) o WHERE rn = 1
"""

NOVEL_COUNTERPARTY_DAYS_SQL = f"""
WITH n AS (
  SELECT nameorig, (step // 24) * 24 AS day_start_step, count(*) AS novel_count,
         CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS novel_amount
  FROM ({_PAIRS_SQL}) o WHERE rn = 1 GROUP BY 1, 2),
 c AS (
  SELECT nameorig, (step // 24) * 24 AS day_start_step, count(*) AS out_count FROM payments
  WHERE type IN ('TRANSFER', 'CASH_OUT') AND nameorig IS NOT NULL AND step IS NOT NULL GROUP BY 1, 2)
SELECT n.nameorig, n.day_start_step, n.novel_count, n.novel_amount, c.out_count
FROM n JOIN c ON n.nameorig = c.nameorig AND n.day_start_step = c.day_start_step
"""

_QUEUE_HITS_SQL = f"""
WITH q AS ({queueing.DAILY_QUEUE_SQL}),
     h AS (SELECT DISTINCT subject_entity_id, day_start_step FROM ({queueing.CASE_SIGNALS_SQL}) cs
           WHERE tx_rowid IN (SELECT tx_rowid FROM payments WHERE isfraud = 1))
SELECT q.*, h.subject_entity_id IS NOT NULL AS hit
FROM q LEFT JOIN h ON q.subject_entity_id = h.subject_entity_id AND q.day_start_step = h.day_start_step
"""

HIT_RATE_AT_K_SQL = f"""
SELECT day_start_step, count(*) AS queued_cases, count(*) FILTER (WHERE hit) AS hit_cases,
       (count(*) FILTER (WHERE hit)) / count(*) AS hit_rate
FROM ({_QUEUE_HITS_SQL}) qh GROUP BY 1
"""

PRECISION_AT_K_SQL = f"""
WITH r AS (SELECT day_rank AS k, count(*) AS c, count(*) FILTER (WHERE hit) AS h FROM ({_QUEUE_HITS_SQL}) qh GROUP BY 1)
SELECT k, CAST(sum(c) OVER (ORDER BY k) AS BIGINT) AS cases, CAST(sum(h) OVER (ORDER BY k) AS BIGINT) AS hits,
       CAST(sum(h) OVER (ORDER BY k) AS DOUBLE) / CAST(sum(c) OVER (ORDER BY k) AS DOUBLE) AS precision
FROM r
"""

CASE_THRESHOLD_SWEEP_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST({t} AS DOUBLE) AS min_large_amount, start_step AS day_start_step,
       count(*) FILTER (WHERE impossible_count >= 2 OR ((impossible_count >= 1 OR drain_count >= 2)
                                                       AND total_exact >= {t})) AS case_count
FROM ({rules.SIGNAL_ROLLUP_EXACT_SQL}) r GROUP BY start_step"""
    for t in ("50000", "100000", "200000", "500000", "1000000")
)

LARGE_AMOUNT_CALIBRATION_SQL = f"""
WITH r AS ({rules.SIGNAL_ROLLUP_EXACT_SQL}),
 d AS (SELECT start_step, count(*) FILTER (WHERE impossible_count >= 2) AS floor_count,
              count(*) FILTER (WHERE {rules.CASE_CONDITION_SQL}) AS default_count
       FROM r GROUP BY 1),
 cand AS (SELECT start_step, CAST(10000 AS DOUBLE) AS t FROM d
          UNION SELECT start_step, (floor(CAST(total_exact AS DOUBLE) / 10000) + 1) * 10000 FROM r),
 cnt AS (SELECT cand.start_step, cand.t,
                (SELECT count(*) FROM r WHERE r.start_step IS NOT DISTINCT FROM cand.start_step
                   AND (impossible_count >= 2 OR ((impossible_count >= 1 OR drain_count >= 2) AND total_exact >= cand.t)))
                  AS c
         FROM cand),
 best AS (SELECT start_step, min(t) FILTER (WHERE c <= 200) AS t FROM cnt GROUP BY 1)
SELECT d.start_step AS day_start_step, b.t AS threshold, coalesce(c.c, d.floor_count) AS case_count, d.default_count
FROM d
LEFT JOIN best b ON d.start_step IS NOT DISTINCT FROM b.start_step
LEFT JOIN cnt c ON c.start_step IS NOT DISTINCT FROM b.start_step AND c.t = b.t
"""

ACCOUNT_CASE_HISTORY_SQL = f"""
WITH c AS ({rules.BALANCE_CASES_SQL}), q AS ({queueing.DAILY_QUEUE_SQL})
SELECT c.subject_entity_id, count(*) AS case_days, count(q.day_rank) AS queued_days,
       min(c.start_step) AS first_day, max(c.start_step) AS last_day, CAST(sum(c.signal_count) AS BIGINT) AS total_signals
FROM c LEFT JOIN q ON c.subject_entity_id IS NOT DISTINCT FROM q.subject_entity_id
                  AND c.start_step IS NOT DISTINCT FROM q.day_start_step
GROUP BY 1
"""

RULE_OVERLAP_ACCOUNTS_SQL = f"""
WITH c AS ({rules.BALANCE_CASES_SQL}), a AS ({rules.VELOCITY_ALERTS_SQL}), q AS ({queueing.DAILY_QUEUE_SQL}),
 o AS (SELECT c.subject_entity_id, c.start_step AS day_start_step, count(*) AS velocity_buckets,
              max(a.out_tx_count) AS max_out_tx_count, any_value(c.signal_count) AS signal_count,
              any_value(c.total_amount) AS total_amount
       FROM c JOIN a ON a.subject_entity_id = c.subject_entity_id AND a.start_step BETWEEN c.start_step AND c.end_step
       WHERE c.subject_entity_id IS NOT NULL AND c.start_step IS NOT NULL
       GROUP BY 1, 2)
SELECT o.*, q.day_rank IS NOT NULL AS queued
FROM o LEFT JOIN q ON q.subject_entity_id = o.subject_entity_id AND q.day_start_step = o.day_start_step
"""


def on_time_payments(payments: DataFrame, grace_hours: int = 24) -> DataFrame:
    """Payments that landed within ``grace_hours`` after the end of their hour.

    Step ``s`` ends ``s`` hours after the step origin; rows without a step
    have no lag and count as not on time.
    """
    origin_us = int(STEP_ORIGIN.timestamp()) * 1_000_000
    lag_us = F.expr(f"unix_micros(loaded_at) - ({origin_us} + step * 3600000000)")
    return payments.where(lag_us <= F.lit(int(grace_hours) * 3_600_000_000))


def late_arrival_queue_impact(payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS,
                              grace_hours: int = 24) -> DataFrame:
    """Per day, how the queue built from all payments differs from one built without late payments.

    A queue built once each hour's payments are ``grace_hours`` old sees only
    the on-time rows; payments landing later can push cases into or out of
    a day's top ``k`` or move their rank.  ``late_entered``: queued with all
    payments but not without the late ones; ``late_dropped``: the reverse;
    ``rank_changed``: queued both ways at different ranks.
    """
    full = queueing.daily_queue(rules.balance_cases(rules.balance_signals(payments, params), params), params)
    timely = queueing.daily_queue(
        rules.balance_cases(rules.balance_signals(on_time_payments(payments, grace_hours), params), params), params
    )
    f = full.select("subject_entity_id", "day_start_step", F.col("day_rank").alias("_full_rank")).alias("f")
    t = timely.select("subject_entity_id", "day_start_step", F.col("day_rank").alias("_timely_rank")).alias("t")
    joined = f.join(
        t,
        F.col("f.subject_entity_id").eqNullSafe(F.col("t.subject_entity_id"))
        & F.col("f.day_start_step").eqNullSafe(F.col("t.day_start_step")),
        "full_outer",
    ).select(
        F.coalesce(F.col("f.day_start_step"), F.col("t.day_start_step")).alias("day_start_step"),
        F.col("f._full_rank").isNotNull().alias("_in_full"),
        F.col("t._timely_rank").isNotNull().alias("_in_timely"),
        (F.col("f._full_rank") != F.col("t._timely_rank")).alias("_moved"),
    )
    return joined.groupBy("day_start_step").agg(
        F.count_if("_in_full").alias("full_queued"),
        F.count_if("_in_timely").alias("on_time_queued"),
        F.count_if(F.col("_in_full") & ~F.col("_in_timely")).alias("late_entered"),
        F.count_if(~F.col("_in_full") & F.col("_in_timely")).alias("late_dropped"),
        F.count_if(F.coalesce("_moved", F.lit(False))).alias("rank_changed"),
    )


# Payments landing at most 24 hours after the end of their hour, as a DuckDB statement.
ON_TIME_PAYMENTS_SQL = """
SELECT * FROM payments
WHERE epoch_us(loaded_at) - (epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00') + step * 3600000000) <= 86400000000
"""

# The daily queue statement over the on-time payments instead of all payments.
_ON_TIME_QUEUE_SQL = queueing.DAILY_QUEUE_SQL.replace("FROM payments", "FROM on_time_payments")

LATE_ARRIVAL_QUEUE_IMPACT_SQL = f"""
WITH on_time_payments AS ({ON_TIME_PAYMENTS_SQL}),
     f AS ({queueing.DAILY_QUEUE_SQL}),
     t AS ({_ON_TIME_QUEUE_SQL}),
     j AS (SELECT coalesce(f.day_start_step, t.day_start_step) AS day_start_step, f.day_rank AS fr, t.day_rank AS tr
           FROM f FULL OUTER JOIN t ON f.subject_entity_id IS NOT DISTINCT FROM t.subject_entity_id
                                   AND f.day_start_step IS NOT DISTINCT FROM t.day_start_step)
SELECT day_start_step, count(fr) AS full_queued, count(tr) AS on_time_queued,
       count(*) FILTER (WHERE fr IS NOT NULL AND tr IS NULL) AS late_entered,
       count(*) FILTER (WHERE fr IS NULL AND tr IS NOT NULL) AS late_dropped,
       count(*) FILTER (WHERE fr <> tr) AS rank_changed
FROM j GROUP BY 1
"""

NOVELTY_CASES_SQL = f"""
SELECT nameorig AS subject_entity_id, day_start_step, novel_count, novel_amount, out_count,
       CAST(novel_count AS DOUBLE) / CAST(out_count AS DOUBLE) AS novel_share
FROM ({NOVEL_COUNTERPARTY_DAYS_SQL}) d
WHERE novel_count >= 3 AND novel_amount >= 200000
"""
