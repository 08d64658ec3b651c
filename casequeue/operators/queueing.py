"""From cases to the daily review queue, and from the queue to its evidence.

The queue keeps each day's top ``k`` cases in review order.  ``row_number``
filtered at ``k`` is planned as a ``WindowGroupLimit`` on both sides of the
shuffle, so each task sends at most ``k`` rows per day however many cases a
day has.  Queued cases, at most ``k`` per day, then meet their signals in
:mod:`casequeue.operators.case_rows`, which spreads even a single busy
account-day over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casequeue import schemas
from casequeue.config import (
    DEFAULT_PARAMS,
    DRAINS_BALANCE,
    IMPOSSIBLE_OLD_BALANCE,
    REASON_TEXT_DRAINS,
    REASON_TEXT_IMPOSSIBLE,
    ReviewParams,
)
from casequeue.functions import day_rank_order, primary_reason_text, priority_score
from casequeue.operators import rules
from casequeue.operators.case_rows import KEYS, SLICE, first_rows, matched_rows, slice_of
from casequeue.operators.positions import positions


def with_priority(cases: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    return cases.withColumn(
        "priority_score",
        priority_score(
            "impossible_count", "total_amount", "signal_count", params.impossible_bonus, params.signal_weight
        ),
    )


def priority_scores(cases: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Each case's displayed severity score."""
    return with_priority(cases, params).select(
        "subject_entity_id", F.col("start_step").alias("day_start_step"), "priority_score"
    )


def case_day_ranks(cases: DataFrame) -> DataFrame:
    """Every case's rank within its day in review order, before any cut.

    Numbered by :func:`positions`, so a day with many cases is ranked by many
    tasks rather than one.
    """
    ranked = positions(
        cases.select("subject_entity_id", "start_step", "impossible_count", "total_amount", "signal_count"),
        order_by=day_rank_order(),
        group_by=["start_step"],
        name="day_rank",
    )
    return ranked.select("subject_entity_id", F.col("start_step").alias("day_start_step"), "day_rank")


def daily_queue(cases: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """The daily review queue: each day's first ``k`` cases in review order, with score and rank.

    Review order is impossible cases first, then total amount, then signal
    count, all descending, then account ascending with NULL first; the score
    is shown but does not decide the rank.
    """
    w = Window.partitionBy("start_step").orderBy(*day_rank_order())
    ranked = with_priority(cases, params).withColumn("day_rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("day_rank") <= params.k).select(
        "subject_entity_id",
        F.col("start_step").alias("day_start_step"),
        F.col("end_step").alias("day_end_step"),
        "signal_count",
        "total_amount",
        "impossible_count",
        "drain_count",
        "priority_score",
        "day_rank",
    )


def reason_texts(queue: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """The plain-language reason sentence of each queued case."""
    return queue.select(
        "subject_entity_id",
        "day_start_step",
        primary_reason_text("impossible_count", "drain_count", params.min_drains).alias("primary_reason_text"),
    )


def _with_slice(queue: DataFrame, signals: DataFrame, params: ReviewParams) -> DataFrame:
    columns = ["tx_rowid", "step", "amount", "reason_code"]
    found = matched_rows(queue.select(*KEYS), signals, "subject_entity_id", columns, params)
    return found.select(*[f"w.{c}" for c in KEYS], *[f"r.{c}" for c in columns], *slice_of(found))


def case_signals(queue: DataFrame, signals: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per (queued case, signal inside its day window); NULL accounts and NULL days match nothing."""
    return _with_slice(queue, signals, params).drop(SLICE)


def case_max_signals(queue: DataFrame, signals: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """For each queued case, every signal tied at its largest amount."""
    found = _with_slice(queue, signals, params).where("amount IS NOT NULL")
    return first_rows(found, [F.col("amount").desc()], 1, ties=True).select(*KEYS, F.col("amount").alias("max_amount"), "tx_rowid")


def _evidence_order() -> list[Column]:
    return [F.col("amount").desc(), F.col("tx_rowid").asc()]


def case_evidence_choice(queue: DataFrame, signals: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """One evidence signal per queued case: the largest amount, then the lowest row id."""
    chosen = first_rows(_with_slice(queue, signals, params), _evidence_order(), 1)
    return chosen.select(*KEYS, F.col("tx_rowid").alias("chosen_tx_rowid"))


def enriched_queue(queue: DataFrame, signals: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Each queued case with one evidence payment and its reason sentence.

    The evidence is the case's first signal by amount descending, then row id
    ascending.  Cases without a signal (NULL account or day) drop out.
    """
    evidence = ["step", "type", "amount", "namedest", "reason_code", "drain_ratio"]
    found = matched_rows(queue, signals, "subject_entity_id", ["tx_rowid", *evidence], params)
    rows = found.select("w", "r", *[f"w.{c}" for c in KEYS], "r.amount", "r.tx_rowid", *slice_of(found))
    return first_rows(rows, _evidence_order(), 1).select("w.*", "r").select(
        *KEYS, "day_end_step", "day_rank", "priority_score", "signal_count", "total_amount", "impossible_count", "drain_count",
        *[F.col(f"r.{c}").alias(f"evidence_{c}") for c in evidence],
        primary_reason_text("impossible_count", "drain_count", params.min_drains).alias("primary_reason_text"),
    )


def queued_cases_without_signals(
    queue: DataFrame, signals: DataFrame, params: ReviewParams = DEFAULT_PARAMS
) -> DataFrame:
    """Queued cases that no signal can be traced to; with consistent input only NULL-key cases.

    The cases that do have signals come from the same match as the evidence,
    so the anti-join runs between two queue-sized tables.
    """
    traced = case_signals(queue, signals, params).select("subject_entity_id", "day_start_step").distinct()
    return queue.join(traced, ["subject_entity_id", "day_start_step"], "left_anti").select(
        "subject_entity_id", "day_start_step", "day_rank"
    )


def evidence_reason_disagreement(enriched: DataFrame) -> DataFrame:
    """Enriched cases whose evidence shows another reason than the case's sentence names."""
    named = (
        F.when(F.col("primary_reason_text") == REASON_TEXT_IMPOSSIBLE, F.lit(IMPOSSIBLE_OLD_BALANCE))
        .when(F.col("primary_reason_text") == REASON_TEXT_DRAINS, F.lit(DRAINS_BALANCE))
    )
    return enriched.where(
        named.isNull() | (F.col("evidence_reason_code") != named) | F.col("evidence_reason_code").isNull()
    ).select("subject_entity_id", "day_start_step", "evidence_reason_code", "primary_reason_text")


# DuckDB statements stating the same results over ``payments``.

PRIORITY_SCORES_SQL = f"""
SELECT subject_entity_id, start_step AS day_start_step,
       ((CASE WHEN impossible_count >= 1 THEN 1000000000.0 ELSE 0.0 END) + total_amount) + 1000.0 * signal_count
         AS priority_score
FROM ({rules.BALANCE_CASES_SQL}) c
"""

CASE_DAY_RANKS_SQL = f"""
SELECT subject_entity_id, start_step AS day_start_step,
       row_number() OVER (PARTITION BY start_step ORDER BY (impossible_count >= 1) DESC, total_amount DESC,
                          signal_count DESC, subject_entity_id ASC NULLS FIRST) AS day_rank
FROM ({rules.BALANCE_CASES_SQL}) c
"""

DAILY_QUEUE_SQL = f"""
SELECT * FROM (
  SELECT subject_entity_id, start_step AS day_start_step, end_step AS day_end_step, signal_count, total_amount,
         impossible_count, drain_count,
         ((CASE WHEN impossible_count >= 1 THEN 1000000000.0 ELSE 0.0 END) + total_amount) + 1000.0 * signal_count
           AS priority_score,
         row_number() OVER (PARTITION BY start_step ORDER BY (impossible_count >= 1) DESC, total_amount DESC,
                            signal_count DESC, subject_entity_id ASC NULLS FIRST) AS day_rank
  FROM ({rules.BALANCE_CASES_SQL}) c
) q WHERE day_rank <= 200
"""

REASON_TEXT_CASE_SQL = """CASE WHEN impossible_count >= 1
       THEN 'Outgoing TRANSFER/CASH_OUT when old balance was 0 (balance inconsistency)'
     WHEN drain_count >= 2 THEN 'Multiple outgoing transactions drained most of the available balance'
     ELSE 'Balance anomaly' END"""

REASON_TEXTS_SQL = f"""
SELECT subject_entity_id, day_start_step, {REASON_TEXT_CASE_SQL} AS primary_reason_text
FROM ({DAILY_QUEUE_SQL}) q
"""

CASE_SIGNALS_SQL = f"""
SELECT q.subject_entity_id, q.day_start_step, s.tx_rowid, s.step, s.amount, s.reason_code
FROM ({DAILY_QUEUE_SQL}) q
JOIN ({rules.BALANCE_SIGNALS_SQL}) s
  ON s.subject_entity_id = q.subject_entity_id AND s.step BETWEEN q.day_start_step AND q.day_end_step
"""

CASE_MAX_SIGNALS_SQL = f"""
WITH cs AS ({CASE_SIGNALS_SQL}),
     m AS (SELECT subject_entity_id, day_start_step, max(amount) AS max_amount FROM cs GROUP BY 1, 2)
SELECT cs.subject_entity_id, cs.day_start_step, m.max_amount, cs.tx_rowid
FROM cs JOIN m ON cs.subject_entity_id = m.subject_entity_id AND cs.day_start_step = m.day_start_step
WHERE cs.amount = m.max_amount
"""

# The evidence of a case is its first signal by falling amount, then by row id.
CASE_EVIDENCE_CHOICE_SQL = f"""
SELECT subject_entity_id, day_start_step, tx_rowid AS chosen_tx_rowid
FROM ({CASE_SIGNALS_SQL}) found
WHERE amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject_entity_id, day_start_step ORDER BY amount DESC, tx_rowid) = 1
"""

ENRICHED_QUEUE_SQL = f"""
SELECT queued.subject_entity_id, day_start_step, day_end_step, day_rank, priority_score, signal_count, total_amount,
       impossible_count, drain_count, signal.step AS evidence_step, signal.type AS evidence_type, signal.amount AS evidence_amount,
       signal.namedest AS evidence_namedest, signal.reason_code AS evidence_reason_code,
       signal.drain_ratio AS evidence_drain_ratio, {REASON_TEXT_CASE_SQL} AS primary_reason_text
FROM ({DAILY_QUEUE_SQL}) queued
JOIN ({rules.BALANCE_SIGNALS_SQL}) signal
  ON signal.subject_entity_id = queued.subject_entity_id
 AND signal.step BETWEEN queued.day_start_step AND queued.day_end_step
WHERE signal.amount IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY queued.subject_entity_id, queued.day_start_step ORDER BY signal.amount DESC, signal.tx_rowid) = 1
"""

QUEUED_CASES_WITHOUT_SIGNALS_SQL = f"""
SELECT q.subject_entity_id, q.day_start_step, q.day_rank
FROM ({DAILY_QUEUE_SQL}) q
WHERE NOT EXISTS (
  SELECT 1 FROM ({rules.BALANCE_SIGNALS_SQL}) s
  WHERE s.subject_entity_id = q.subject_entity_id AND s.step BETWEEN q.day_start_step AND q.day_end_step)
"""

EVIDENCE_REASON_DISAGREEMENT_SQL = f"""
SELECT subject_entity_id, day_start_step, evidence_reason_code, primary_reason_text
FROM ({ENRICHED_QUEUE_SQL}) e
WHERE evidence_reason_code IS DISTINCT FROM (
  CASE primary_reason_text
    WHEN 'Outgoing TRANSFER/CASH_OUT when old balance was 0 (balance inconsistency)' THEN 'IMPOSSIBLE_OLD_BALANCE'
    WHEN 'Multiple outgoing transactions drained most of the available balance' THEN 'DRAINS_BALANCE' END)
"""
