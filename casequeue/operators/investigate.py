"""Investigator drill-down, for one case or for a whole batch of requests.

Everything is keyed by a DataFrame of ``(subject_entity_id, day_start_step)``
keys, so one job answers any number of requests: the queue acts as a gate
(a left-semi join, so a key outside the queue yields nothing), and the
evidence and context lists are the first rows of each case, found by
:mod:`casequeue.operators.case_rows` so that a busy account-day is spread over
tasks.  A single case is just a one-row key table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casequeue.config import DEFAULT_PARAMS, IMPOSSIBLE_OLD_BALANCE, ReviewParams
from casequeue.functions import is_outgoing, nan_to_null, strip_blanks
from casequeue.operators import queueing as _queueing
from casequeue.operators import rules as _rules
from casequeue.operators.case_rows import KEYS, first_rows, matched_rows, slice_of

EVIDENCE_COLUMNS = [
    "tx_rowid", "step", "type", "amount", "namedest", "oldbalanceorg", "newbalanceorig", "reason_code", "drain_ratio",
]
CONTEXT_COLUMNS = [
    "tx_rowid", "step", "type", "amount", "nameorig", "namedest", "oldbalanceorg", "newbalanceorig",
]


def case_keys(spark: SparkSession, subject: str | None, day_start: int | None) -> DataFrame:
    """A one-row key table from an investigator's input; the account is stripped of surrounding blanks."""
    schema = T.StructType([T.StructField("subject_entity_id", T.StringType()), T.StructField("day_start_step", T.LongType())])
    return spark.createDataFrame([(subject, day_start)], schema).select(
        strip_blanks("subject_entity_id").alias("subject_entity_id"), "day_start_step"
    )


def typed_case_key(spark: SparkSession, subject: str, day_start: str) -> DataFrame:
    """The key table of one case typed as text; raises ``ValueError`` if the day is not a whole number."""
    return case_keys(spark, subject, int(day_start.strip()))


def requested_keys(requests: DataFrame) -> DataFrame:
    """Distinct case keys named by review requests; NULL keys are dropped since they match nothing."""
    return (
        requests.select(strip_blanks("subject_entity_id").alias("subject_entity_id"), "day_start_step")
        .where(F.col("subject_entity_id").isNotNull() & F.col("day_start_step").isNotNull())
        .distinct()
    )


def batch_cases(queue: DataFrame, keys: DataFrame) -> DataFrame:
    """The queued cases whose key is asked for; every other key adds nothing."""
    return queue.join(keys.select(*KEYS).distinct(), KEYS, "left_semi")


def _listed(cases: DataFrame, rows: DataFrame, account: str, columns: list[str], params: ReviewParams) -> DataFrame:
    found = matched_rows(cases.select(*KEYS), rows, account, columns, params)
    return found.selectExpr(*[f"w.{c} AS {c}" for c in KEYS], *[f"r.{c} AS {c}" for c in columns], *slice_of(found))


def batch_evidence(
    cases: DataFrame, signals: DataFrame, params: ReviewParams = DEFAULT_PARAMS, limit: int | None = None
) -> DataFrame:
    """Each case's signals in its day window, impossible ones first, then by amount, first ``limit`` rows."""
    limit = params.evidence_limit if limit is None else limit
    order = [
        F.when(F.col("reason_code") == IMPOSSIBLE_OLD_BALANCE, 0).otherwise(1),
        F.col("amount").desc_nulls_last(),
        F.col("tx_rowid").asc(),
    ]
    found = _listed(cases, signals, "subject_entity_id", EVIDENCE_COLUMNS, params)
    return first_rows(found, order, limit).select(*KEYS, "position", *EVIDENCE_COLUMNS)


def batch_context(
    cases: DataFrame, payments: DataFrame, params: ReviewParams = DEFAULT_PARAMS, limit: int | None = None
) -> DataFrame:
    """Each case's largest outgoing payments in its day window, flagged or not, first ``limit`` rows.

    NaN amounts are shown as NULL and sort last with the NULLs.
    """
    limit = params.context_limit if limit is None else limit
    out = payments.where(is_outgoing("type", params.outgoing_types)).select(
        "tx_rowid", "step", "type", nan_to_null("amount").alias("amount"), "nameorig", "namedest",
        "oldbalanceorg", "newbalanceorig",
    )
    order = [F.col("amount").desc_nulls_last(), F.col("tx_rowid").asc()]
    found = _listed(cases, out, "nameorig", CONTEXT_COLUMNS, params)
    return first_rows(found, order, limit).select(*KEYS, "position", *CONTEXT_COLUMNS)


def case_lookup(queue: DataFrame, keys: DataFrame) -> DataFrame:
    """The queued case for a key, or no row."""
    return batch_cases(queue, keys)


def case_evidence(queue: DataFrame, signals: DataFrame, keys: DataFrame, params: ReviewParams = DEFAULT_PARAMS,
                  limit: int | None = None) -> DataFrame:
    """Evidence signals of one queued case; empty if the key is not queued."""
    return batch_evidence(batch_cases(queue, keys), signals, params, limit).drop(*KEYS)


def case_context(queue: DataFrame, payments: DataFrame, keys: DataFrame, params: ReviewParams = DEFAULT_PARAMS,
                 limit: int | None = None) -> DataFrame:
    """Largest outgoing payments of one queued case's day; empty if the key is not queued."""
    return batch_context(batch_cases(queue, keys), payments, params, limit).drop(*KEYS)


def case_report(cases: DataFrame, signals: DataFrame, payments: DataFrame,
                params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Queued cases with their evidence signals and largest outgoing payments, one row per payment and section.

    A payment can be in both sections; no queued case gives no rows.
    """
    evidence = batch_evidence(cases, signals, params).selectExpr("'EVIDENCE' AS section", "*")
    context = batch_context(cases, payments, params).drop("nameorig").selectExpr(
        "'CONTEXT' AS section", "*", "CAST(NULL AS STRING) AS reason_code", "CAST(NULL AS DOUBLE) AS drain_ratio")
    listed = evidence.unionByName(context).join(cases.select(*KEYS, "day_rank", "priority_score"), KEYS)
    return listed.select("section", "position", *KEYS, "day_rank", "priority_score", *EVIDENCE_COLUMNS)


def account_window(payments: DataFrame, keys: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """All payments of an account inside a day window, any type, with no queue gate.

    The window need not start on a day boundary.
    """
    return matched_rows(keys.select(*KEYS), payments, "nameorig", CONTEXT_COLUMNS, params).select(*[f"r.{c}" for c in CONTEXT_COLUMNS])


def review_request_resolution(requests: DataFrame, queue: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """For each request, whether it names a queued case and, if not, why.

    ``MISSING_KEY`` for a missing account or day, ``QUEUED`` with its rank,
    ``NOT_DAY_START`` for a day that is not a bucket start, else ``NOT_QUEUED``.
    """
    r = requests.select(
        "request_id", strip_blanks("subject_entity_id").alias("subject_key"), "day_start_step"
    ).alias("r")
    q = queue.select("subject_entity_id", "day_start_step", "day_rank").alias("q")
    joined = r.join(
        q,
        (F.col("r.subject_key") == F.col("q.subject_entity_id")) & (F.col("r.day_start_step") == F.col("q.day_start_step")),
        "left",
    )
    status = (
        F.when(F.col("r.subject_key").isNull() | (F.col("r.subject_key") == "") | F.col("r.day_start_step").isNull(),
               F.lit("MISSING_KEY"))
        .when(F.col("q.day_rank").isNotNull(), F.lit("QUEUED"))
        .when(F.col("r.day_start_step") % params.day_hours != 0, F.lit("NOT_DAY_START"))
        .otherwise(F.lit("NOT_QUEUED"))
    )
    return joined.select(
        F.col("r.request_id").alias("request_id"),
        F.col("r.subject_key").alias("subject_key"),
        F.col("r.day_start_step").alias("day_start_step"),
        status.alias("status"),
        F.when(status == "QUEUED", F.col("q.day_rank")).cast("long").alias("day_rank"),
    )


def request_drilldown_counts(resolution: DataFrame, evidence: DataFrame, context: DataFrame) -> DataFrame:
    """Resolution rows with the number of evidence and context rows delivered for each request's case."""
    ev = evidence.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("evidence_rows"))
    cx = context.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("context_rows"))
    r = resolution.alias("r")
    joined = (
        r.join(ev.alias("e"), (F.col("r.subject_key") == F.col("e.subject_entity_id"))
               & (F.col("r.day_start_step") == F.col("e.day_start_step")), "left")
        .join(cx.alias("x"), (F.col("r.subject_key") == F.col("x.subject_entity_id"))
              & (F.col("r.day_start_step") == F.col("x.day_start_step")), "left")
    )
    queued = F.col("r.status") == "QUEUED"
    return joined.select(
        "r.request_id", "r.subject_key", "r.day_start_step", "r.status", "r.day_rank",
        F.when(queued, F.coalesce(F.col("e.evidence_rows"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("evidence_rows"),
        F.when(queued, F.coalesce(F.col("x.context_rows"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("context_rows"),
    )


def analyst_request_summary(requests: DataFrame, queue: DataFrame, params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Per analyst: how many requests they made, for how many distinct cases, and how the requests resolved.

    Statuses are those of :func:`review_request_resolution`; ``distinct_cases``
    counts distinct (stripped account, day) keys among requests with both.
    """
    resolved = review_request_resolution(requests, queue, params).alias("s")
    r = requests.select("request_id", "analyst", "requested_at").alias("r")
    joined = r.join(resolved, F.col("r.request_id") == F.col("s.request_id"), "inner")
    keyed = F.when(F.col("s.status") != "MISSING_KEY", F.concat_ws("\x1f", F.col("s.subject_key"),
                                                                      F.col("s.day_start_step").cast("string")))
    return joined.groupBy(F.col("r.analyst").alias("analyst")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(keyed).alias("distinct_cases"),
        F.count_if(F.col("s.status") == "QUEUED").alias("queued"),
        F.count_if(F.col("s.status") == "NOT_QUEUED").alias("not_queued"),
        F.count_if(F.col("s.status") == "NOT_DAY_START").alias("not_day_start"),
        F.count_if(F.col("s.status") == "MISSING_KEY").alias("missing_key"),
        F.min("r.requested_at").alias("first_request_at"),
        F.max("r.requested_at").alias("last_request_at"),
    )


# DuckDB statements stating the same results over ``payments`` and ``review_requests``.
# The single-case statements use the rank-1 case of day 24 as the investigator's choice.

_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

FIRST_CASE_OF_DAY_24_SQL = f"""
SELECT subject_entity_id, day_start_step FROM ({_queueing.DAILY_QUEUE_SQL}) q0
WHERE day_start_step = 24 AND day_rank = 1
"""

CASE_LOOKUP_SQL = f"""
WITH q AS ({_queueing.DAILY_QUEUE_SQL}), k AS ({FIRST_CASE_OF_DAY_24_SQL})
SELECT q.* FROM q JOIN k ON q.subject_entity_id = k.subject_entity_id AND q.day_start_step = k.day_start_step
"""

ACCOUNT_WINDOW_SQL = f"""
WITH k AS ({FIRST_CASE_OF_DAY_24_SQL})
SELECT p.tx_rowid, p.step, p.type, p.amount, p.nameorig, p.namedest, p.oldbalanceorg, p.newbalanceorig
FROM payments p JOIN k ON p.nameorig = k.subject_entity_id AND p.step BETWEEN k.day_start_step AND k.day_start_step + 23
"""

_EVIDENCE_ORDER = "CASE WHEN s.reason_code = 'IMPOSSIBLE_OLD_BALANCE' THEN 0 ELSE 1 END, s.amount DESC, s.tx_rowid"

CASE_EVIDENCE_SQL = f"""
WITH k AS ({FIRST_CASE_OF_DAY_24_SQL}), s AS ({_rules.BALANCE_SIGNALS_SQL})
SELECT row_number() OVER (ORDER BY {_EVIDENCE_ORDER}) AS position,
       s.tx_rowid, s.step, s.type, s.amount, s.namedest, s.oldbalanceorg, s.newbalanceorig, s.reason_code, s.drain_ratio
FROM s JOIN k ON s.subject_entity_id = k.subject_entity_id AND s.step BETWEEN k.day_start_step AND k.day_start_step + 23
QUALIFY position <= 30
"""

_CONTEXT_ROWS = """
SELECT tx_rowid, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameorig, namedest,
       oldbalanceorg, newbalanceorig
FROM payments WHERE type IN ('TRANSFER', 'CASH_OUT')
"""

CASE_CONTEXT_SQL = f"""
WITH k AS ({FIRST_CASE_OF_DAY_24_SQL}), p AS ({_CONTEXT_ROWS})
SELECT row_number() OVER (ORDER BY p.amount DESC NULLS LAST, p.tx_rowid) AS position,
       p.tx_rowid, p.step, p.type, p.amount, p.nameorig, p.namedest, p.oldbalanceorg, p.newbalanceorig
FROM p JOIN k ON p.nameorig = k.subject_entity_id AND p.step BETWEEN k.day_start_step AND k.day_start_step + 23
QUALIFY position <= 20
"""

REQUESTED_KEYS_SQL = f"""
SELECT DISTINCT {_STRIP.format(c='subject_entity_id')} AS subject_entity_id, day_start_step FROM review_requests
WHERE subject_entity_id IS NOT NULL AND day_start_step IS NOT NULL
"""

INVESTIGATE_BATCH_CASES_SQL = f"""
WITH q AS ({_queueing.DAILY_QUEUE_SQL}), rk AS ({REQUESTED_KEYS_SQL})
SELECT q.* FROM q
WHERE EXISTS (SELECT 1 FROM rk WHERE rk.subject_entity_id = q.subject_entity_id AND rk.day_start_step = q.day_start_step)
"""

INVESTIGATE_BATCH_EVIDENCE_SQL = f"""
WITH k AS ({INVESTIGATE_BATCH_CASES_SQL}), s AS ({_rules.BALANCE_SIGNALS_SQL})
SELECT k.subject_entity_id, k.day_start_step,
       row_number() OVER (PARTITION BY k.subject_entity_id, k.day_start_step ORDER BY {_EVIDENCE_ORDER}) AS position,
       s.tx_rowid, s.step, s.type, s.amount, s.namedest, s.oldbalanceorg, s.newbalanceorig, s.reason_code, s.drain_ratio
FROM s JOIN k ON s.subject_entity_id = k.subject_entity_id AND s.step BETWEEN k.day_start_step AND k.day_start_step + 23
QUALIFY position <= 30
"""

INVESTIGATE_BATCH_CONTEXT_SQL = f"""
WITH k AS ({INVESTIGATE_BATCH_CASES_SQL}), p AS ({_CONTEXT_ROWS})
SELECT k.subject_entity_id, k.day_start_step,
       row_number() OVER (PARTITION BY k.subject_entity_id, k.day_start_step
                          ORDER BY p.amount DESC NULLS LAST, p.tx_rowid) AS position,
       p.tx_rowid, p.step, p.type, p.amount, p.nameorig, p.namedest, p.oldbalanceorg, p.newbalanceorig
FROM p JOIN k ON p.nameorig = k.subject_entity_id AND p.step BETWEEN k.day_start_step AND k.day_start_step + 23
QUALIFY position <= 20
"""

REVIEW_REQUEST_RESOLUTION_SQL = f"""
WITH q AS ({_queueing.DAILY_QUEUE_SQL}),
     r AS (SELECT request_id, {_STRIP.format(c='subject_entity_id')} AS subject_key, day_start_step FROM review_requests),
     j AS (
       SELECT r.request_id, r.subject_key, r.day_start_step,
              CASE WHEN r.subject_key IS NULL OR r.subject_key = '' OR r.day_start_step IS NULL THEN 'MISSING_KEY'
                   WHEN q.day_rank IS NOT NULL THEN 'QUEUED'
                   WHEN r.day_start_step % 24 <> 0 THEN 'NOT_DAY_START'
                   ELSE 'NOT_QUEUED' END AS status,
              q.day_rank AS rank0
       FROM r LEFT JOIN q ON q.subject_entity_id = r.subject_key AND q.day_start_step = r.day_start_step)
SELECT request_id, subject_key, day_start_step, status, CASE WHEN status = 'QUEUED' THEN rank0 END AS day_rank FROM j
"""

INVESTIGATE_REQUESTS_JOB_SQL = f"""
WITH res AS ({REVIEW_REQUEST_RESOLUTION_SQL}),
     ev AS (SELECT subject_entity_id, day_start_step, count(*) AS n FROM ({INVESTIGATE_BATCH_EVIDENCE_SQL}) e GROUP BY 1, 2),
     cx AS (SELECT subject_entity_id, day_start_step, count(*) AS n FROM ({INVESTIGATE_BATCH_CONTEXT_SQL}) c GROUP BY 1, 2)
SELECT res.request_id, res.subject_key, res.day_start_step, res.status, res.day_rank,
       CASE WHEN res.status = 'QUEUED' THEN coalesce(ev.n, 0) ELSE 0 END AS evidence_rows,
       CASE WHEN res.status = 'QUEUED' THEN coalesce(cx.n, 0) ELSE 0 END AS context_rows
FROM res
LEFT JOIN ev ON ev.subject_entity_id = res.subject_key AND ev.day_start_step = res.day_start_step
LEFT JOIN cx ON cx.subject_entity_id = res.subject_key AND cx.day_start_step = res.day_start_step
"""

ANALYST_REQUEST_SUMMARY_SQL = f"""
WITH res AS ({REVIEW_REQUEST_RESOLUTION_SQL})
SELECT r.analyst, count(*) AS requests,
       count(DISTINCT CASE WHEN res.status <> 'MISSING_KEY' THEN (res.subject_key, res.day_start_step) END)
         AS distinct_cases,
       count(*) FILTER (WHERE res.status = 'QUEUED') AS queued,
       count(*) FILTER (WHERE res.status = 'NOT_QUEUED') AS not_queued,
       count(*) FILTER (WHERE res.status = 'NOT_DAY_START') AS not_day_start,
       count(*) FILTER (WHERE res.status = 'MISSING_KEY') AS missing_key,
       min(r.requested_at) AS first_request_at, max(r.requested_at) AS last_request_at
FROM review_requests r JOIN res ON res.request_id = r.request_id
GROUP BY r.analyst
"""
