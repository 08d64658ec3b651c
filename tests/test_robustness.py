"""Results do not depend on the physical plan: no broadcasts, other shuffle widths, shuffled input."""

from __future__ import annotations

import contextlib

import pytest

from casequeue.operators import analytics, investigate, queueing, rules
from casequeue.sources.payments import read_payments, read_review_requests

from row_checks import assert_same_rows


@contextlib.contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _chain(payments):
    signals = rules.balance_signals(payments)
    cases = rules.balance_cases(signals)
    queue = queueing.daily_queue(cases)
    return signals, cases, queue


BUILDERS = {
    "daily_queue": (lambda p, r: _chain(p)[2], queueing.DAILY_QUEUE_SQL),
    "enriched_queue": (lambda p, r: queueing.enriched_queue(_chain(p)[2], _chain(p)[0]), queueing.ENRICHED_QUEUE_SQL),
    "case_day_ranks": (lambda p, r: queueing.case_day_ranks(_chain(p)[1]), queueing.CASE_DAY_RANKS_SQL),
    "investigate_batch_context": (
        lambda p, r: investigate.batch_context(
            investigate.batch_cases(_chain(p)[2], investigate.requested_keys(r)), p),
        investigate.INVESTIGATE_BATCH_CONTEXT_SQL),
    "large_amount_calibration": (
        lambda p, r: analytics.large_amount_calibration(rules.signal_rollup_exact(rules.balance_signals(p))),
        analytics.LARGE_AMOUNT_CALIBRATION_SQL),
    "hit_rate_at_k": (lambda p, r: analytics.hit_rate_at_k(_chain(p)[2], _chain(p)[0], p), analytics.HIT_RATE_AT_K_SQL),
}


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_without_broadcasts_or_adaptive_plans(spark, odd, name):
    build, sql = BUILDERS[name]
    with settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                            "spark.sql.shuffle.partitions": "3"}):
        df = build(read_payments(spark, odd), read_review_requests(spark, odd))
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(df, sql, odd)


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_shuffled_input_partitions(spark, sf001, name):
    build, sql = BUILDERS[name]
    payments = read_payments(spark, sf001).repartition(11)
    assert_same_rows(build(payments, read_review_requests(spark, sf001).repartition(3)), sql, sf001)
