"""Invariants that hold on any input: counts add up, ranks are dense, one enriched row per traceable case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casequeue.operators import queueing, rules
from casequeue.sources.payments import read_payments


@pytest.fixture(scope="module", params=["sf001", "odd"])
def chain(request, spark):
    payments = read_payments(spark, request.getfixturevalue(request.param))
    signals = rules.balance_signals(payments)
    cases = rules.balance_cases(signals)
    queue = queueing.daily_queue(cases)
    return payments, signals, cases, queue


def test_reason_counts_add_up(chain):
    _p, signals, cases, _q = chain
    rollup = rules.signal_day_rollup(signals)
    assert rollup.where("signal_count <> impossible_count + drain_count").count() == 0
    assert rollup.agg(F.sum("signal_count")).first()[0] == signals.count()
    assert cases.where("signal_count <> impossible_count + drain_count").count() == 0


def test_ranks_are_dense_and_capped(chain):
    *_rest, queue = chain
    per_day = queue.groupBy("day_start_step").agg(
        F.count(F.lit(1)).alias("n"), F.min("day_rank").alias("lo"), F.max("day_rank").alias("hi"),
        F.count_distinct("day_rank").alias("distinct_ranks"),
    )
    assert per_day.where("lo <> 1 OR hi <> n OR distinct_ranks <> n OR n > 200").count() == 0


def test_queue_is_a_subset_of_cases(chain):
    _p, _s, cases, queue = chain
    keys = cases.select("subject_entity_id", F.col("start_step").alias("day_start_step"))
    missing = queue.join(keys, queue["subject_entity_id"].eqNullSafe(keys["subject_entity_id"])
                         & queue["day_start_step"].eqNullSafe(keys["day_start_step"]), "left_anti")
    assert missing.count() == 0


def test_one_enriched_row_per_traceable_case(chain):
    _p, signals, _c, queue = chain
    enriched = queueing.enriched_queue(queue, signals)
    traceable = queue.count() - queueing.queued_cases_without_signals(queue, signals).count()
    assert enriched.count() == traceable
    assert enriched.where("subject_entity_id IS NULL OR day_start_step IS NULL").count() == 0
    assert enriched.groupBy("subject_entity_id", "day_start_step").count().where("count > 1").count() == 0


def test_signals_are_outgoing_payments(chain):
    payments, signals, *_rest = chain
    outgoing = rules.outgoing_payments(payments).select("tx_rowid")
    assert signals.join(outgoing, "tx_rowid", "left_anti").count() == 0
    assert signals.where("drain_ratio < 0.9 OR (reason_code = 'IMPOSSIBLE_OLD_BALANCE' AND drain_ratio IS NOT NULL)"
                         ).count() == 0
