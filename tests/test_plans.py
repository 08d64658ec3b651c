"""Plan shape: work stays in the JVM, filters reach the scan, top-k is cut before the shuffle."""

from __future__ import annotations

import pytest

from casequeue import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", [
    "balance_signals", "balance_cases", "daily_queue", "enriched_queue", "velocity_alerts",
    "investigate_batch_evidence", "investigate_batch_context", "review_request_resolution",
    "counterparty_novelty", "feed_quarantine", "large_amount_calibration", "approx_daily_active_accounts",
])
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_type_filter_reaches_the_scan(spark, sf001):
    plan = _plan(queries.balance_signals(spark, sf001))
    assert "PushedFilters: [In(type, [CASH_OUT,TRANSFER])" in plan
    assert "ReadSchema: struct<tx_rowid:bigint,step:bigint,type:string,amount:double,nameorig:string" in plan
    assert "isfraud" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_daily_queue_cuts_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _optimized(queries.daily_queue(spark, sf001))


def test_no_nested_loop_join(spark, sf001):
    for name in ("enriched_queue", "case_signals", "investigate_batch_context", "rule_overlap_accounts"):
        assert "NestedLoopJoin" not in _plan(getattr(queries, name)(spark, sf001))
