"""Approximate statistics stay within their stated error of the exact values."""

from __future__ import annotations

from casequeue import queries
from casequeue.operators import rules
from casequeue.sources.payments import read_payments

from row_checks import duck


def test_daily_active_accounts_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).sql(
        "SELECT (step // 24) * 24, count(DISTINCT nameorig) FROM payments "
        "WHERE type IN ('TRANSFER','CASH_OUT') AND nameorig IS NOT NULL AND step IS NOT NULL GROUP BY 1").fetchall())
    got = {r.day_start_step: r.active_accounts for r in queries.approx_daily_active_accounts(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_signal_accounts_within_five_percent(spark, odd):
    exact = dict(duck(odd).sql(
        f"SELECT (step // 24) * 24, count(DISTINCT subject_entity_id) FROM ({rules.BALANCE_SIGNALS_SQL}) s "
        "WHERE subject_entity_id IS NOT NULL AND step IS NOT NULL GROUP BY 1").fetchall())
    got = {r.day_start_step: r.flagged_accounts for r in queries.approx_signal_accounts_per_day(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def _rank_ok(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below - 0.001 * n <= q * n <= at_or_below + 0.001 * n + 1


def test_amount_quantiles_rank_error(spark, odd):
    rows = duck(odd).sql(
        "SELECT type, amount FROM payments WHERE type IN ('CASH_IN','CASH_OUT','DEBIT','PAYMENT','TRANSFER') "
        "AND amount IS NOT NULL AND NOT isnan(amount)").fetchall()
    by_type: dict = {}
    for t, a in rows:
        by_type.setdefault(t, []).append(a)
    got = queries.approx_amount_quantiles(spark, odd).collect()
    assert {(r.type, r.q) for r in got} == {(t, q) for t in by_type for q in (0.5, 0.9, 0.99, 0.999)}
    for r in got:
        assert _rank_ok(sorted(by_type[r.type]), r.q, r.amount)


def test_drain_ratio_quantiles_and_share(spark, sf001):
    payments = read_payments(spark, sf001)
    ratios = sorted(r.drain_ratio for r in rules.drain_ratios(payments).where("drain_ratio IS NOT NULL").collect())
    got = queries.approx_drain_ratio_quantiles(spark, sf001).collect()
    assert [r.q for r in sorted(got, key=lambda r: r.q)] == [0.5, 0.75, 0.9, 0.95, 0.99]
    share = sum(1 for x in ratios if x >= 0.9) / len(ratios)
    for r in got:
        assert _rank_ok(ratios, r.q, r.ratio)
        assert abs(r.share_at_least_09 - share) < 1e-12


def test_master_queue_is_ranked_and_cut(spark, sf001):
    mq = queries.master_queue(spark, sf001).collect()
    keys = [(r.subject_entity_id, r.day_start_step) for r in mq]
    assert len(keys) == len(set(keys))
    by_day: dict = {}
    for r in mq:
        by_day.setdefault(r.day_start_step, []).append(r.day_rank)
        assert r.rules_fired == int(r.balance_case) + int(r.velocity_alert) >= 1
    for ranks in by_day.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 200
