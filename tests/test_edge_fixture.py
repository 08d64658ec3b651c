"""Golden results of every rule on the 34-row edge fixture."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casequeue.config import REASON_TEXT_DRAINS, REASON_TEXT_IMPOSSIBLE, ReviewParams
from casequeue.operators import investigate, queueing, reports, rules

from fixture_rows import edge_payments

# day_start_step, day_rank, account, signal_count, total_amount, max_drain_ratio,
# impossible_count, drain_count, priority_score, evidence row (None: dropped)
EXPECTED_QUEUE = [
    (0, 1, "G", 1, 300000.0, None, 1, 0, 1000301000.0, 10),
    (0, 2, "F", 2, 299500.0, 1.0, 1, 1, 1000301500.0, 9),
    (0, 3, "B", 1, 200000.0, None, 1, 0, 1000201000.0, 3),
    (0, 4, "H", 1, 200000.0, None, 1, 0, 1000201000.0, 11),
    (0, 5, "A", 2, 200.0, None, 2, 0, 1000002200.0, 1),
    (0, 6, "D", 2, 200000.0, 2.0, 0, 2, 202000.0, 6),
    (24, 1, None, 1, 250000.0, None, 1, 0, 1000251000.0, None),
    (264, 1, "C1715283297", 1, 92445516.64, None, 1, 0, 1092446516.64, 34),
]


@pytest.fixture(scope="module")
def tx(spark):
    return edge_payments(spark).cache()


@pytest.fixture(scope="module")
def signals(tx):
    return rules.balance_signals(tx).cache()


@pytest.fixture(scope="module")
def cases(signals):
    return rules.balance_cases(signals).cache()


@pytest.fixture(scope="module")
def queue(cases):
    return queueing.daily_queue(cases).cache()


def test_loader_keeps_file_positions_and_maps_missing_tokens(tx):
    rows = {r.tx_rowid: r for r in tx.collect()}
    assert sorted(rows) == list(range(1, 35))
    assert rows[17].oldbalanceorg is None  # empty field
    assert rows[19].amount is None  # NaN token
    assert rows[33].nameorig is None  # empty account


def test_velocity_alerts_and_peak(tx):
    assert [tuple(r) for r in rules.velocity_alerts(tx).collect()] == [("V", 12, 23, 6)]
    assert rules.peak_velocity(tx).first().max_out_tx_count == 6


def test_signals(signals):
    got = {r.tx_rowid: (r.reason_code, r.drain_ratio) for r in signals.collect()}
    impossible = [1, 2, 3, 4, 8, 10, 11, 12, 13, 33, 34]
    assert sorted(got) == sorted(impossible + [5, 6, 7, 9])
    for i in impossible:
        assert got[i] == ("IMPOSSIBLE_OLD_BALANCE", None)
    assert {i: got[i][1] for i in (5, 6, 7, 9)} == {5: 0.9, 6: 2.0, 7: 1.0, 9: 1.0}


def test_cases_and_queue(cases, queue):
    got_cases = {(r.subject_entity_id, r.start_step): r for r in cases.collect()}
    assert len(got_cases) == len(EXPECTED_QUEUE)
    for day, _rank, acct, n, total, ratio, imp, drains, _score, _ev in EXPECTED_QUEUE:
        c = got_cases[(acct, day)]
        assert (c.signal_count, c.total_amount, c.max_drain_ratio, c.impossible_count, c.drain_count) == (
            n, total, ratio, imp, drains)
    got_queue = sorted(
        ((r.day_start_step, r.day_rank, r.subject_entity_id, r.priority_score) for r in queue.collect()),
        key=lambda t: (t[0], t[1]),
    )
    expected = [(e[0], e[1], e[2], pytest.approx(e[8])) for e in EXPECTED_QUEUE]
    assert got_queue == expected


def test_rank_is_not_score_order(queue):
    day0 = {r.subject_entity_id: r for r in queue.where("day_start_step = 0").collect()}
    assert day0["G"].day_rank < day0["F"].day_rank
    assert day0["G"].priority_score < day0["F"].priority_score


def test_cut_inside_a_tie_is_settled_by_account(cases):
    small = ReviewParams(k=3)
    kept = sorted(r.subject_entity_id for r in queueing.daily_queue(cases, small).where("day_start_step = 0").collect())
    assert kept == ["B", "F", "G"]


def test_enriched_queue(queue, signals):
    enriched = queueing.enriched_queue(queue, signals).collect()
    assert len(enriched) == 7
    by_key = {(r.subject_entity_id, r.day_start_step): r for r in enriched}
    for day, _rank, acct, *_rest, ev in EXPECTED_QUEUE:
        if ev is None:
            assert (acct, day) not in by_key
            continue
        assert by_key[(acct, day)].evidence_step is not None
    f = by_key[("F", 0)]
    assert (f.evidence_reason_code, f.primary_reason_text) == ("DRAINS_BALANCE", REASON_TEXT_IMPOSSIBLE)
    assert by_key[("D", 0)].primary_reason_text == REASON_TEXT_DRAINS
    assert by_key[("A", 0)].evidence_step == 1
    assert reports.duplicate_cases(queueing.enriched_queue(queue, signals)).first().duplicate_count == 0


def test_previews(cases, queue, signals):
    assert [r.subject_entity_id for r in reports.top_cases(cases).collect()] == ["C1715283297", "G", "F", None, "B"]
    assert [r.subject_entity_id for r in reports.top_queue(queue).collect()] == ["C1715283297", "F", "G", None, "B"]
    enriched = queueing.enriched_queue(queue, signals)
    assert [r.subject_entity_id for r in reports.latest_enriched(enriched).collect()] == [
        "C1715283297", "G", "F", "B", "H"]


@pytest.mark.parametrize(
    "account,day,evidence,context",
    [
        ("F", 0, [8, 9], [9, 8]),
        ("D", 0, [6, 5], [6, 5, 20]),
        ("A", 0, [1, 2], [1, 2]),
        ("E", 0, [], []),
        ("G", 1, [], []),
        (" F ", 0, [8, 9], [9, 8]),
    ],
)
def test_drill_down(spark, tx, queue, signals, account, day, evidence, context):
    keys = investigate.case_keys(spark, account, day)
    ev = [r.tx_rowid for r in investigate.case_evidence(queue, signals, keys).orderBy("position").collect()]
    cx = [r.tx_rowid for r in investigate.case_context(queue, tx, keys).orderBy("position").collect()]
    assert (ev, cx) == (evidence, context)
    assert investigate.case_lookup(queue, keys).count() == (1 if evidence else 0)


def test_drill_down_limits_cut_per_case(spark, tx, queue, signals):
    keys = investigate.case_keys(spark, "D", 0)
    assert [r.tx_rowid for r in investigate.case_context(queue, tx, keys, limit=2).orderBy("position").collect()] == [6, 5]
    assert [r.tx_rowid for r in investigate.case_evidence(queue, signals, keys, limit=1).collect()] == [6]


def test_label_is_never_read(tx, queue):
    flipped = tx.withColumn("isfraud", F.lit(1).cast("long"))
    again = queueing.daily_queue(rules.balance_cases(rules.balance_signals(flipped)))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, queue.collect()), key=str)
