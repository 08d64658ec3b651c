"""Account rings and connected components against plain groupings."""

from __future__ import annotations

import random

import pytest

from casequeue import queries, schemas
from casequeue.operators import queueing, rings, rules

from row_checks import duck


def plain_groups(links: set[tuple[str, str]]) -> dict[str, str]:
    """The smallest id of everything an id is connected with."""
    group = {i: i for pair in links for i in pair}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        group[high] = low
    return {i: top(i) for i in group}


def plain_rings(accounts: dict[str, int], links: set[tuple[str, str]]) -> set[tuple]:
    group = plain_groups(links)
    members = {}
    for a in accounts:
        members.setdefault(group.get(a, a), []).append(a)
    return {(a, min(m), len(m), accounts[a]) for m in members.values() if len(m) > 1 for a in m}


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_rings_equal_a_plain_grouping(spark, table, request):
    root = request.getfixturevalue(table)
    con = duck(root)
    accounts = dict(con.sql(f"SELECT subject_entity_id, count(day_start_step) FROM ({queueing.DAILY_QUEUE_SQL}) q "
                            "WHERE subject_entity_id IS NOT NULL GROUP BY 1").fetchall())
    links = set(con.sql(f"SELECT DISTINCT subject_entity_id, p.namedest FROM ({queueing.CASE_SIGNALS_SQL}) s JOIN payments p USING (tx_rowid) "
                        "WHERE p.namedest IS NOT NULL").fetchall())
    found = [tuple(r) for r in queries.linked_account_rings(spark, root).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_rings(accounts, links)


def test_long_chains_and_busy_counterparties_are_connected(spark):
    rng = random.Random(1)
    links = {(f"c{k:03}", f"c{k + 1:03}") for k in range(150)} | {(f"a{k}", "hub") for k in range(300)}
    links |= {(f"r{rng.randrange(90)}", f"r{rng.randrange(90)}") for _ in range(50)} | {("alone", "alone")}
    found = {r.id: r.smallest for r in rings.connected(spark.createDataFrame(sorted(links), "a string, b string")).collect()}
    assert found == {i: low for i, low in plain_groups(links).items() if any(i in pair and pair[0] != pair[1] for pair in links)}


def test_an_account_that_names_another_shares_its_ring(spark):
    rows = [("B", "A"), ("A", "shop"), ("D", "A"), ("E", None), ("F", "elsewhere")]
    payments = spark.createDataFrame(
        [(10 * k + copy, 5, "TRANSFER", 9e5, a, 0.0, 0.0, b, 0.0, 0.0, 0, 0, None) for k, (a, b) in enumerate(rows) for copy in (0, 1)], schemas.TRANSACTIONS)
    signals = rules.balance_signals(payments)
    found = rings.linked_account_rings(queueing.daily_queue(rules.balance_cases(signals)), signals).collect()
    assert {tuple(r) for r in found} == {(a, "A", 3, 1) for a in "ABD"}
    assert rings.linked_account_rings(queueing.daily_queue(rules.balance_cases(signals)).where("false"), signals).count() == 0
