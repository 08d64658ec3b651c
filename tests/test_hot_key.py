"""A single account-day holding half of all rows: results stay exact.

The hot rows are derived from the real payments: every payment is copied
onto one made-up account and five steps of one day, with new row ids.
"""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from casequeue.operators import analytics, investigate, queueing, rules
from casequeue.sources.payments import read_payments

from row_checks import rows_of

HOT = "C9999999999"

HOT_PAYMENTS_SQL = f"""
SELECT * FROM base
UNION ALL
SELECT tx_rowid + 100000000000 AS tx_rowid, 30 + tx_rowid % 5 AS step, type, amount, '{HOT}' AS nameorig,
       oldbalanceorg, newbalanceorig, namedest, oldbalancedest, newbalancedest, isfraud, isflaggedfraud, loaded_at
FROM base
"""


def _hot_spark(spark, root):
    base = read_payments(spark, root)
    hot = base.select(
        (F.col("tx_rowid") + 100000000000).alias("tx_rowid"), (F.lit(30) + F.col("tx_rowid") % 5).alias("step"),
        "type", "amount", F.lit(HOT).alias("nameorig"), "oldbalanceorg", "newbalanceorig", "namedest",
        "oldbalancedest", "newbalancedest", "isfraud", "isflaggedfraud", "loaded_at",
    )
    return base.unionByName(hot)


def _hot_duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW base AS SELECT * FROM read_parquet('{os.path.join(root, 'payments.parquet')}')")
    con.execute(f"CREATE VIEW payments AS {HOT_PAYMENTS_SQL}")
    return con


@pytest.fixture(scope="module")
def hot(spark, sf001):
    return _hot_spark(spark, sf001).cache(), _hot_duck(sf001)


CASES = {
    "daily_queue": (lambda p: queueing.daily_queue(rules.balance_cases(rules.balance_signals(p))),
                    queueing.DAILY_QUEUE_SQL),
    "enriched_queue": (lambda p: queueing.enriched_queue(
        queueing.daily_queue(rules.balance_cases(rules.balance_signals(p))), rules.balance_signals(p)),
        queueing.ENRICHED_QUEUE_SQL),
    "case_day_ranks": (lambda p: queueing.case_day_ranks(rules.balance_cases(rules.balance_signals(p))),
                       queueing.CASE_DAY_RANKS_SQL),
    "counterparty_novelty": (lambda p: analytics.counterparty_novelty(p), analytics.COUNTERPARTY_NOVELTY_SQL),
    "velocity_alerts": (lambda p: rules.velocity_alerts(p), rules.VELOCITY_ALERTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_hot_account_day(hot, name):
    payments, con = hot
    build, sql = CASES[name]
    assert rows_of(build(payments).collect()) == rows_of(con.sql(sql).fetchall())


def test_hot_case_drill_down_is_cut_per_case(spark, hot):
    payments, con = hot
    signals = rules.balance_signals(payments)
    queue = queueing.daily_queue(rules.balance_cases(signals))
    keys = investigate.case_keys(spark, HOT, 24)
    evidence = investigate.case_evidence(queue, signals, keys).collect()
    context = investigate.case_context(queue, payments, keys).collect()
    assert [r.position for r in sorted(evidence, key=lambda r: r.position)] == list(range(1, 31))
    assert [r.position for r in sorted(context, key=lambda r: r.position)] == list(range(1, 21))
    hot_signals = con.sql(
        f"SELECT count(*) FROM ({rules.BALANCE_SIGNALS_SQL}) s WHERE subject_entity_id = '{HOT}'").fetchall()[0][0]
    assert hot_signals > 1000


@pytest.fixture
def without_broadcasts(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name, statement", [
    ("enriched_queue", queueing.ENRICHED_QUEUE_SQL), ("case_evidence_choice", queueing.CASE_EVIDENCE_CHOICE_SQL),
    ("case_max_signals", queueing.CASE_MAX_SIGNALS_SQL),
])
def test_evidence_is_the_same_without_broadcasts(hot, without_broadcasts, name, statement):
    payments, con = hot
    signals = rules.balance_signals(payments)
    found = getattr(queueing, name)(queueing.daily_queue(rules.balance_cases(signals)), signals)
    assert rows_of(found.collect()) == rows_of(con.sql(statement).fetchall())


def test_a_hot_account_day_is_the_work_of_many_tasks(spark, hot, without_broadcasts):
    payments, _ = hot
    signals = rules.balance_signals(payments)
    queue = queueing.daily_queue(rules.balance_cases(signals))
    for found in (queueing.case_signals(queue, signals),
                  investigate.account_window(payments, investigate.case_keys(spark, HOT, 20))):
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) > 3000 and max(tasks) < 0.3 * sum(tasks)
