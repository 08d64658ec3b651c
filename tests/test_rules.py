"""Rule operators against their DuckDB statements, on the correctness scale and on the odd copy."""

from __future__ import annotations

import pytest

from casequeue import schemas
from casequeue.operators import queueing, reports, rules
from casequeue.plans import jobs
from casequeue.sources.payments import read_payments

from row_checks import assert_same_rows

CASES = [
    ("outgoing_payments", lambda p: rules.outgoing_payments(p), rules.OUTGOING_PAYMENTS_SQL),
    ("payment_day_buckets", lambda p: rules.payment_day_buckets(p), rules.PAYMENT_DAY_BUCKETS_SQL),
    ("drain_ratios", lambda p: rules.drain_ratios(p), rules.DRAIN_RATIOS_SQL),
    ("reason_codes", lambda p: rules.reason_codes(p), rules.REASON_CODES_SQL),
    ("balance_signals", lambda p: rules.balance_signals(p), rules.BALANCE_SIGNALS_SQL),
    ("signal_day_rollup", lambda p: rules.signal_day_rollup(rules.balance_signals(p)), rules.SIGNAL_DAY_ROLLUP_SQL),
    ("balance_cases", lambda p: rules.balance_cases(rules.balance_signals(p)), rules.BALANCE_CASES_SQL),
    ("velocity_alerts", lambda p: rules.velocity_alerts(p), rules.VELOCITY_ALERTS_SQL),
    ("peak_velocity", lambda p: rules.peak_velocity(p), rules.PEAK_VELOCITY_SQL),
    ("daily_queue", lambda p: queueing.daily_queue(rules.balance_cases(rules.balance_signals(p))),
     queueing.DAILY_QUEUE_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rule_matches_sql(spark, request, which, name, build, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(build(read_payments(spark, root)), sql, root)


def test_very_large_amounts_are_summed(spark):
    row = (1, 30, "TRANSFER", 1e17, "C1", 0.0, 0.0, "C2", 0.0, 0.0, 0, 0, None)
    payments = spark.createDataFrame([row, (2, *row[1:])], schemas.TRANSACTIONS)
    case = queueing.daily_queue(rules.balance_cases(rules.balance_signals(payments))).first()
    assert (case.signal_count, case.total_amount) == (2, 2e17)


def test_a_value_moving_to_the_next_column_changes_the_fingerprint(spark):
    rows = [(1, 30, "TRANSFER", 5.0, "C1", None, 7.0, "C2", None, None, 0, 0, None)]
    moved = [(*rows[0][:5], 7.0, None, *rows[0][7:])]
    a, b = (jobs.content_fingerprint(spark.createDataFrame(r, schemas.TRANSACTIONS)) for r in (rows, moved))
    assert a != b


def test_reason_falls_back_and_duplicate_cases_are_counted(spark):
    rows = spark.createDataFrame([("A", 0, 0, 1), ("A", 0, 0, 1), ("B", 0, 1, 0), ("B", 24, 0, 2), (None, 0, 0, 0), (None, 0, 0, 0)],
                                 "subject_entity_id string, day_start_step long, impossible_count long, drain_count long")
    texts = [r.primary_reason_text for r in queueing.reason_texts(rows).where("subject_entity_id = 'A'").collect()]
    assert texts == ["Balance anomaly"] * 2
    assert reports.duplicate_cases(rows).first().duplicate_count == 2
