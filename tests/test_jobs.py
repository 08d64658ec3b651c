"""Stored-table jobs: full run, rerun, resume after a stop, drill-down gate and day layout."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from casequeue import schemas
from casequeue.operators import investigate, reports, rules
from casequeue.plans import incremental, jobs
from casequeue.sources import tables as store
from casequeue.sources.payments import read_payments

from row_checks import assert_same_rows
from fixture_rows import edge_payments


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


@pytest.fixture(scope="module")
def edge_run(spark):
    root = tempfile.mkdtemp(prefix="casequeue-run-")
    payments = edge_payments(spark).cache()
    return root, payments, jobs.review_full_run(spark, payments, root)


def test_full_run_counts(edge_run):
    _root, _payments, counts = edge_run
    assert _counts(counts) == {
        "transactions": 34, "alerts_velocity_out": 1, "signals_balance_anomaly": 15,
        "alerts_balance_anomaly": 8, "queue_balance_anomaly": 8, "queue_balance_anomaly_enriched": 7,
    }


def test_rerun_rebuilds_nothing(spark, edge_run):
    root, payments, counts = edge_run
    before = {n: store.latest_commit(spark, root, n).version for n in jobs.STAGE_ORDER}
    again = jobs.review_full_run(spark, payments, root)
    after = {n: store.latest_commit(spark, root, n).version for n in jobs.STAGE_ORDER}
    assert before == after
    assert _counts(again) == _counts(counts)


def test_resume_after_stop_rebuilds_only_what_is_stale(spark):
    root = tempfile.mkdtemp(prefix="casequeue-stop-")
    payments = edge_payments(spark)
    with pytest.raises(jobs.RunStopped):
        jobs.review_full_run(spark, payments, root, stop_after=jobs.SIGNALS)
    signals_version = store.latest_commit(spark, root, jobs.SIGNALS).version
    assert store.latest_commit(spark, root, jobs.QUEUE) is None
    # A queue write stopped before its commit leaves files that no reader may see.
    store.write_uncommitted(payments.limit(3), root, jobs.QUEUE)
    counts = jobs.review_full_run(spark, payments, root)
    assert store.latest_commit(spark, root, jobs.SIGNALS).version == signals_version
    assert _counts(counts)["queue_balance_anomaly_enriched"] == 7
    assert _counts(counts)["queue_balance_anomaly"] == 8


def test_investigate_gate_gives_three_empty_results(spark, edge_run):
    root, _payments, _counts_df = edge_run
    miss = jobs.investigate_case_job(spark, root, investigate.case_keys(spark, "E", 0))
    assert (miss.table.count(), miss.reports["evidence"].count(), miss.reports["context"].count()) == (0, 0, 0)
    hit = jobs.investigate_case_job(spark, root, investigate.case_keys(spark, "D", 0))
    assert [r.tx_rowid for r in hit.reports["context"].orderBy("position").collect()] == [6, 5, 20]


def test_day_layout_reads_one_day(spark, sf001):
    root = tempfile.mkdtemp(prefix="casequeue-layout-")
    day = jobs.day_partitioned_layout(read_payments(spark, sf001), root)
    assert day.columns == schemas.TRANSACTIONS.fieldNames()
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan
    assert_same_rows(day, jobs.DAY_24_TRANSACTIONS_SQL, sf001)


def test_incremental_rerun_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="casequeue-inc-")
    payments = edge_payments(spark).withColumn("loaded_at", F.lit("2026-05-02 00:00:00").cast("timestamp"))
    assert incremental.refresh_batch(spark, payments, root, label="d1") > 0
    first = sorted(map(tuple, incremental.read_queue(spark, root).collect()), key=str)
    assert incremental.refresh_batch(spark, payments, root, label="d1") == 0
    assert sorted(map(tuple, incremental.read_queue(spark, root).collect()), key=str) == first
    assert len(first) == 8


def test_incremental_refresh_adds_signals_beside_stored_ones(spark):
    root = tempfile.mkdtemp(prefix="casequeue-inc-add-")
    payments = edge_payments(spark).withColumn("loaded_at", F.lit("2026-05-02 00:00:00").cast("timestamp"))
    incremental.refresh_batch(spark, payments.where("tx_rowid % 2 = 0"), root)
    first = store.latest_commit(spark, root, incremental.SIGNALS)
    # The second batch brings the first one's payments again.
    incremental.refresh_batch(spark, payments, root)
    second = store.latest_commit(spark, root, incremental.SIGNALS)
    assert set(first.segments) < set(second.segments)
    assert len(set(second.segment_keys)) < len(second.segment_keys)
    stored = store.read_segments(spark, root, incremental.SIGNALS, schemas.SIGNALS)
    assert sorted(r.tx_rowid for r in stored.collect()) == sorted(r.tx_rowid for r in rules.balance_signals(payments).collect())
    assert incremental.read_queue(spark, root).count() == 8


def test_rerun_takes_changed_payments(spark):
    root = tempfile.mkdtemp(prefix="casequeue-changed-")
    payments = edge_payments(spark).cache()
    jobs.review_full_run(spark, payments, root)
    # Fewer rows from the same source, then the same number of rows with one changed.
    assert _counts(jobs.review_full_run(spark, payments.where("tx_rowid <= 20"), root))["transactions"] == 20
    changed = payments.withColumn("type", F.when(F.col("tx_rowid") == 34, "PAYMENT").otherwise(F.col("type")))
    assert _counts(jobs.review_full_run(spark, changed, root))["signals_balance_anomaly"] == 14


@pytest.mark.parametrize("failing", ["alerts_balance_anomaly", "queue_balance_anomaly"])
def test_incremental_refresh_makes_up_for_a_stop(spark, monkeypatch, failing):
    root = tempfile.mkdtemp(prefix="casequeue-inc-stop-")
    payments = edge_payments(spark).withColumn("loaded_at", F.lit("2026-05-02 00:00:00").cast("timestamp"))
    write = store.replace_partitions

    def stop(df, root, name, *args, **kwargs):
        if name == failing:
            raise RuntimeError("stopped")
        return write(df, root, name, *args, **kwargs)

    monkeypatch.setattr(store, "replace_partitions", stop)
    with pytest.raises(RuntimeError):
        incremental.refresh_batch(spark, payments, root)
    monkeypatch.undo()
    # Any later batch catches up, even one without a signal.
    assert incremental.refresh_batch(spark, payments.limit(0), root) > 0
    assert incremental.read_queue(spark, root).count() == 8


def test_run_report_reads_every_stage(spark, edge_run):
    root, _p, _c = edge_run
    rows = jobs.run_report(spark, root).collect()
    by_key = {(r.report, r.position): r for r in rows}
    assert len(by_key) == len(rows)
    assert (by_key["stage_counts", 3]["item"], by_key["stage_counts", 3].value) == ("signals_balance_anomaly", 15.0)
    assert by_key["duplicate_cases", 1].value == 0.0
    assert by_key["top_cases", 1].subject_entity_id == "C1715283297"


def test_stage_counts_over_stored_tables(spark, edge_run):
    root, _p, _c = edge_run
    stored = jobs.stored_stage_counts(spark, root)
    assert _counts(stored)["signals_balance_anomaly"] == 15
    assert reports.duplicate_cases(store.read_table(spark, root, jobs.ENRICHED, schemas.ENRICHED)).first()[0] == 0
