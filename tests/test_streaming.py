"""Streams over landed payment files end with the same tables as the batch rules, through a restart."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from casequeue.operators import queueing, rules
from casequeue.plans import ingest
from casequeue.sources import tables as store
from casequeue.streaming import feed_stream
from casequeue.streaming import review_stream as rs
from casequeue.sources.payments import read_payments

from row_checks import rows_of
from fixture_rows import EDGE_CSV, edge_payments


def _land(df, folder, name, stamp):
    """Write one landing file and give it a modification time, so the stream reads files in order."""
    tmp = f"{tempfile.mkdtemp(prefix='casequeue-part-')}/batch"
    df.coalesce(1).write.parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name)
    os.replace(os.path.join(tmp, part), target)
    os.utime(target, (stamp, stamp))


def _wait(*queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


@pytest.fixture(scope="module")
def streamed(spark, sf001):
    base = tempfile.mkdtemp(prefix="casequeue-stream-")
    folders = rs.StreamFolders(f"{base}/landing", f"{base}/tables", f"{base}/ckpt")
    payments = read_payments(spark, sf001).withColumn("_d", F.to_date("loaded_at"))
    dates = [r[0] for r in payments.select("_d").distinct().orderBy("_d").collect()]
    halves = [dates[: len(dates) // 2], dates[len(dates) // 2:]]
    now = time.time() - 10000
    for phase, chunk in enumerate(halves):
        for i, d in enumerate(chunk):
            batch = payments.where(F.col("_d") == F.lit(d)).drop("_d").orderBy("loaded_at", "tx_rowid")
            _land(batch, folders.source, f"p-{phase}-{i:03d}.parquet", now + 10 * (phase * 1000 + i))
        if phase == 1:
            # Stop the case stream inside its next batch, after it stored that batch's cases.
            commits = os.path.join(folders.checkpoints, rs.CASES, "commits")
            next_batch = max(int(n) for n in os.listdir(commits) if n.isdigit()) + 1
            stopped = rs.start_case_stream(spark, folders, files_per_batch=7, stop_inside_batch=next_batch)
            with pytest.raises(Exception):
                stopped.awaitTermination()
        _wait(rs.start_signal_stream(spark, folders, files_per_batch=7),
              rs.start_case_stream(spark, folders, files_per_batch=7),
              rs.start_velocity_stream(spark, folders, files_per_batch=7))
    return folders, read_payments(spark, sf001)


def test_signals_once_each(spark, streamed):
    folders, payments = streamed
    got = rs.read_stream_signals(spark, folders)
    assert rows_of(got.collect()) == rows_of(rules.balance_signals(payments).collect())


def test_cases_queue_enriched_and_alerts(spark, streamed):
    folders, payments = streamed
    signals = rules.balance_signals(payments)
    cases = rules.balance_cases(signals)
    queue = queueing.daily_queue(cases)
    assert rows_of(rs.read_stream_table(spark, folders, rs.CASES).collect()) == rows_of(cases.collect())
    assert rows_of(rs.read_stream_table(spark, folders, rs.QUEUE).collect()) == rows_of(queue.collect())
    assert rows_of(rs.read_stream_table(spark, folders, rs.ENRICHED).collect()) == rows_of(
        queueing.enriched_queue(queue, signals).collect())
    assert rows_of(rs.read_stream_table(spark, folders, rs.VELOCITY).collect()) == rows_of(
        rules.velocity_alerts(payments).collect())


def test_feed_stream_loads_each_file_once(spark):
    base = tempfile.mkdtemp(prefix="casequeue-feedstream-")
    landing, root, ckpt = f"{base}/landing", f"{base}/tables", f"{base}/ckpt"
    os.makedirs(landing)
    lines = EDGE_CSV.splitlines()
    # The edge file delivered as two files; the second repeats the header.
    parts = {"a.csv": lines[:20], "b.csv": [lines[0]] + lines[20:]}
    for i, (name, body) in enumerate(sorted(parts.items())):
        path = os.path.join(landing, name)
        with open(path, "w") as fh:
            fh.write("\n".join(body) + "\n")
        os.utime(path, (time.time() - 1000 + i, time.time() - 1000 + i))
        _wait(feed_stream.start_feed_stream(spark, landing, root, ckpt))
    _wait(feed_stream.start_feed_stream(spark, landing, root, ckpt))
    loaded = feed_stream.read_loaded(spark, root).collect()
    assert sorted(r.tx_rowid for r in loaded) == list(range(1, 35))
    assert rows_of([r[:12] for r in loaded]) == rows_of(
        [r[:12] for r in edge_payments(spark).collect()])
    assert feed_stream.read_quarantine(spark, root).count() == 0


def _write_feed(landing, parts):
    os.makedirs(landing, exist_ok=True)
    for i, (name, body) in enumerate(sorted(parts.items())):
        path = os.path.join(landing, name)
        with open(path, "w") as fh:
            fh.write("\n".join(body) + "\n")
        os.utime(path, (time.time() - 1000 + i, time.time() - 1000 + i))


@pytest.mark.parametrize("failing", ["transactions", "quarantine"])
def test_feed_stream_after_a_stop_and_with_a_new_checkpoint(spark, monkeypatch, failing):
    base = tempfile.mkdtemp(prefix="casequeue-feedstop-")
    landing, root = f"{base}/landing", f"{base}/tables"
    lines = EDGE_CSV.splitlines()
    # Made-up deliveries: each ends in a line with too few fields; one file has no valid line at all.
    parts = {"a b+c.CSV": lines[:20] + ["bad"], "b.txt": [lines[0], "worse"], "c": [lines[0]] + lines[20:] + ["bad"]}
    _write_feed(landing, parts)
    write = store.write_table

    def stop(df, root, name, *args, **kwargs):
        if name == failing:
            raise RuntimeError("stopped")
        return write(df, root, name, *args, **kwargs)

    monkeypatch.setattr(store, "write_table", stop)
    with pytest.raises(Exception):
        feed_stream.start_feed_stream(spark, landing, root, f"{base}/first").awaitTermination()
    monkeypatch.undo()
    _wait(feed_stream.start_feed_stream(spark, landing, root, f"{base}/first"))
    batch = ingest.load_payments_csv(spark, landing, f"{base}/batch")

    def same():
        assert rows_of(feed_stream.read_loaded(spark, root).collect()) == rows_of(batch.table.collect())
        found = feed_stream.read_quarantine(spark, root).collect()
        assert rows_of(found) == rows_of(batch.reports[ingest.QUARANTINE].collect())
        assert sorted(r.file_name for r in found) == sorted(parts)[: len(found)]

    same()
    # A new checkpoint is handed the old files again, and one more.
    _write_feed(landing, {"d.csv": [lines[0], lines[1], "bad"]})
    parts["d.csv"] = []
    os.utime(f"{landing}/d.csv", None)
    _wait(feed_stream.start_feed_stream(spark, landing, root, f"{base}/second"))
    batch = ingest.load_payments_csv(spark, landing, f"{base}/batch")
    same()


@pytest.mark.parametrize("setting, batches", [({}, 1), ({"files_per_batch": 1}, 3)])
def test_feed_stream_takes_waiting_files_together(spark, setting, batches):
    base = tempfile.mkdtemp(prefix="casequeue-feedwaiting-")
    landing, root = f"{base}/landing", f"{base}/tables"
    lines = EDGE_CSV.splitlines()
    # Made-up deliveries, one with a line that has too few fields.
    _write_feed(landing, {"a.csv": lines[:9], "b.csv": [lines[0], "bad", *lines[9:20]], "c.csv": [lines[0], *lines[20:]]})
    _wait(feed_stream.start_feed_stream(spark, landing, root, f"{base}/checkpoint", **setting))
    batch = ingest.load_payments_csv(spark, landing, f"{base}/batch")
    assert rows_of(feed_stream.read_loaded(spark, root).collect()) == rows_of(batch.table.collect())
    assert rows_of(feed_stream.read_quarantine(spark, root).collect()) == rows_of(batch.reports[ingest.QUARANTINE].collect())
    assert len(store.latest_commit(spark, root, "transactions").segments) == batches


def test_new_checkpoint_over_stored_alerts(spark):
    base = tempfile.mkdtemp(prefix="casequeue-newckpt-")
    payments = edge_payments(spark)
    first = rs.StreamFolders(f"{base}/landing", f"{base}/tables", f"{base}/first")
    _land(payments.where("tx_rowid <= 28"), first.source, "a.parquet", time.time() - 1000)
    _wait(rs.start_velocity_stream(spark, first))
    _land(payments.where("tx_rowid > 28"), first.source, "b.parquet", time.time() - 900)
    second = rs.StreamFolders(first.source, first.tables, f"{base}/second")
    _wait(rs.start_velocity_stream(spark, second))
    assert rows_of(rs.read_stream_table(spark, second, rs.VELOCITY).collect()) == rows_of(
        rules.velocity_alerts(payments).collect())


def test_state_is_kept_on_disk_and_session_options_stay(spark):
    base = tempfile.mkdtemp(prefix="casequeue-state-")
    folders = rs.StreamFolders(f"{base}/landing", f"{base}/tables", f"{base}/ckpt")
    _land(edge_payments(spark), folders.source, "p.parquet", time.time() - 100)
    before = {name: spark.conf.get(name, None) for name in rs.STATE_OPTIONS}
    _wait(rs.start_velocity_stream(spark, folders))
    assert {name: spark.conf.get(name, None) for name in rs.STATE_OPTIONS} == before
    with open(f"{folders.checkpoints}/{rs.VELOCITY}/offsets/0", encoding="utf-8") as file:
        assert "RocksDBStateStoreProvider" in file.read()


def test_keys_are_written_in_few_files(spark):
    days = list(range(20))
    rows = spark.range(4000).selectExpr("id % 20 day", "cast(id as string) account").repartition(8)
    folder = f"{tempfile.mkdtemp(prefix='casequeue-spread-')}/days"
    store.spread(rows, "day", days, "account").write.partitionBy("day").parquet(folder)
    files = [name for _, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    assert len(files) == len(days)
    assert sorted(map(tuple, spark.read.parquet(folder).select("day", "account").collect())) == sorted(map(tuple, rows.collect()))
