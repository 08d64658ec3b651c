"""Stored tables: replace, append, per-key segments, and readers never seeing half a write."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from casequeue.sources import tables as store

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="casequeue-store-")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))


def test_rerun_replaces_never_appends(spark, root):
    df = spark.createDataFrame([(1, "a"), (2, None)], SCHEMA)
    store.write_table(df, root, "t")
    store.write_table(df, root, "t")
    assert _rows(store.read_table(spark, root, "t", SCHEMA)) == [(1, "a"), (2, None)]


def test_append_adds_rows(spark, root):
    store.write_table(spark.createDataFrame([(1, "a")], SCHEMA), root, "t")
    store.write_table(spark.createDataFrame([(2, "b")], SCHEMA), root, "t", mode="append")
    assert _rows(store.read_table(spark, root, "t", SCHEMA)) == [(1, "a"), (2, "b")]


def test_uncommitted_write_is_invisible(spark, root):
    store.write_table(spark.createDataFrame([(1, "a")], SCHEMA), root, "t")
    # A write stopped before its commit leaves only a data folder behind.
    spark.createDataFrame([(9, "z")], SCHEMA).write.parquet(f"{root}/t/data/99999999999999999999-stopped")
    hidden = f"{root}/t/_commits/.99999999999999999999-stopped.json.tmp"
    with open(hidden, "w") as fh:
        fh.write("{")
    assert _rows(store.read_table(spark, root, "t", SCHEMA)) == [(1, "a")]


def test_missing_table(spark, root):
    assert store.latest_commit(spark, root, "nothing") is None
    with pytest.raises(FileNotFoundError):
        store.read_table(spark, root, "nothing", SCHEMA)


def test_partitioned_layout_reads_back_with_long_keys(spark, root):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], SCHEMA)
    store.write_table(df, root, "t", partition_by=("k",), sort_by=("v",))
    back = store.read_table(spark, root, "t", SCHEMA, keep_partition_columns=True)
    assert back.schema["k"].dataType == T.LongType()
    assert _rows(back.where("k = 2")) == [(2, "b")]
    plan = back.where("k = 2")._jdf.queryExecution().executedPlan().toString()
    pruned = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "= 2)" in pruned


def test_replace_partitions_swaps_only_given_keys(spark, root):
    store.replace_partitions(spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], SCHEMA), root, "t", "k", [1, 2, None])
    store.replace_partitions(spark.createDataFrame([(2, "B")], SCHEMA), root, "t", "k", [2, 3])
    assert _rows(store.read_segments(spark, root, "t", SCHEMA)) == [(1, "a"), (2, "B"), (None, "n")]
    assert _rows(store.read_segments(spark, root, "t", SCHEMA, [None])) == [(None, "n")]
    store.replace_partitions(spark.createDataFrame([], SCHEMA), root, "t", "k", [1])
    assert _rows(store.read_segments(spark, root, "t", SCHEMA)) == [(2, "B"), (None, "n")]


def test_nothing_is_deleted(spark, root):
    store.write_table(spark.createDataFrame([(1, "a")], SCHEMA), root, "t")
    first = store.latest_commit(spark, root, "t").segments[0]
    store.write_table(spark.createDataFrame([(2, "b")], SCHEMA), root, "t")
    assert os.path.isdir(first)


def test_compact_keeps_rows_and_layout(spark, root):
    for i in range(4):
        store.write_table(spark.createDataFrame([(i, str(i))], SCHEMA), root, "t", mode="append", partition_by=("k",))
    assert len(store.latest_commit(spark, root, "t").segments) == 4
    store.compact(spark, root, "t", SCHEMA)
    after = store.latest_commit(spark, root, "t")
    assert len(after.segments) == 1 and after.partition_by == ("k",)
    assert _rows(store.read_table(spark, root, "t", SCHEMA)) == [(0, "0"), (1, "1"), (2, "2"), (3, "3")]


def test_versions_count_up_whatever_the_clock_says(spark, root, monkeypatch):
    first = store.write_table(spark.createDataFrame([(1, "a")], SCHEMA), root, "t")
    monkeypatch.setattr(store.time, "time", lambda: 0.0)
    second = store.write_table(spark.createDataFrame([(2, "b")], SCHEMA), f"file:{root}", "t")
    assert second.version > first.version
    assert _rows(store.read_table(spark, root, "t", SCHEMA)) == [(2, "b")]


def test_rows_are_counted_while_they_are_written(spark, root):
    df = spark.createDataFrame([(k % 3, "v") for k in range(10)], SCHEMA)
    assert store.write_table(df, root, "t", partition_by=("k",)).rows == 10
    assert store.write_table(df, root, "t", mode="append", partition_by=("k",)).rows == 20
    assert store.write_table(df.where("k > 5"), root, "empty", sort_by=("k",)).rows == 0
    assert store.write_table(df.join(df.where("k > 5"), "k", "left_semi"), root, "empty").rows == 0
    both = store.read_table(spark, root, "t", SCHEMA)
    assert both.count() == 20 and both._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
