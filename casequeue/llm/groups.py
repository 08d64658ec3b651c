"""Groups of rows that a task reads as a stream, and connected components over links."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casequeue.session import shared_dir


def gathered(df: DataFrame, *order: str) -> DataFrame:
    """Bring the rows of each ``task`` into one partition, sorted by task and then ``order``."""
    return df.repartition("task").sortWithinPartitions("task", *order)


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """The record batches of each ``task`` in turn; a task's rows are never held together."""

    def pieces():
        for batch in batches:
            if batch.num_rows:
                task = batch["task"].to_numpy()
                cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
                for a, b in zip(cuts, cuts[1:]):
                    yield int(task[a]), batch.slice(a, b - a)

    for task, found in groupby(pieces(), key=lambda x: x[0]):
        yield task, (batch for _, batch in found)
        pa.default_memory_pool().release_unused()


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as rows ``(id, component)``.

    ``links`` holds pairs ``(a, b)``.  Each round links the larger neighbours of
    every id to its smallest one, then all its smaller neighbours and itself to
    the smallest; stars are left after about a logarithmic number of rounds.
    No id gathers its neighbours in one row, so large stars stay spread out.
    """
    shared_dir(links.sparkSession)

    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    now, before = tidy(links.select("a", "b")).checkpoint(), None
    while True:
        state = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        before = state
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = tidy(both.join(low, "a").where("b > a").select("b", F.least("a", "low").alias("a")))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        now = tidy(small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))).checkpoint()
