"""Exact 1-based positions in a sort order, computed in parallel.

``row_number()`` over a window with few or no partition keys sends each
group to one task: a global numbering runs in a single task, a per-day
numbering in one task per day.  Here the rows are instead range-partitioned
on the full sort order, so every task sorts a slice; each task numbers its
slice with ``monotonically_increasing_id``; a small table of per-slice counts
gives every slice its offset within its group.  The numbered slices are
checkpointed to the shared checkpoint folder first, so that the ids, which
depend on the physical layout, are computed once and survive the loss of an
executor.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casequeue.session import shared_dir


def positions(
    df: DataFrame,
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the row's 1-based position within its ``group_by`` group in ``order_by`` order.

    ``order_by`` must be a total order within each group (end it with a
    unique key) for the numbering to be reproducible.  NULL group values form
    their own group.
    """
    spark = df.sparkSession
    shared_dir(spark)
    keys = [F.col(g).asc_nulls_first() for g in group_by] + list(order_by)
    numbered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    slices = numbered.groupBy("_slice", *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    before = Window.partitionBy(*group_by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    s = slices.alias("_s")
    n = numbered.alias("_r")
    cond = [F.col("_r._slice") == F.col("_s._slice")] + [
        F.col(f"_r.{g}").eqNullSafe(F.col(f"_s.{g}")) for g in group_by
    ]
    joined = n.join(s, on=reduce(lambda a, b: a & b, cond), how="inner")
    out_cols = [F.col(f"_r.{c}") for c in df.columns]
    return joined.select(
        *out_cols,
        (F.col("_s._before") + F.col("_r._seq") - F.col("_s._first") + 1).cast("long").alias(name),
    )
