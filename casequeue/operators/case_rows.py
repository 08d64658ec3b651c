"""An account's rows inside windows of steps, joined and ranked without gathering a busy account in one task.

The windows (queued cases, or account-days asked for) are few, their rows may
be very many.  So the windows are stored and counted first.  Few enough, they
are sent to every task, and rows are matched where they are read.  Otherwise
both sides meet by account, day and *slice*: every row is in one of ``SLICES``
slices by its id, and every window is copied to all of them, so that even a
single account-day is the work of many tasks.

Either way ranking has two steps, and only the first rows of each part of a
window, its tasks or its slices, are compared within the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casequeue.config import DEFAULT_PARAMS, ReviewParams
from casequeue.functions import bucket_start
from casequeue.session import shared_dir

KEYS = ["subject_entity_id", "day_start_step"]

# Windows up to this number are broadcast; a window is some 100 bytes.
BROADCAST_WINDOWS = 100_000
SLICES = 64
SLICE = "_slice"


def matched_rows(windows: DataFrame, rows: DataFrame, account: str, columns: Sequence[str],
                 params: ReviewParams = DEFAULT_PARAMS) -> DataFrame:
    """Pairs ``w``, ``r`` of windows and ``columns`` of the rows of exactly their account inside them.

    ``_slice`` is added where both sides had to be sliced.

    A window covers ``params.day_hours`` steps from ``day_start_step`` on, which
    need not be the first of a day.  Rows are looked up by the days that it
    touches.  NULL accounts, days and steps match nothing.
    """
    shared_dir(windows.sparkSession)
    hours = params.day_hours
    last = f"day_start_step + {hours - 1}"
    days = f"sequence(day_start_step - day_start_step % {hours}, {last} - ({last}) % {hours}, {hours}L)"
    kept = windows.where("subject_entity_id IS NOT NULL AND day_start_step IS NOT NULL").checkpoint()
    keyed = kept.select(F.struct("*").alias("w"), F.col("subject_entity_id").alias("_account"), F.expr(f"explode({days})").alias("_day"))
    found = rows.select(
        F.struct("step", *[c for c in columns if c != "step"]).alias("r"), F.col(account).alias("_account"), bucket_start("step", hours).alias("_day"),
        F.expr(f"CAST(pmod(xxhash64(tx_rowid), {SLICES}) AS INT)").alias(SLICE))
    inside = f"r.step BETWEEN w.day_start_step AND w.{last}"
    on = ["_account", "_day"]
    # A threshold of -1 turns broadcasts off.
    allowed = not windows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    if allowed and kept.count() <= BROADCAST_WINDOWS:
        return found.join(F.broadcast(keyed), on).where(inside).select("w", "r")
    copies = keyed.withColumn(SLICE, F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    return found.join(copies, [*on, SLICE]).where(inside).select("w", "r", SLICE)


def slice_of(found: DataFrame) -> list[str]:
    """The slice column, where ``found`` has one."""
    return [c for c in found.columns if c == SLICE]


def first_rows(found: DataFrame, order: Sequence[Column], limit: int, ties: bool = False, name: str = "position") -> DataFrame:
    """The first ``limit`` rows of each window in ``order``, numbered from 1; with ``ties``, all that share a rank up to it.

    ``found`` holds the windows' keys, and the slice if there is one, beside the rows.
    """
    rank = F.rank() if ties else F.row_number()
    # Spark cuts each task's rows to the limit before it sends them to their window or slice.
    for keys in ([*KEYS, SLICE], KEYS) if slice_of(found) else (KEYS,):
        found = found.withColumn(name, rank.over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col(name) <= limit)
    return found.drop(SLICE)
