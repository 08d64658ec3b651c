"""Rows that travel between tasks as compressed blocks.

A corpus makes many small rows per document.  Packing a batch's rows for one
task into one compressed block costs Spark one row instead of thousands, and
texts of many documents compress far better together than one by one.
Every packed table has the columns ``task``, ``role`` and ``payload``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casequeue.llm.arrow_text import slices
from casequeue.llm.encoding import ranges

SCHEMA = "task long, role int, payload binary"
_ZSTD = pa.ipc.IpcWriteOptions(compression="zstd")


def pack(table: pa.Table | pa.RecordBatch, task: np.ndarray, role: int) -> pa.RecordBatch:
    """One block per task of the rows meant for it, in their order."""
    order = np.argsort(task, kind="stable")
    task, table = task[order], table.take(pa.array(order))
    cuts = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]])) if len(task) else np.zeros(0, int)
    blocks = []
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(task)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=_ZSTD) as writer:
            writer.write(table.slice(a, b - a))
        blocks.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(task[cuts], pa.int64()), pa.array(np.full(len(cuts), role, np.int32)), pa.array(blocks, pa.binary())], ["task", "role", "payload"])


def unpack(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Table]]:
    """Role and rows of every block."""
    for role, payload in zip(batch["role"].to_pylist(), batch["payload"]):
        yield role, pa.ipc.open_stream(payload.as_buffer()).read_all()


def document_tasks(ids: np.ndarray, tasks: int) -> np.ndarray:
    """The task that a document belongs to."""
    spread = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((spread >> np.uint64(33)) % np.uint64(tasks)).astype(np.int64)


def by_document(group: Iterator[pa.RecordBatch], roles: tuple[int, ...]) -> Iterator[tuple[pa.RecordBatch, pa.Table, np.ndarray]]:
    """For each block of documents its rows of the other roles, and the number of the document that each belongs to."""
    held, ids = None, []
    for batch in group:
        for role, table in unpack(batch):
            if role in roles:
                ids.append(table)
                continue
            if held is None:
                held = pa.concat_tables(ids).combine_chunks() if ids else None
                if held is not None:
                    held = held.take(pa.array(np.argsort(held["id"].to_numpy(), kind="stable")))
            for docs in slices(table.to_batches()):
                own = docs["id"].to_numpy(zero_copy_only=False)
                if held is None:
                    yield docs, None, np.zeros(0, np.int64)
                    continue
                sought = docs["id"].fill_null(-(1 << 63)).to_numpy()
                keys = held["id"].to_numpy()
                a, b = np.searchsorted(keys, sought), np.searchsorted(keys, sought, "right")
                yield docs, held.take(pa.array(ranges(a, b - a))), np.repeat(np.arange(len(own)), b - a)


def packed_documents(documents: DataFrame, tasks: int, role: int) -> DataFrame:
    """All columns of the documents, packed by :func:`document_tasks` of their ``id``; null ids go with id 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pack(batch, document_tasks(batch["id"].fill_null(0).to_numpy(), tasks), role)

    return documents.mapInArrow(run, SCHEMA)


def text_tasks(documents: DataFrame, size: int = 24 << 20) -> int:
    """How many tasks it takes to give each about ``size`` bytes of text."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(max(documents.sparkSession.sparkContext.defaultParallelism, -(-total // size)))


def others(documents: DataFrame, *used: str) -> Column:
    """The columns not named, as one struct ``rest``, so that their names cannot clash with an operator's own."""
    return F.struct(F.lit(None).cast("string").alias("_"), *(F.col(f"`{c}`") for c in documents.columns if c not in used)).alias("rest")


def restored(documents: DataFrame, *used: str) -> list[Column]:
    """The columns that :func:`others` put away."""
    return [F.col(f"rest.`{c}`") for c in documents.columns if c not in used]
