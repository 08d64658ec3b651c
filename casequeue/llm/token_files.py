"""Token ids of a corpus as Parquet files that allow selective reads.

Documents are written in ascending order of id, one list of ids each.  Ids
are dictionary-encoded, since a tokenizer has few of them; the document ids,
which only rise, are delta-encoded.  Row groups and pages have bounded sizes
and page indexes, so a reader that asks for a range of documents, or for the
lengths alone, touches only those pages.

Defined cases: a null text is an empty one and gets the end id alone; rows
with a null document id come first; repeated ids keep all their rows; an
empty table makes files without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casequeue.llm.arrow_text import slices
from casequeue.llm.encoding import encoder, with_end

# Sizes of a row group and of a page in bytes, and the encodings by column.
FILE_FORMAT = {
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, offsets = with_end(*encoder(path).encode(batch["text"]), end_id)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(offsets), pa.int32()), lists], ["doc_id", "n_tokens", "input_ids"])

    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``text`` of every document, add ``end_id``, and write the ids under ``folder`` by rising ``doc_id``."""
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(_encode(tokenizer, end_id), "doc_id long, n_tokens int, input_ids array<int>")
    rows.write.options(**FILE_FORMAT).parquet(folder)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["input_ids"]
        ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        at = lists.offsets.to_numpy()
        sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])], pa.int64())
        counts = pa.array(np.diff(at).astype(np.int64))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], counts, sums, batch["file"]], ["doc_id", "n_tokens", "ids_crc32", "file"])


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files back: per document its place in the whole sequence of ids, its length and its checksum."""
    files = spark.read.parquet(folder).withColumn("file", F.input_file_name())
    rows = files.select("doc_id", "input_ids", "file").mapInArrow(
        _checksums, "doc_id long, n_tokens long, ids_crc32 long, file string")
    # Every file holds a range of document ids; file names stop rising with them above 100,000 files.
    lengths = spark.read.parquet(folder).select(F.input_file_name().alias("file"), "doc_id", "n_tokens")
    totals = lengths.groupBy("file").agg(F.sum("n_tokens").alias("in_file"), F.min("doc_id").alias("first"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("file", F.coalesce(F.sum("in_file").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return placed.join(totals, "file").select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
