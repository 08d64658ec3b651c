"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept: poor and toxic
documents go, then lines and documents that nearly repeat earlier ones, then
long repeated passages; what is left is packed into sequences.  Every stage
but the last returns the columns it was given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casequeue.llm import lines, near_duplicates, packing, quality, repeats
from casequeue.session import new_work_dir


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in ``kept``, out of the way of those that operators add."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("kept"))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Packed documents, each row under an id of its own.

    Operators take rows that share an id for one document.  So where ids
    repeat, ``doc_id`` is a number given to the row; the numbers are stored,
    since they depend on how rows are read.
    """
    if docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        return _packed(docs)
    folder = new_work_dir(spark, "numbered_documents")
    number = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
    _packed(docs).withColumn("doc_id", number).write.parquet(folder)
    return spark.read.parquet(folder)


def _unpacked(bare: DataFrame, columns: list[str], changed: bool = True) -> DataFrame:
    """The documents' columns again; the length in characters follows a changed text."""
    found = {c: F.col("text") if c == "text" else F.col("kept")[c] for c in columns}
    if changed and "n_chars" in columns:
        found["n_chars"] = F.length("text").cast(bare.schema["kept"].dataType["n_chars"].dataType)
    return bare.select(*[column.alias(name) for name, column in found.items()])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier good than poor or toxic."""
    graded = quality.grade(_packed(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _unpacked(graded.where("good_probability >= 0.5"), docs.columns, changed=False)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one."""
    return _unpacked(lines.remove_lines(_numbered(spark, docs)), docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    bare = _numbered(spark, docs)
    found = near_duplicates.near_duplicates(bare.select("doc_id", "text")).where("not kept").select("doc_id").distinct()
    return _unpacked(bare.join(found, "doc_id", "left_anti"), docs.columns, changed=False)


# A code point that no text may hold stands in for genuine replacement characters.
REPLACED, STAND_IN = "\ufffd", "\ufdd0"


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long passages that occur earlier; characters cut by a passage's end go as well."""
    left = repeats.remove_repeats(_numbered(spark, docs))
    text = F.col("content").cast("string")
    marked = F.make_valid_utf8(F.replace(text, F.lit(REPLACED), F.lit(STAND_IN)))
    whole = F.replace(F.replace(marked, F.lit(REPLACED), F.lit("")), F.lit(STAND_IN), F.lit(REPLACED))
    return _unpacked(left.withColumn("text", F.when(F.is_valid_utf8(text), text).otherwise(whole)), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces with their places in training sequences."""
    cut = packing.pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.place(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("quality", good_documents),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("repeats", distinct_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored and read again by the next."""
    folder = new_work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
