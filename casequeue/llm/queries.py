"""The corpus operators applied to a folder of corpus tables.

Each function takes a session and the folder that holds ``documents``,
``embeddings`` and ``labels`` as Parquet, runs one operator with its
production settings over the whole table, and returns the full result.
Tokenizer files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casequeue.llm import byte_pairs, embedding_duplicates, language_model, lines, mixing, near_duplicates, neighbours, packing, quality, repeats, token_files
from casequeue.session import new_work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    cut = packing.pieces(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))
    return packing.place(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, and index what the files hold."""
    folder = new_work_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, root, "documents"), folder, _tokenizer("byte_bpe_50k.json"))
    return token_files.token_index(spark, folder)


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = byte_pairs.encode_and_decode(_table(spark, root, "documents"), ranks)
    ids = F.array_join(F.col("input_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("input_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth one."""
    rows = _table(spark, root, "embeddings")
    return neighbours.nearest(rows, rows.where(F.col("vec_id") % 20 == 0))


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and groups among all vectors of a label."""
    return embedding_duplicates.near_duplicates(_table(spark, root, "embeddings"))


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Every document's grade, and whether it is good enough to train on."""
    graded = quality.grade(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "labels"))
    return graded.select("doc_id", "expected_grade", "good_probability", (F.col("good_probability") >= 0.5).alias("kept"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), size=3, share=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes that occur earlier."""
    found = repeats.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    return lines.remove_lines(_table(spark, root, "documents").select("doc_id", "text"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability by the language model and by word frequencies."""
    return language_model.score(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes.

    The sources, by name, weigh 3, 1 and 2 in turn, and no document is taken
    more than twice.
    """
    documents = _table(spark, root, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = documents.select("source").distinct().withColumn("weight", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (place - 1) % 3 + 1))
    mixed = mixing.mix(documents, weights, share=1.5, repeats=2)
    taken = mixed.pieces.groupBy("stream", "begins").agg(F.sum("length").alias("taken")).withColumn("some", F.lit(True))
    # Documents without words share their place with the next one, and are in no piece.
    rows = mixed.documents.withColumn("some", F.col("size") > 0).join(taken, ["stream", "begins", "some"], "left")
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
