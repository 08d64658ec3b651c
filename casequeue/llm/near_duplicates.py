"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles.  Every hash function gives two
signature values, the smallest and the largest hash of the set, so half as
many functions do.  Documents that agree in a band of values become
candidates, and the groups that candidates form are then checked on the full
sets: a link needs the set similarity asked for, not a similar signature.

Equal sets are compared once.  A group is checked against a bounded block of
its documents, copied to as many tasks as the group needs; where a large group
stays apart after that, the documents outside its main part are checked
against all of it.  So no task holds a whole group, no pair of a group is
missed, and a group of near copies costs its size, not its square.

Defined cases: a null or empty text, or one of blanks, has no shingles and
links with nothing; a null id links with nothing and is kept; rows that
repeat an id are one document for links, and each row is returned; other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casequeue.llm.arrow_text import mix, shingle_sets, slices
from casequeue.llm.encoding import ranges
from casequeue.llm.groups import components, gathered, runs
from casequeue.session import shared_dir

HASHES = 72
# The chance of missing a pair right at the threshold, which sets the width of the bands.
MISSED = 1e-4
# Shingles of the documents that a task holds to compare others with.
BLOCK = 400_000

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def band_rows(similarity: float) -> int:
    """The most values per band that miss a pair of this similarity with a chance below MISSED."""
    fits = [r for r in range(1, 2 * HASHES) if (1 - similarity**r) ** (2 * HASHES // r) < MISSED]
    return max(fits, default=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of the set under every hash function."""
    low, high = np.full(HASHES, ~np.uint64(0)), np.zeros(HASHES, np.uint64)
    for at in range(0, len(shingles), 4096):
        hashed = shingles[at : at + 4096, None] * _FACTORS
        low, high = np.minimum(low, hashed.min(0)), np.maximum(high, hashed.max(0))
    return np.column_stack([low, high]).ravel()


def _mark(size: int, rows: int):
    bands = 2 * HASHES // rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch["text"], size)
            values = np.array([signature(s) for s in sets])[:, : bands * rows].reshape(len(sets), bands, rows)
            keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sets), 1))
            for k in range(rows):
                keys = mix(keys ^ values[:, :, k])
            offsets = pa.array(np.arange(len(sets) + 1) * bands, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64)))],
                ["id", "n", "key", "bands"])

    return run


class Block:
    """Documents' sets, indexed by shingle to count what others share with each of them."""

    def __init__(self, ids: list[int], sets: list[np.ndarray]):
        self.ids, self.sizes = np.array(ids, np.int64), np.array([len(s) for s in sets], np.int64)
        self.root = np.arange(len(ids))
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], owner[order]

    def linked(self, doc: int, shingles: np.ndarray, share: int) -> np.ndarray:
        first, last = np.searchsorted(self.values, shingles), np.searchsorted(self.values, shingles, "right")
        common = np.bincount(self.owner[ranges(first, last - first)], minlength=len(self.ids))
        fits = 100 * common >= share * (len(shingles) + self.sizes - common)
        return np.flatnonzero(fits & (self.ids != doc))

    def merge(self, linked: np.ndarray) -> int:
        """Put the linked documents into one set; gives its first document."""
        roots = np.unique(self.root[linked])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots[1:])] = roots[0]
        return int(self.ids[roots[0]])


def _compare(size: int, share: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int]] = []
        for _, group in runs(batches):
            ids, sets, block = [], [], None
            for batch in slices(group):
                for doc, asks, found in zip(batch["id"].to_pylist(), batch["asks"].to_pylist(), shingle_sets(batch["text"], size)):
                    if not asks:
                        ids.append(doc)
                        sets.append(found)
                        continue
                    if not ids:
                        # Few long documents can leave a block without any.
                        continue
                    block = block or Block(ids, sets)
                    if len(linked := block.linked(doc, found, share)):
                        out.append((doc, block.merge(linked)))
            if block is not None:
                moved = np.flatnonzero(block.root != np.arange(len(block.ids)))
                out += zip(block.ids[moved].tolist(), block.ids[block.root[moved]].tolist())
            if len(out) > 10_000:
                yield _pairs(out)
                out = []
        if out:
            yield _pairs(out)

    return run


def _pairs(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _links(held: DataFrame, asked: DataFrame, size: int, share: int) -> DataFrame:
    """Links between the held documents, in blocks of their ``block`` of ``blocks``, and the asked ones of a group.

    ``held`` is copied to ``parts`` tasks per block, and each asked document goes to one of them.
    """
    columns = [F.xxhash64("group", "block", "part").alias("task"), "id", "text"]
    long = lambda name: F.col(name).cast("long")
    own = held.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), long("parts") - 1)))
    ask = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), long("blocks") - 1)))
    ask = ask.withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), long("parts")))
    work = own.select(*columns, F.lit(False).alias("asks")).union(ask.select(*columns, F.lit(True).alias("asks")))
    return gathered(work, "asks").mapInArrow(_compare(size, share), "a long, b long")


def near_duplicates(documents: DataFrame, size: int = 5, share: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its number of distinct shingles of ``size`` words and the smallest id linked to it, directly or not.

    Two documents are linked if they share at least ``share`` percent of their shingles.
    """
    shared_dir(documents.sparkSession)
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    marks = rows.mapInArrow(_mark(size, band_rows(share / 100)), "id long, n long, key binary, bands array<long>").checkpoint()
    distinct = marks.where("n > 0 and id is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    bands = distinct.select("id", F.explode("bands").alias("band"))
    first = bands.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("band", "first")
    groups = components(bands.join(first, "band").select(F.col("id").alias("a"), F.col("first").alias("b")))
    groups = groups.select("id", F.col("component").alias("group"))
    sizes = groups.join(distinct.select("id", "n"), "id")
    total = sizes.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK).alias("parts"))
    members = rows.join(sizes.join(total, "group"), "id").withColumn("share", F.pmod(F.xxhash64("id"), "parts")).checkpoint()

    # Every document against the first block of its group.
    links = _links(members.where("share = 0").withColumn("block", F.lit(0).cast("long")), members.withColumn("blocks", F.lit(1)), size, share).checkpoint()
    large = members.where("parts > 1")
    if not large.isEmpty():
        # What lies outside the main part of a large group, against all of the group.
        sets = large.select("group", "id", "n", "parts", "share").join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
        main = sets.groupBy("group", "component").count().withColumn(
            "rank", F.row_number().over(Window.partitionBy("group").orderBy(F.desc("count"), "component"))).where("rank = 1")
        rest = sets.where("share > 0").join(main, ["group", "component"], "left_anti").select("group", "id", "n").checkpoint()
        blocks = rest.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
        held = large.join(rest.select("id"), "id", "left_semi").join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("id", F.lit(2)), "blocks"))
        links = links.union(_links(held, large.where("share > 0").join(blocks, "group"), size, share)).checkpoint()

    found = distinct.select("key", "id").join(components(links), "id", "left").select("key", F.coalesce("component", "id").alias("component"))
    out = marks.select("id", "n", "key").join(found, "key", "left").withColumn("component", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
    return out.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
                      F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))
