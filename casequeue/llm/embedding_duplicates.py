"""Near-duplicate vectors by an inverted multi-index.

Each half of the unit vectors has a codebook of its own, and the product of
the two makes a grid of cells.  A vector lives in one cell and visits cells
from the nearest on (the multi-sequence traversal of the two sorted lists of
half distances).  A cell's distance is a lower bound for everything in it, so
the traversal stops where no linked vector can be left: the target recall is
one.  Every visit is verified with exact cosines.

Two cells need to meet once, so vectors visit only cells that come after their
own.  In many dimensions the bound leaves out few cells and every visit sends a
vector, so the cells are as large as a task can hold.  Equal vectors are
compared once, for all their copies.  Cells are cut into blocks of bounded
size, so a crowded cell is spread over tasks.

Defined cases: vectors that are null, zero, of another length than most, or
that hold null or non-finite components link with nothing, nor do vectors
with a null label.  Rows that repeat an id count as vectors of their own.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from casequeue.llm.groups import components, gathered, runs
from casequeue.llm.vectors import dimension, lists, usable
from casequeue.session import shared_dir

# Vectors that train the codebooks, vectors of one label aimed at per cell, and vectors in a block.
SAMPLE, CELL, BLOCK = 20_000, 50_000, 65_536
QUERIES = 256


def codebook(points: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``size`` clusters by Lloyd's algorithm."""
    centres = points[np.linspace(0, len(points) - 1, size).astype(int)]
    for _ in range(rounds):
        near = (np.square(centres).sum(1) - 2 * points @ centres.T).argmin(1)
        count = np.bincount(near, minlength=size)
        total = np.zeros_like(centres)
        np.add.at(total, near, points)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def half_distances(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's cell, and the squared distance it has at least from every cell of the codebook."""
    apart = np.square(centres).sum(1) - 2 * points @ centres.T
    near = apart.argmin(1)
    between = np.sqrt(np.square(centres[:, None] - centres).sum(2))
    gap = between[near]
    # A point's distance from the plane half-way between its own centre and another.
    bound = np.divide(apart - apart[np.arange(len(points)), near][:, None], 2 * gap, out=np.zeros_like(apart), where=gap > 0)
    return near, np.square(np.maximum(bound, 0))


def traverse(first: np.ndarray, second: np.ndarray, most: float) -> list[int]:
    """Cells of the grid by rising sum of the two half distances, until the sum exceeds ``most``."""
    rows, columns = first.argsort(), second.argsort()
    heap, found = [(first[rows[0]] + second[columns[0]], 0, 0)], []
    while heap and heap[0][0] <= most:
        _, i, j = heapq.heappop(heap)
        found.append(int(rows[i]) * len(second) + int(columns[j]))
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return found


def _prepare(size: int, kind: type):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = usable(batch["vector"], size)
            labelled = np.flatnonzero(batch["label"].is_valid().to_numpy(zero_copy_only=False)[rows])
            rows, values = rows[labelled], values[labelled] + 0.0
            keys = np.full(batch.num_rows, None, object)
            keys[rows] = [hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in values]
            at = np.full(batch.num_rows, -1)
            at[rows] = np.arange(len(rows))
            vectors = lists(values.astype(kind)).take(pa.array(at, mask=at < 0)) if len(rows) else pa.nulls(batch.num_rows, pa.list_(pa.from_numpy_dtype(kind)))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(keys, pa.binary()), vectors], ["id", "label", "key", "vector"])

    return run


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return values / np.sqrt(np.square(values).sum(1, keepdims=True))


def _index(books: tuple[np.ndarray, np.ndarray], most: float):
    half = books[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(batch["vector"], half + books[1].shape[1])
            (a, first), (b, second) = half_distances(unit[:, :half], books[0]), half_distances(unit[:, half:], books[1])
            home = a * len(books[1]) + b
            # The own cell and later ones; vectors of earlier cells come here.
            visits = [[own, *(cell for cell in traverse(x, y, most) if cell > own)] for own, x, y in zip(home.tolist(), first, second)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["copies"], batch["label"], batch["vector"], pa.array(home, pa.int32()), pa.array(visits, pa.list_(pa.int32()))],
                                             ["id", "copies", "label", "vector", "home", "visits"])

    return run


class _Block:
    """Vectors held by a task, with the links found to each and the sets that links merge them into."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, threshold: float):
        self.ids, self.copies, self.vectors, self.threshold = ids, copies, vectors, threshold
        self.short = vectors.astype(np.float32)
        self.root, self.count = np.arange(len(ids)), np.zeros(len(ids), np.int64)

    def meet(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, visitors: bool) -> Iterator[pa.RecordBatch]:
        """Links of the given vectors to those held; held ones count them only for ``visitors`` from elsewhere."""
        for at in range(0, len(ids), QUERIES):
            some = slice(at, at + QUERIES)
            # Short numbers leave out what is surely no link; the rest is computed in full.
            near = vectors[some].astype(np.float32) @ self.short.T >= self.threshold - 1e-4
            asked, held = at + np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            linked = (vectors[asked] @ self.vectors[held].T >= self.threshold) & (ids[asked, None] != self.ids[held])
            hit = linked.any(1)
            if hit.any():
                asked, linked = asked[hit], linked[hit]
                if visitors:
                    self.count[held] += copies[asked] @ linked
                yield _links(ids[asked], linked @ self.copies[held], self.ids[self._merge(linked, held)])

    def _merge(self, linked: np.ndarray, held: np.ndarray) -> np.ndarray:
        """Merge the held vectors' sets that a visitor links; gives each visitor's root."""
        none = np.iinfo(np.int64).max
        while True:
            root = self.root[held]
            query = np.where(linked, root, none).min(1)
            low = np.where(linked, query[:, None], none).min(0)
            target = np.arange(len(self.root))
            np.minimum.at(target, root, np.minimum(low, root))
            new = target[self.root]
            new = target[new]
            if (new == self.root).all():
                return query
            self.root = new

    def links(self) -> pa.RecordBatch:
        """What is known of the held vectors after all visits."""
        some = np.flatnonzero((self.count > 0) | (self.root != np.arange(len(self.root))))
        return _links(self.ids[some], self.count[some], self.ids[self.root[some]])


def _verify(threshold: float, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in runs(batches):
            own, block = [], None
            for batch in group:
                asks = batch["asks"].to_numpy(zero_copy_only=False)
                for rows, visitors in ((batch.filter(pa.array(~asks)), False), (batch.filter(pa.array(asks)), True)):
                    if not rows.num_rows:
                        continue
                    found = rows["id"].to_numpy(), rows["copies"].to_numpy(), _unit(rows["vector"], size)
                    if not visitors:
                        own.append(found)
                        continue
                    if block is None:
                        block = _Block(*(np.concatenate(x) for x in zip(*own)), threshold)
                    yield from block.meet(*found, True)
            block = block or _Block(*(np.concatenate(x) for x in zip(*own)), threshold)
            yield from block.meet(block.ids, block.copies, block.vectors, False)
            yield block.links()

    return run


def _links(a: np.ndarray, count: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(count.astype(np.int64)), pa.array(b)], ["a", "n", "b"])


def near_duplicates(rows: DataFrame, threshold: float = 0.98, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per vector: how many others of its label have a cosine of ``threshold`` or more, and the smallest id linked to it."""
    spark = rows.sparkSession
    shared_dir(spark)
    size = dimension(rows, vector)
    # Single-precision vectors stay as short as they are between tasks.
    short = rows.schema[vector].dataType == ArrayType(FloatType(), rows.schema[vector].dataType.containsNull)
    kind = "array<float>" if short else "array<double>"
    rows = rows.select(F.col(id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    keyed = rows.mapInArrow(_prepare(size, np.float32 if short else np.float64), f"id long, label string, key binary, vector {kind}")
    distinct = keyed.where("key is not null and id is not null").groupBy("label", "key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")).checkpoint()
    sample = distinct.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    if not len(sample):
        return rows.select(F.col("id").alias(id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    _, points = usable(sample, size)
    points /= np.sqrt(np.square(points).sum(1, keepdims=True))
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    side = int(min(256, len(points), max(2, np.ceil((most / CELL) ** 0.5))))
    books = codebook(points[:, : size // 2], side), codebook(points[:, size // 2 :], side)
    # Unit vectors with this cosine lie this far apart, squared; the rest covers rounding.
    placed = distinct.mapInArrow(_index(books, 2 - 2 * threshold + 1e-9), f"id long, copies long, label string, vector {kind}, home int, visits array<int>")
    blocks = placed.groupBy("label", F.col("home").alias("cell")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    work = placed.withColumn("cell", F.explode("visits")).join(F.broadcast(blocks), ["label", "cell"]).withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    work = work.withColumn("block", F.explode(F.expr("sequence(if(cell = home, own, 0L), blocks - 1)")))
    work = work.select(F.xxhash64("label", "cell", F.col("block").cast("long")).alias("task"), "id", "copies", "vector",
                       ((F.col("cell") != F.col("home")) | (F.col("block") != F.col("own"))).alias("asks"))
    links = gathered(work, "asks").mapInArrow(_verify(threshold, size), "a long, n long, b long").checkpoint()
    found = distinct.select("label", "key", "id", "copies").join(links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n")), "id", "left")
    found = found.join(components(links), "id", "left").select(
        "label", "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = keyed.select("id", "label", "key").join(found, ["label", "key"], "left")
    out = out.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.select(F.col("id").alias(id), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
