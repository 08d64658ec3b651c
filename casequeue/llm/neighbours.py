"""Approximate nearest neighbours over robust-pruned directed graphs.

Vectors are spread over shards, and each shard has a graph.  Points enter in
growing batches: a greedy search from the shard's central point proposes
neighbours, and relaxed distance pruning keeps an edge only if no kept
neighbour is much closer to its end, which leaves short and long edges in all
directions.  A beam search then answers every query in every shard, and the
shards' answers are merged.

The largest inner product is a nearest-neighbour question once each vector
has one more component that brings all of a shard to the same norm.  Equal
vectors share a node.  Scores are computed from the original vectors.

Defined cases: vectors that are null, zero, of another length than most, or
that hold null or non-finite components take no part, nor do null ids.  Rows
that repeat an id count once, with the smallest of their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casequeue.llm.groups import gathered, runs
from casequeue.llm.vectors import dimension, usable

DEGREE, BEAM, RELAX = 32, 64, 1.2
SHARDS, SHARD_ROWS = 12, 100_000
QUERIES = 256


class Graph:
    """A pruned graph over the rows of ``points`` (equal norms, distinct)."""

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float32)
        self.edges = np.full((len(points), DEGREE), -1, np.int32)
        centre = self.points.mean(0)
        self.start = int((self.points @ centre).argmax()) if len(points) else 0
        order = np.random.default_rng(7).permutation(len(points))
        order = np.concatenate([[self.start], order[order != self.start]]).astype(np.int64) if len(points) else order
        done = 1
        while done < len(order):
            batch = order[done : done + min(done, 1024)]
            for at in range(0, len(batch), QUERIES):
                new = batch[at : at + QUERIES]
                self.edges[new] = self.prune(new, self.search(self.points[new])[0])
            self.link_back(batch)
            done += len(batch)

    def search(self, queries: np.ndarray, expand: int = 4, width: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The beam of the nearest nodes found for each query, nearest first, padded with -1, and their inner products."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(self.points) + 1), bool)
        seen[:, [self.start, -1]] = True
        beam = np.full((n, width), -1, np.int64)
        beam[:, 0] = self.start
        score = np.full((n, width), -np.inf, np.float32)
        score[:, 0] = queries @ self.points[self.start]
        fresh = beam >= 0
        while fresh.any():
            # The nearest nodes of each beam whose edges are not followed yet.
            at = np.argsort(~fresh, axis=1, kind="stable")[:, :expand]
            nodes = np.where(fresh[rows, at], beam[rows, at], -1)
            fresh[rows, at] = False
            near = np.where(nodes[:, :, None] >= 0, self.edges[nodes], -1).reshape(n, -1)
            near = np.where(seen[rows, near], -1, near)
            # A node reached over two edges at once counts once.
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            seen[rows, near] = True
            value = np.where(near >= 0, np.einsum("qkd,qd->qk", self.points[near], queries), -np.inf)
            beam, score, fresh = (np.concatenate(x, axis=1) for x in ((beam, near), (score, value), (fresh, near >= 0)))
            best = np.argsort(-score, axis=1, kind="stable")[:, :width]
            beam, score, fresh = beam[rows, best], score[rows, best], fresh[rows, best]
        return beam, score

    def prune(self, nodes: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """Keep up to DEGREE of the proposed neighbours, the nearest first, dropping those much closer to a kept one."""
        rows = np.arange(len(nodes))
        points = self.points[proposed]
        norm = float(np.square(self.points[0]).sum())
        own = 2 * (norm - np.einsum("qkd,qd->qk", points, self.points[nodes]))
        own[(proposed < 0) | (proposed == nodes[:, None])] = np.inf
        between = 2 * (norm - points @ points.transpose(0, 2, 1))
        kept = np.full((len(nodes), DEGREE), -1, np.int32)
        left = own.copy()
        for k in range(DEGREE):
            pick = left.argmin(1)
            alive = np.isfinite(left[rows, pick])
            if not alive.any():
                break
            kept[alive, k] = proposed[rows, pick][alive]
            left[RELAX**2 * between[rows, pick] <= own] = np.inf
            left[rows, pick] = np.inf
        return kept

    def link_back(self, batch: np.ndarray) -> None:
        """Add the reverse of the batch's edges, pruning nodes that get too many."""
        ends, starts = self.edges[batch].ravel(), np.repeat(batch, DEGREE)
        starts, ends = starts[ends >= 0], ends[ends >= 0]
        order = np.argsort(ends, kind="stable")
        starts, ends = starts[order], ends[order]
        nodes, first, count = np.unique(ends, return_index=True, return_counts=True)
        place = np.arange(len(ends)) - np.repeat(first, count)
        some = place < DEGREE
        added = np.full((len(nodes), DEGREE), -1, np.int64)
        added[np.repeat(np.arange(len(nodes)), count)[some], place[some]] = starts[some]
        for at in range(0, len(nodes), QUERIES):
            to = nodes[at : at + QUERIES]
            both = np.concatenate([self.edges[to], added[at : at + QUERIES]], axis=1)
            both.sort(axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            self.edges[to] = self.prune(to, both)


class Shard:
    """The vectors of one shard with their graph."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order] + 0.0
        raw = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
        _, first, which = np.unique(raw, return_index=True, return_inverse=True)
        self.vectors = vectors[first]
        by = np.argsort(which, kind="stable")
        self.ids, self.at = ids[by], np.concatenate([[0], np.cumsum(np.bincount(which))])
        square = np.square(self.vectors).sum(1)
        self.scale = float(np.sqrt(square.max()))
        more = np.sqrt(np.maximum(square.max() - square, 0))
        self.graph = Graph(np.column_stack([self.vectors, more]) / self.scale)

    def nearest(self, asked: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
        flat = np.column_stack([queries / np.sqrt(np.square(queries).sum(1, keepdims=True)), np.zeros(len(queries))])
        # One vector more than asked for, since a query may find itself.
        beams, _ = self.graph.search(flat.astype(np.float32), width=max(BEAM, k + 1))
        for query, vector, beam in zip(asked.tolist(), queries, beams):
            beam = beam[beam >= 0]
            score = (self.vectors[beam] * vector).sum(1)
            found = 0
            for i in np.argsort(-score, kind="stable"):
                # Of equal vectors, those with the smallest ids come first.
                ids = self.ids[self.at[beam[i]] : self.at[beam[i] + 1]][: k + 1]
                ids = ids[ids != query][:k]
                yield from ((query, x, score[i]) for x in ids.tolist())
                found += len(ids)
                if found >= k:
                    break


def _search(size: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in runs(batches):
            ids, vectors, shard = [], [], None
            for batch in group:
                rows, values = usable(batch["vector"], size)
                found, asks = batch["id"].to_numpy()[rows], batch["asks"].to_numpy(zero_copy_only=False)[rows]
                ids.append(found[~asks])
                vectors.append(values[~asks])
                if not asks.any():
                    continue
                if shard is None and sum(map(len, ids)):
                    shard = Shard(np.concatenate(ids), np.concatenate(vectors))
                if shard is None:
                    continue
                asked, queries = found[asks], values[asks]
                for at in range(0, len(asked), QUERIES):
                    out = list(shard.nearest(asked[at : at + QUERIES], queries[at : at + QUERIES], k))
                    if out:
                        query, near, score = zip(*out)
                        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(near, pa.int64()), pa.array(score, pa.float64())], ["query_id", "vec_id", "score"])

    return run


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, itself left out: ``query_id, rank, vec_id, score``."""

    def once(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return df.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))

    size = dimension(rows, vector)
    shards = max(SHARDS, -(-rows.count() // SHARD_ROWS))
    own = once(rows).select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("task"), "id", "vector", F.lit(False).alias("asks"))
    asks = once(queries).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("task"), "id", "vector", F.lit(True).alias("asks"))
    found = gathered(own.union(asks), "asks").mapInArrow(_search(size, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
