"""A trie over the turns of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are sorted by their sequences of turns and cut into shards of
neighbours, however common an opening or a whole conversation is.  A shard's
distinct turns get dense numbers, and its trie is packed into a double array:
the child of node ``s`` by turn ``c`` is slot ``base[s] + c``, provided that
``check`` there names ``s``.  Walking every sequence through the arrays gives
the nodes and their counts.

Only nodes on a shard's first or last sequence can also occur in another
shard.  Those upper nodes are added up over all shards.  Where two shards
meet, the nodes that both hold are counted once, which takes only the last
sequence of the one and the first of the other.

Defined cases: turns are ordered by number, a null number first, equal ones by
role and then in a fixed order that does not depend on that of the rows;
repeated rows are turns of their own; a null role or text counts as empty.  A
null conversation id is left out.  Equal conversations are counted before they
are sent anywhere.  A text may be of any length, since only its digest and
number of words travel; one conversation's digests must fit in a row.  Without
conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casequeue.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"

# A turn within a path: its digest, then its number of words.
TURN = np.dtype([("high", ">u8"), ("low", ">u8"), ("words", ">u4")])

SHARDS, SHARD_TURNS, SMALL = 12, 200_000, 20_000

# The root's slot, and what ``check`` holds for slots without a parent.
ROOT, FREE, TOP = 0, -1, -2


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``, each named by its smallest conversation and its depth, and ``members``: the node at which a conversation ends.

    ``node`` links the two; it is null for nodes at which no conversation ends.
    """

    nodes: DataFrame
    members: DataFrame


class DoubleArray:
    """A trie in two arrays.  ``rows`` sequences of dense codes lie end to end, equal openings next to each other."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.base, self.check, self.low = np.zeros(1024, np.int64), np.full(1024, FREE, np.int64), 1
        self.check[ROOT] = TOP
        self.end = 1
        at, live, depth = np.full(len(starts), ROOT), np.flatnonzero(lengths > 0), 0
        while len(live):
            node, code = at[live], codes[starts[live] + depth]
            new = np.concatenate([[True], (node[1:] != node[:-1]) | (code[1:] != code[:-1])])
            self.add(node[new], code[new])
            at[live] = self.child(node, code)
            depth += 1
            live = live[lengths[live] > depth]

    def child(self, node: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The children of nodes by codes, or -1."""
        slot = self.base[node] + code
        inside = (slot >= 0) & (slot < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slot, ROOT)] == node), slot, -1)

    def grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE, np.int64)])

    def free(self, n: int) -> np.ndarray:
        """The lowest ``n`` free slots."""
        span = 2 * n + 64
        while True:
            self.grow(self.low + span)
            found = np.flatnonzero(self.check[self.low : self.low + span] == FREE)[:n] + self.low
            if len(found) == n:
                self.low = int(found[0])
                return found
            span *= 2

    def add(self, nodes: np.ndarray, codes: np.ndarray) -> None:
        """Give each node a base at which the slots of all its codes are free; a node's codes are next to each other."""
        first = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
        count = np.diff(np.concatenate([first, [len(nodes)]]))
        # Nodes with several children look for a gap that takes them all, or go behind everything.
        for at, n in zip(first[count > 1].tolist(), count[count > 1].tolist()):
            own = codes[at : at + n]
            apart = own - own.min()
            starts = self.free(max(1, 1024 // n))
            self.grow(int(starts[-1] + apart.max()) + 1)
            fits = (self.check[starts[:, None] + apart] == FREE).all(axis=1)
            start = int(starts[fits.argmax()]) if fits.any() else self.end
            self.grow(start + int(apart.max()) + 1)
            self.base[nodes[at]] = start - own.min()
            self.check[start + apart] = nodes[at]
            self.end = max(self.end, start + int(apart.max()) + 1)
        # Those with a single child fill the gaps.
        single = first[count == 1]
        if len(single):
            slots = self.free(len(single))
            self.base[nodes[single]] = slots - codes[single]
            self.check[slots] = nodes[single]
            self.end = max(self.end, int(slots[-1]) + 1)


def _codes(turns: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Dense numbers of the distinct turns, by the depth at which they first occur, so that siblings are close."""
    order = np.lexsort((turns["low"], turns["high"]))
    high, low = turns["high"][order], turns["low"][order]
    new = np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
    which = np.empty(len(turns), np.int64)
    which[order] = np.cumsum(new) - 1
    by_depth = np.argsort(depth, kind="stable")
    _, first = np.unique(which[by_depth], return_index=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    return rank[which]


def _digest(path: bytes) -> bytes:
    return hashlib.md5(path, usedforsecurity=False).digest()


def _prefixes(path: bytes) -> list[bytes]:
    """The keys of the nodes along a path, from the root."""
    state, keys = hashlib.md5(usedforsecurity=False), []
    for at in range(0, len(path) + 1, TURN.itemsize):
        keys.append(state.digest())
        state.update(path[at : at + TURN.itemsize])
    return keys


NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, used long, words long, "
         "ends binary, shared binary, parent binary, first binary, last binary")


SCHEMA = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in (c.split() for c in NODES.split(", "))])


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard of distinct sorted paths, and a row with its first and last path."""
    found = [b for b in batches if b.num_rows]
    if not found:
        return
    table = pa.Table.from_batches(found)
    paths, copies, ids = table["path"].to_pylist(), table["copies"].to_numpy(), table["conv_id"].to_numpy()
    lengths = np.array([len(p) for p in paths]) // TURN.itemsize
    starts = np.cumsum(lengths) - lengths
    turns = np.frombuffer(b"".join(paths), TURN)
    codes = _codes(turns, np.arange(len(turns)) - np.repeat(starts, lengths))
    trie = DoubleArray(codes, starts, lengths)

    # Walk all sequences from the root, one turn at a time.
    size = len(trie.check)
    members, smallest, depth_of, words = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64), np.zeros(size, np.int64)
    node, live, depth, levels = np.full(len(paths), ROOT), np.arange(len(paths)), 0, []
    while len(live):
        if depth:
            node[live] = trie.child(node[live], codes[starts[live] + depth - 1])
            words[node[live]] = turns["words"][starts[live] + depth - 1]
        np.add.at(members, node[live], copies[live])
        np.minimum.at(smallest, node[live], ids[live])
        levels.append(np.unique(node[live]))
        depth_of[levels[-1]] = depth
        depth += 1
        live = live[lengths[live] >= depth]

    # Add up subtrees from the deepest nodes to the root.
    children, leaves = np.bincount(trie.check[np.concatenate([[], *levels[1:]]).astype(np.int64)], minlength=size), np.zeros(size, np.int64)
    used, plain = members * words, words.copy()
    leaves[children == 0] = 1
    for level in reversed(levels[1:]):
        for total in (leaves, used, plain):
            np.add.at(total, trie.check[level], total[level])

    nodes = np.concatenate(levels)
    ends, shared = np.full(size, None, object), np.full(size, None, object)
    ends[node] = [_digest(p) for p in paths]
    for row in {0, len(paths) - 1}:
        at = ROOT
        for depth, key in enumerate(_prefixes(paths[row])):
            at = int(trie.child(np.array([at]), codes[starts[row] + depth - 1 : starts[row] + depth])[0]) if depth else ROOT
            shared[at] = key
    above = trie.check[nodes]
    parent = np.where(depth_of[nodes] > 0, shared[above], None)
    # A parent that other shards may hold too is named by its key until its smallest conversation is known.
    unknown = (depth_of[nodes] == 0) | np.array([key is not None for key in parent])
    columns = [smallest[nodes], depth_of[nodes], pa.array(smallest[above], mask=unknown), members[nodes], children[nodes], leaves[nodes],
               used[nodes], plain[nodes], *[pa.array(c, pa.binary()) for c in (ends[nodes], shared[nodes], parent)], *[pa.nulls(len(nodes), pa.binary())] * 2]
    yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema=SCHEMA)
    yield pa.RecordBatch.from_pylist([{"first": paths[0], "last": paths[-1]}], schema=SCHEMA)


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What nodes held by two neighbouring shards count twice, as negative numbers."""
    for batch in batches:
        rows = []
        for last, first in zip(batch["last"].to_pylist(), batch["next"].to_pylist()):
            ours, theirs = (np.frombuffer(p, TURN) for p in (last, first))
            n = min(len(ours), len(theirs))
            differ = np.flatnonzero(ours[:n] != theirs[:n])
            both = int(differ[0]) if len(differ) else n
            words = np.concatenate([[0], ours["words"][:both].astype(np.int64)])
            below = np.cumsum(words[::-1])[::-1]
            # The last sequence looked like a leaf of its shard if the next one continues it.
            for depth, key in enumerate(_prefixes(last[: both * TURN.itemsize])):
                rows.append({"shared": key, "n_children": -int(depth < both), "n_leaves": -int(both == len(ours)), "words": -int(below[depth])})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([SCHEMA.field(n) for n in ("shared", "n_children", "n_leaves", "words")]))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's sequence of turns as ``path``, digests and numbers of words end to end."""
    role, text = "coalesce(role, '')", "coalesce(text, '')"
    rows = turns.where("conv_id IS NOT NULL").selectExpr(
        "conv_id", f"struct(turn, {role} AS role, concat(md5(concat(length({role}), ':', {role}, {text})), "
        f"lpad(hex(regexp_count({text}, r'{WORD}')), 8, '0')) AS turn_key) AS item")
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    items = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return items.selectExpr("CAST(conv_id AS BIGINT) AS conv_id", "unhex(array_join(transform(items, t -> t.turn_key), '')) AS path")


def build(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name conversations that have no turns; they end at
    the root.  Per node: ``n_convs`` conversations start with it, ``n_children``
    turns follow it, ``n_leaves`` endings lie below it or at it, and
    ``saved_tokens`` words need not be read again if each node from it down is
    read once instead of once for every conversation.
    """
    spark, folder = turns.sparkSession, new_work_dir(turns.sparkSession, "prefix_tries")
    _paths(turns, conversations).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    total = paths.agg(F.sum(F.length("path"))).first()[0] or 0
    shards = max(SHARDS, -(-total // (TURN.itemsize * SHARD_TURNS)))
    distinct = paths.groupBy("path").agg(F.count("*").alias("copies"), F.min("conv_id").alias("conv_id"))
    distinct.repartitionByRange(shards, "path").sortWithinPartitions("path").mapInArrow(_shard, NODES).write.parquet(f"{folder}/nodes")
    found = spark.read.parquet(f"{folder}/nodes")

    # One row a shard.
    meet = found.where("first IS NOT NULL").select("last", F.lead("first").over(Window.orderBy("first")).alias("next")).where("next IS NOT NULL")
    twice = meet.mapInArrow(_overlaps, "shared binary, n_children long, n_leaves long, words long")
    parts = found.where("shared IS NOT NULL").unionByName(twice, allowMissingColumns=True)
    upper = parts.groupBy("shared").agg(
        *[F.min(c).alias(c) for c in ("conv_id", "depth", "parent", "ends")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "used", "words")])
    upper.write.parquet(f"{folder}/upper")
    upper = spark.read.parquet(f"{folder}/upper")

    nodes = found.where("shared IS NULL AND first IS NULL").unionByName(upper, allowMissingColumns=True)
    names = upper.select(F.col("shared").alias("parent"), F.col("conv_id").alias("named"))
    named = nodes.join(F.broadcast(names) if names.count() <= SMALL else names, "parent", "left")
    return PrefixTrie(
        named.selectExpr("conv_id", "depth", "coalesce(named, parent_conv_id) AS parent_conv_id", "n_convs", "n_children", "n_leaves",
                         "used - words AS saved_tokens", "ends AS node"),
        paths.selectExpr("conv_id", "unhex(md5(path)) AS node"))
