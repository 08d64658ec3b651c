"""Pack tokenized documents into as few training sequences as possible.

Documents longer than a sequence are cut; every piece then has at most
``capacity`` tokens.  Packing is bin completion with branch and bound: the
largest piece left opens a sequence, the undominated fillings of its gap are
tried from the least waste on, and a branch ends when its waste shows that it
cannot beat the best solution.  Best-fit decreasing gives the first solution.

Pieces are packed in blocks of bounded size, spread over tasks; a block costs
at most one sequence that could have been shared with another.

Defined cases: a null text is an empty document, which still has its end id;
repeated rows are packed once each; an empty table packs into nothing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casequeue.llm.arrow_text import slices
from casequeue.llm.encoding import encoder, with_end
from casequeue.session import shared_dir

BLOCK = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _cut(path: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, offsets = with_end(*encoder(path, spaces=False).encode(batch["text"]), end_id)
            size = np.diff(offsets)
            count = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * capacity
            length = np.minimum(size[row] - start, capacity)
            raw, at = ids.astype("<i4", copy=False).tobytes(), 4 * (offsets[row] + start)
            parts = [raw[a:b] for a, b in zip(at.tolist(), (at + 4 * length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(parts, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    return run


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each length, largest first, goes to the fullest bin that has room."""
    gaps: list[tuple[int, int]] = []
    bins: list[list[int]] = []
    for n in sorted(lengths, reverse=True):
        at = bisect_left(gaps, (n, -1))
        if at == len(gaps):
            bins.append([n])
            left, k = capacity - n, len(bins) - 1
        else:
            left, k = gaps.pop(at)
            bins[k].append(n)
            left -= n
        if left:
            insort(gaps, (left, k))
    return bins


def _filled(counts: np.ndarray, first: int, gap: int) -> tuple[int, ...]:
    """Fill a gap from the piece ``first`` on: the largest piece that fits, time and again, until two pieces fill the rest exactly."""
    fill, rest = [first], gap - first
    counts[first] -= 1
    while len(small := np.flatnonzero(counts[: rest + 1])):
        pairs = small[counts[rest - small] > (2 * small == rest)]
        fill += [int(pairs[-1]), rest - int(pairs[-1])] if len(pairs) and small[-1] < rest else [int(small[-1])]
        counts[fill[-1]] -= 1
        if len(pairs) and small[-1] < rest:
            counts[fill[-2]] -= 1
            break
        rest -= fill[-1]
    np.add.at(counts, fill, 1)
    return tuple(sorted(fill, reverse=True))


def fillings(counts: np.ndarray, gap: int, limit: int = 8) -> list[tuple[int, ...]]:
    """Undominated ways to fill a gap with as many pieces as fit, least waste first; one without waste beats all others."""
    if gap <= 0 or not counts[: gap + 1].any():
        return [()]
    if counts[gap]:
        return [(gap,)]
    found: dict[tuple[int, ...], int] = {}
    for first in np.flatnonzero(counts[: gap + 1])[::-1][:64].tolist():
        fill = _filled(counts, first, gap)
        found[fill] = gap - sum(fill)
        if not found[fill]:
            return [fill]
        if len(found) >= limit:
            break
    return sorted(found, key=lambda f: (found[f], [-x for x in f]))


def complete_bins(lengths: list[int], capacity: int, nodes: int = 20_000) -> list[list[int]]:
    """Pack lengths into the fewest bins found within ``nodes`` steps beyond one for each length; optimal when the total waste bound is met."""
    best, nodes = best_fit(lengths, capacity), nodes + len(lengths)
    total = sum(lengths)
    least = -(-total // capacity)
    counts = np.bincount(np.array(lengths, np.int64), minlength=capacity + 1) if lengths else np.zeros(capacity + 1, np.int64)
    counts[0] = 0
    bins: list[list[int]] = []
    choices: list[tuple[int, list[tuple[int, ...]]]] = []
    waste = 0
    while len(best) > least and nodes > 0:
        nodes -= 1
        left = np.flatnonzero(counts)
        if waste <= (len(best) - 1) * capacity - total:
            if len(left):
                first = int(left[-1])
                counts[first] -= 1
                choices.append((first, fillings(counts, capacity - first)[::-1]))
                counts[first] += 1
            else:
                best = [list(b) for b in bins]
        # Take the next filling of the deepest bin that has one left.
        while choices:
            if len(bins) == len(choices):
                undone = bins.pop()
                np.add.at(counts, undone, 1)
                waste -= capacity - sum(undone)
            first, options = choices[-1]
            if options:
                bins.append([first, *options.pop()])
                np.subtract.at(counts, bins[-1], 1)
                waste += capacity - sum(bins[-1])
                break
            choices.pop()
        else:
            break
    return best


def _pack(capacity: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        order = np.argsort(-lengths, kind="stable")
        waiting: dict[int, list[int]] = {}
        for row in order[::-1].tolist():
            waiting.setdefault(int(lengths[row]), []).append(row)
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, filled in enumerate(complete_bins(lengths.tolist(), capacity)):
            at = 0
            for n in filled:
                row = waiting[n].pop()
                sequence[row], offset[row] = number, at
                at += n
        base = key[0].as_py() << 32
        return table.drop_columns(["block"]).append_column("sequence_id", pa.array(sequence + base)).append_column("offset", pa.array(offset))

    return run


def pieces(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: document, number, start, length, and its little-endian 32-bit ids."""
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut(tokenizer, end_id, capacity), PIECES)


def place(cut: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``; sequences have no gaps between their pieces."""
    shared_dir(cut.sparkSession)
    cut = cut.checkpoint()
    blocks = max(1, -(-cut.count() // BLOCK))
    dealt = cut.withColumn("block", F.monotonically_increasing_id() % blocks)
    columns = ", ".join(f"`{name}` {kind}" for name, kind in cut.dtypes)
    return dealt.groupBy("block").applyInArrow(_pack(capacity), f"{columns}, sequence_id long, offset long")
