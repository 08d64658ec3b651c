"""Byte-level byte-pair encoding and decoding as tree reductions.

A token sequence over some bytes is a partial result, and joining two of
them is associative: a long stretch is halved until short, the halves are
encoded, and neighbours are joined.  A join re-encodes a window of tokens at
the border and widens it until the tokens outside are stable: an encoding is
right exactly if each two neighbouring tokens, encoded on their own, stay as
they are, so only the pairs at the window's edges need a test.  Decoding
concatenates the tokens' bytes up the same tree.

Texts are first split by the vocabulary's pattern, and each match is encoded
separately.  Matches repeat, so a worker remembers a bounded number of them.

Defined cases: a null text is an empty one and has no ids; null and repeated
document ids pass through unchanged; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casequeue.llm.arrow_text import slices
from casequeue.llm.encoding import TextEncoder

# Contractions, letters, digits and other characters with one space before them, and white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
LEAF = 32
LIMIT = 300_000


class BytePairs:
    """A vocabulary of byte strings with ranks; lower ranks merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.stay: dict[tuple[bytes, bytes], bool] = {}

    def merge(self, data: bytes) -> list[bytes]:
        """Encode by merging the lowest-ranked pair, the leftmost among equals, until none is left."""
        if data in self.ranks:
            return [data]
        if len(data) > 2 * LEAF:
            return self._merge_long(data)
        get, none = self.ranks.get, len(self.ranks) + 256
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [get(data[i : i + 2], none) for i in range(len(data) - 1)]
        while pairs and (low := min(pairs)) < none:
            i = pairs.index(low)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = get(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = get(parts[i] + parts[i + 1], none)
        return parts

    def _merge_long(self, data: bytes) -> list[bytes]:
        """The same merges with a heap and linked neighbours, for windows that had to grow wide."""
        parts: list[bytes | None] = [data[i : i + 1] for i in range(len(data))]
        after, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
        heap = [(r, i, 2) for i in range(len(data) - 1) if (r := self.ranks.get(data[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i] if parts[i] else len(data)
            if j == len(data) or len(parts[i]) + len(parts[j]) != size:
                continue
            parts[i], parts[j] = parts[i] + parts[j], None
            after[i] = after[j]
            if after[i] < len(data):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(data) and (r := self.ranks.get(both := parts[a] + parts[b])) is not None:
                    heapq.heappush(heap, (r, a, len(both)))
        return [p for p in parts if p]

    def apart(self, a: bytes, b: bytes) -> bool:
        """Whether two neighbouring tokens stay as they are when encoded together."""
        found = self.stay.get((a, b))
        if found is None:
            if len(self.stay) > LIMIT:
                self.stay.clear()
            found = self.stay[a, b] = self.merge(a + b) == [a, b]
        return found

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two encoded neighbours as one."""
        i = j = 1
        if self.apart(left[-1], right[0]):
            return left + right
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = self.merge(b"".join(left[len(left) - i :] + right[:j]))
            fits_left = i == len(left) or self.apart(left[-i - 1], window[0])
            fits_right = j == len(right) or self.apart(window[-1], right[j])
            if fits_left and fits_right:
                return left[: len(left) - i] + window + right[j:]
            i, j = i if fits_left else 2 * i, j if fits_right else 2 * j

    def reduce(self, data: bytes) -> list[bytes]:
        """Encode one match of the split pattern."""
        if len(data) <= LEAF:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.reduce(data[:half]), self.reduce(data[half:]))

    def expand(self, ids: list[int]) -> bytes:
        """Decode ids."""
        if len(ids) <= 4096:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.expand(ids[:half]) + self.expand(ids[half:])


class Encoder(BytePairs):
    """Encodes whole texts, splitting them by the vocabulary's pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import regex

        super().__init__(ranks)
        self.split = regex.compile(pattern).findall
        self.encode = TextEncoder(lambda parts: [self.ids(p) for p in parts]).encode

    def ids(self, text: str) -> list[int]:
        return [self.ranks[t] for match in self.split(text) for t in self.reduce(match.encode())]


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    with open(path, "rb") as file:
        return Encoder(read_ranks(file.read()))


def _run(path: str, back: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in slices(batches):
            ids, offsets = encoder.encode(batch["text"])
            columns = [batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))]
            if back:
                columns.append(pa.array([encoder.expand(ids[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "input_ids", "content"][: len(columns)])

    return run


def encode(documents: DataFrame, ranks: str) -> DataFrame:
    """``input_ids`` of every document's text by the rank file ``ranks``."""
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_run(ranks, back=False), "doc_id long, input_ids array<int>")


def encode_and_decode(documents: DataFrame, ranks: str) -> DataFrame:
    """``input_ids`` of every text, and as ``content`` the bytes that these ids stand for."""
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_run(ranks, back=True), "doc_id long, input_ids array<int>, content binary")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """The bytes, as ``content``, that ``input_ids`` stand for; null ids stand for none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = pa.array([_encoder(ranks).expand(ids or []) for ids in batch["input_ids"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], content], ["doc_id", "content"])

    return encoded.select("doc_id", "input_ids").mapInArrow(run, "doc_id long, content binary")
