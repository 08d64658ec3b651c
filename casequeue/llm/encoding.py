"""Token ids of whole texts, encoding each distinct stretch of text once.

A corpus repeats its words, so a worker keeps the ids of the stretches it has
seen, by hash, in sorted arrays.  Texts are cut only where white space follows
another character; no token of the supported tokenizers reaches over such a
place, so the ids are those of the whole text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from casequeue.llm.arrow_text import BLANK, flat, span_hashes

# Places of the quick index into the remembered stretches, chosen by the last bits of their hash.
QUICK = 1 << 21
# New stretches encoded as one text where the tokenizer allows it, since every text has a cost of its own.
TOGETHER = 100


def _white_before(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space outside ASCII."""
    a, b, c = (data[np.maximum(at - k, 0)] for k in (3, 2, 1))
    general = (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    two = (b == 0xC2) & ((c == 0x85) | (c == 0xA0))
    others = ((a == 0xE1) & (b == 0x9A) | (a == 0xE3) & (b == 0x80)) & (c == 0x80) | (a == 0xE2) & (b == 0x81) & (c == 0x9F)
    return general & (c >= 0x80) | two | others


def stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the stretches of all texts start: words with the white space before them."""
    if not len(data):
        return np.zeros(0, np.int64)
    blank = BLANK[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = blank[1:] & ~blank[:-1]
    at = np.flatnonzero(cut)
    high = at[data[at - 1] >= 0x80]
    cut[high[_white_before(data, high)]] = False
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class TextEncoder:
    """Encodes texts by ``encode_new``, which gives the ids of a list of distinct stretches.

    ``sizes`` tells how many bytes of text each id stands for, where a
    tokenizer keeps them all; new stretches are then encoded many at a time.
    ``limit`` bounds how many stretches are remembered; the least recently
    needed are forgotten first.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[list[int]]], spaces: bool = True, limit: int = 700_000, sizes: np.ndarray | None = None):
        self.encode_new, self.spaces, self.limit, self.sizes = encode_new, spaces, limit, sizes
        self.hashes = np.zeros(0, np.uint64)
        self.start, self.count = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.used = np.zeros(0, bool)
        self.ids = np.zeros(0, np.int32)
        self.quick = np.zeros(QUICK, np.int32)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of every stretch, and which stretches are not remembered."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        row = self.quick[(hashes & np.uint64(QUICK - 1)).astype(np.int64)].astype(np.int64)
        other = np.flatnonzero(self.hashes[row] != hashes)
        # Stretches that share a place with another one are searched for.
        row[other] = np.minimum(np.searchsorted(self.hashes, hashes[other]), len(self.hashes) - 1)
        return row, other[self.hashes[row[other]] != hashes[other]]

    def _index(self) -> None:
        self.quick[(self.hashes & np.uint64(QUICK - 1)).astype(np.int64)] = np.arange(len(self.hashes), dtype=np.int32)

    def _encode_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given stretches in a row, and how many each has."""
        size = ends - starts
        at = np.append(0, np.cumsum(size))
        raw = data[ranges(starts, size)].tobytes()
        alone = np.ones(len(size), bool)
        if self.sizes is not None:
            # A cut falls between two stretches where the first ends in a letter or sign and the second starts with white space.
            last = data[ends - 1]
            open_end = BLANK[last]
            high = np.flatnonzero(last >= 0x80)
            open_end[high] = _white_before(data, ends[high])
            alone = ~BLANK[data[starts]] | np.append(True, open_end[:-1])
            alone[::TOGETHER] = True
        cuts = np.append(at[:-1][alone], len(raw)).tolist()
        parts = [raw[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:])]
        found = []
        for k in range(0, len(parts), 1_000):
            some = self.encode_new(parts[k : k + 1_000])
            found += [np.array(sum(some[i : i + 50], []), np.int32) for i in range(0, len(some), 50)]
            if self.sizes is None:
                size[k : k + 1_000] = [len(x) for x in some]
        ids = np.concatenate(found)
        if self.sizes is None:
            return ids, size.astype(np.int32)
        return ids, np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), at, "right")).astype(np.int32)

    def _learn(self, hashes: np.ndarray, ids: np.ndarray, count: np.ndarray) -> None:
        start = len(self.ids) + np.cumsum(count, dtype=np.int64) - count
        self.ids = np.concatenate([self.ids, ids])
        to = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, to, hashes)
        self.start, self.count = np.insert(self.start, to, start), np.insert(self.count, to, count)
        self.used = np.insert(self.used, to, True)
        self._index()

    def _forget(self) -> None:
        keep = np.flatnonzero(self.used)
        count = self.count[keep]
        self.ids = self.ids[ranges(self.start[keep], count)]
        self.hashes, self.count = self.hashes[keep], count
        self.start = np.cumsum(count, dtype=np.int64) - count
        self.used = np.zeros(len(keep), bool)
        self.quick[:] = 0
        self._index()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offset at which each text's ids start, with the end last."""
        data, offsets = flat(texts)
        starts = stretches(data, offsets)
        ends = np.append(starts[1:], len(data))
        if not self.spaces:
            # White space has no ids: leave out what precedes each word.
            while len(lead := np.flatnonzero((starts < ends) & BLANK[data[np.minimum(starts, len(data) - 1)]])):
                starts[lead] += 1
        hashes = span_hashes(data, starts, ends)
        row, new = self._find(hashes)
        if len(new):
            distinct, first = np.unique(hashes[new], return_index=True)
            at = new[first]
            self._learn(distinct, *self._encode_new(data, starts[at], ends[at]))
            row, _ = self._find(hashes)
        self.used[row] = True
        count = self.count[row]
        ids = self.ids[ranges(self.start[row], count)]
        total = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        if len(self.hashes) > self.limit:
            self._forget()
        # A stretch starts at each text that is not empty.
        return ids, total[np.searchsorted(starts if self.spaces else ends - 1, offsets)]


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, in a row."""
    before = np.cumsum(count, dtype=np.int64) - count
    return np.repeat(start - before, count) + np.arange(int(count.sum()))


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Add ``end_id`` after each text's ids."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(2)
def encoder(path: str, spaces: bool = True) -> TextEncoder:
    """The worker's encoder for a file of the ``tokenizers`` library, kept between tasks.

    ``spaces`` says whether the tokenizer gives white space ids of its own.
    """
    # Tasks share the machine's cores, so the library needs no threads of its own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return TextEncoder(lambda parts: [x.ids for x in tokenizer.encode_batch_fast(parts, add_special_tokens=False)], spaces, sizes=_sizes(path) if spaces else None)


def _sizes(path: str) -> np.ndarray | None:
    """How many bytes each id stands for, if the tokenizer writes every byte of a text as one character of a token."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, split = content["model"], content["pre_tokenizer"] or {}
    kept = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space") and not content["normalizer"]
    if not kept or model["type"] != "BPE" or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")):
        return None
    sizes = np.zeros(1 + max(model["vocab"].values()), np.int64)
    sizes[list(model["vocab"].values())] = [len(token) for token in model["vocab"]]
    return sizes
