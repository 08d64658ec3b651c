"""Texts as flat byte arrays, and the words in them, without a Python loop per word.

Words are the runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; A to Z count as lower case.  Every function
takes nulls as empty texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# The first n bytes of a little-endian 64-bit word.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG = 4096


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to
        # Give freed memory back, since a worker lives through many tasks.
        pa.default_memory_pool().release_unused()


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the offset at which each text starts, with the end last."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes not in the table ``between``; none crosses from one text into the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    blank = between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts, ends = ~blank, ~blank
    starts[1:] &= blank[:-1] | cut[1:-1]
    ends[:-1] &= blank[1:] | cut[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, reading eight bytes of all spans at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    h = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    short = left <= _LONG
    for i in np.flatnonzero(~short):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        h[i] = int.from_bytes(digest, "little")
    rows = np.flatnonzero(short & (left > 0))
    at, left = starts[rows], left[rows]
    while len(rows):
        h[rows] = mix(h[rows] ^ (words[at] & _KEEP[np.minimum(left, 8)]))
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return h


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word, with the end last."""
    data, offsets = flat(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of ``size`` consecutive words; fewer words make one shingle of all."""
    words, at = hashed_words(texts)
    h = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size):
        h = mix(h ^ words[k : len(h) + k])
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= size:
            found = np.sort(h[a : b - size + 1])
            out.append(found[np.append(True, found[1:] != found[:-1])])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                whole = mix(whole ^ words[k])
            out.append(whole)
        else:
            out.append(words[:0])
    return out
