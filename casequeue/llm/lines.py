"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words.  Words are ordered by rarity, and two lines
that share enough of their words must share one of the rarest few of each:
the prefix.  Lines meet at each word of their prefixes, where lengths, the
words' positions and a 128-bit digest of the sets rule out most pairs without
the sets themselves.  What is left forms small groups of possible partners.
Lines that are alike form the same group at most of their words, so each line's
set is fetched once per group and not once per word.  There the true similarity
decides, and a line goes if an earlier one matches.

Equal sets are reduced to their first line before they are sent and again where
they meet, so a line that all documents share costs a task a few rows.

How often a word occurs comes from a fixed number of counters for all of the
corpus, so the order of words is the same everywhere and its size is bounded.
A word counted once cannot be shared and needs no meeting.

Defined cases: blank lines stay; a null text is an empty one; a null id takes no
part and its text stays whole; rows that repeat an id count as one document;
a document all of whose lines go keeps an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casequeue.llm.arrow_text import LOWER, flat, mix, slices, span_hashes, word_spans
from casequeue.llm.encoding import ranges
from casequeue.llm.groups import gathered, runs
from casequeue.llm.packed import SCHEMA, by_document, document_tasks, others, pack, packed_documents, restored, text_tasks, unpack
from casequeue.session import shared_dir

COUNTERS = 1 << 22
PARTS = 64
SHARE = 80
HELD = 1_000_000
SAME, SIMILAR, TEXTS = 0, 1, 2
# A word within a line: how common it is (8 bits), then its hash.
_HASH = np.uint64(32)


def split(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of all lines, with the end last, and the text number of each line."""
    starts = np.union1d(offsets, np.flatnonzero(data == 10) + 1)
    return starts, np.searchsorted(offsets, starts[:-1], "right") - 1


def _words(data: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = word_spans(data, lines)
    return np.searchsorted(lines, starts, "right") - 1, span_hashes(LOWER[data], starts, ends)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in slices(batches):
        data, offsets = flat(batch["text"])
        starts, ends = word_spans(data, offsets)
        total += np.bincount((span_hashes(LOWER[data], starts, ends) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    if total.any():
        table = pa.table({"n": total})
        yield pack(table, np.arange(COUNTERS) // (COUNTERS // PARTS), 0)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, group in runs(batches):
        total = sum(table["n"].to_numpy() for batch in group for _, table in unpack(batch))
        # Eight steps for every doubling; a word that occurs once gets 0.
        common = np.minimum(255, 8 * np.log2(np.maximum(total, 1))).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([common.tobytes()], pa.binary())], ["part", "common"])


def word_commonness(rows: DataFrame) -> np.ndarray:
    """How common the words of each counter are, in 255 logarithmic steps."""
    parts = gathered(rows.mapInArrow(_count, SCHEMA)).mapInArrow(_add, "part long, common binary").collect()
    out = np.zeros(COUNTERS, np.uint8)
    for row in parts:
        out[row.part * (COUNTERS // PARTS) :][: COUNTERS // PARTS] = np.frombuffer(row.common, np.uint8)
    return out


class LineSets:
    """The distinct words of some lines, rarest first, in one array."""

    def __init__(self, data: np.ndarray, lines: np.ndarray, common: np.ndarray):
        line, words = _words(data, lines)
        order = common[(words % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << _HASH | words >> np.uint64(32)
        # Lines without words are left out, so that numbers fit beside the words.
        self.line, number = np.unique(line, return_inverse=True)
        if len(self.line) < 1 << 24:
            keys = np.sort(number.astype(np.uint64) << np.uint64(40) | order)
            keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
            number, self.words = (keys >> np.uint64(40)).astype(np.int64), keys & np.uint64((1 << 40) - 1)
        else:
            by = np.lexsort((order, number))
            number, self.words = number[by], order[by]
            new = np.append(True, (number[1:] != number[:-1]) | (self.words[1:] != self.words[:-1]))
            number, self.words = number[new], self.words[new]
        self.size = np.bincount(number, minlength=len(self.line))
        self.first = np.cumsum(self.size) - self.size

    def prefixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line, position and word of the prefix words that another line may have."""
        length = self.size + (-SHARE * self.size // 100) + 1
        at = ranges(self.first, length)
        line = np.repeat(np.arange(len(self.size)), length)
        shared = self.words[at] >> _HASH > 0
        at, line = at[shared], line[shared]
        return line, at - self.first[line], self.words[at]

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each set, and 128 bits of which each word flips one."""
        if not len(self.words):
            return np.zeros(0, np.uint64), np.zeros((0, 2), np.uint64)
        mixed = mix(self.words)
        bit, half = np.uint64(1) << (mixed & np.uint64(63)), mixed >> np.uint64(6) & np.uint64(1)
        halves = [np.bitwise_xor.reduceat(np.where(half == k, bit, np.uint64(0)), self.first) for k in (0, 1)]
        return mix(np.add.reduceat(mixed, self.first)), np.column_stack(halves)


def _meet(common, tasks: int):
    """Prefix words of all lines, by word, and lines whose set occurred before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in slices(batches):
            data, offsets = flat(batch["text"])
            lines, text = split(data, offsets)
            sets = LineSets(data, lines, common.value)
            line, position, word = sets.prefixes()
            key, digest = sets.digests()
            number = sets.line - np.searchsorted(lines, offsets[text[sets.line]])
            held.append(pa.table({
                "word": word, "id": batch["id"].to_numpy()[text[sets.line]][line], "line": number[line].astype(np.uint32),
                "leads": np.append(True, line[1:] != line[:-1])[: len(line)], "size": sets.size[line].astype(np.uint32),
                "position": position.astype(np.uint32), "key": key[line], "low": digest[line, 0], "high": digest[line, 1]}))
            if sum(t.num_rows for t in held) > HELD:
                yield from _by_word(held, tasks)
                held = []
        if held:
            yield from _by_word(held, tasks)

    return run


def _by_word(held: list[pa.Table], tasks: int) -> Iterator[pa.RecordBatch]:
    table, again = _first_of_each_set(pa.concat_tables(held).combine_chunks())
    yield _lines(again, tasks)
    yield pack(table, (mix(table["word"].to_numpy()) % np.uint64(tasks)).astype(np.int64), SIMILAR)


def _first_of_each_set(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Of the rows that share word and set the one of the first line, and the other lines, each at one of its words."""
    word, key, ids, line = (table[c].to_numpy() for c in ("word", "key", "id", "line"))
    order = np.lexsort((line, ids, key, word))
    word, key, ids, line = word[order], key[order], ids[order], line[order]
    new = np.append(True, (word[1:] != word[:-1]) | (key[1:] != key[:-1]))[: len(word)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    again = ((ids != ids[first]) | (line != line[first])) & table["leads"].to_numpy()[order]
    return table.take(pa.array(order[new])), table.select(["id", "line"]).take(pa.array(order[again]))


def _lines(found: pa.Table, tasks: int) -> pa.RecordBatch:
    """Lines to remove, by document."""
    return pack(found, document_tasks(found["id"].to_numpy(), tasks), SAME)


def _enough(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Words that sets of these sizes must share."""
    return -(-SHARE * (a + b) // (100 + SHARE))


def _possible(size: np.ndarray, digest: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows a and b can be similar enough by their sizes and digests."""
    sa, sb = size[a], size[b]
    out = 100 * np.minimum(sa, sb) >= SHARE * np.maximum(sa, sb)
    at = np.flatnonzero(out)
    differ = np.bitwise_count(digest[a[at]] ^ digest[b[at]]).sum(1, dtype=np.int64)
    out[at] = differ <= (sa + sb - 2 * _enough(sa, sb))[at]
    return out


def _root(root: np.ndarray, at: np.ndarray) -> np.ndarray:
    while True:
        up = root[at]
        if np.array_equal(up, at):
            return at
        root[at] = root[up]
        at = up


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the rows a and b, pair by pair, under one root."""
    while len(a):
        a, b = _root(root, a), _root(root, b)
        apart = a != b
        a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
        root[a] = b


def _pair(tasks: int):
    """Lines whose set occurred before, and groups of lines that may be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in runs(batches):
            held = []
            for batch in group:
                same = pc.equal(batch["role"], SAME)
                yield batch.filter(same)
                held += [table for _, table in unpack(batch.filter(pc.invert(same)))]
            if not held:
                continue
            table, again = _first_of_each_set(pa.concat_tables(held).combine_chunks())
            del held
            yield _lines(again, tasks)
            # By size, so that a row is done with its word once the others get too long.
            table = table.take(pa.array(np.lexsort((table["size"].to_numpy(), table["word"].to_numpy()))))
            word, size, position = table["word"].to_numpy(), table["size"].to_numpy().astype(np.int64), table["position"].to_numpy().astype(np.int64)
            digest = np.column_stack([table["low"].to_numpy(), table["high"].to_numpy()])
            root, at, step = np.arange(len(word)), np.arange(len(word)), 1
            while len(at := at[at + step < len(word)]) and len(at := at[(word[at] == word[at + step]) & (100 * size[at] >= SHARE * size[at + step])]):
                a = at[root[at] != root[at + step]]
                b = a + step
                # The words from here on must suffice if this is the first one that both have.
                reach = np.minimum(size[a] - position[a], size[b] - position[b]) >= _enough(size[a], size[b])
                a, b = a[reach], b[reach]
                hit = _possible(size, digest, a, b)
                _join(root, a[hit], b[hit])
                step += 1
            root = _root(root, np.arange(len(word)))
            # The same lines make the same group at every word.
            members = np.zeros(len(word), np.uint64)
            np.add.at(members, root, mix(table["key"].to_numpy()))
            some = np.flatnonzero(np.bincount(root, minlength=len(word))[root] > 1)
            rows = table.select(["id", "line"]).take(pa.array(some)).append_column("group", pa.array(members[root[some]]))
            yield pack(rows, document_tasks(rows["id"].to_numpy(), tasks), SIMILAR)

    return run


def _fetch(common, tasks: int):
    """The word sets of lines with a possible partner, once for each of their groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in runs(batches):
            for docs, wanted, text in by_document(group, (SIMILAR,)):
                if not len(text):
                    continue
                data, offsets = flat(docs["text"])
                lines, _ = split(data, offsets)
                number, partners = np.searchsorted(lines, offsets[text]) + wanted["line"].to_numpy(), wanted["group"].to_numpy()
                order = np.lexsort((partners, number))
                number, partners = number[order], partners[order]
                # Rows that repeat an id with another text may not have the line.
                new = np.append(True, (number[1:] != number[:-1]) | (partners[1:] != partners[:-1])) & (number < len(lines) - 1)
                order, number = order[new], number[new]
                distinct = np.unique(number)
                start, size = lines[distinct], lines[distinct + 1] - lines[distinct]
                sets = LineSets(data[ranges(start, size)], np.append(0, np.cumsum(size)), common.value)
                place = np.full(len(lines), -1)
                place[distinct[sets.line]] = np.arange(len(sets.line))
                row = place[number]
                wanted, row = wanted.take(pa.array(order[row >= 0])), row[row >= 0]
                _, digest = sets.digests()
                content = pa.LargeListArray.from_arrays(pa.array(np.append(sets.first, len(sets.words))), pa.array(sets.words))
                table = pa.table({"group": wanted["group"], "id": wanted["id"], "line": wanted["line"],
                                  "low": digest[row, 0], "high": digest[row, 1], "set": content.take(pa.array(row))})
                yield pack(table, (table["group"].to_numpy() % np.uint64(tasks)).astype(np.int64), SIMILAR)

    return run


def _similar(sets: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the sets of rows a and b are similar enough."""
    at, words = sets.offsets.to_numpy(), sets.values.to_numpy()
    out = []
    for k in range(0, len(a), 20_000):
        x, y = a[k : k + 20_000], b[k : k + 20_000]
        pair = np.arange(len(x))
        sx, sy = at[x + 1] - at[x], at[y + 1] - at[y]
        keys = np.concatenate([np.repeat(pair, s).astype(np.uint64) << np.uint64(40) | words[ranges(at[r], s)] for r, s in ((x, sx), (y, sy))])
        keys.sort()
        common = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64), minlength=len(x))
        out.append(100 * common >= SHARE * (sx + sy - common))
    return np.concatenate(out) if out else np.zeros(0, bool)


def _verify(tasks: int):
    """Lines that truly match an earlier one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in runs(batches):
            table = pa.concat_tables([t for batch in found for _, t in unpack(batch)]).combine_chunks()
            table = table.take(pa.array(np.lexsort([table[c].to_numpy() for c in ("line", "id", "group")]))).combine_chunks()
            group, ids, line = (table[c].to_numpy() for c in ("group", "id", "line"))
            sets = table["set"].combine_chunks()
            size, digest = np.diff(sets.offsets.to_numpy()), np.column_stack([table["low"].to_numpy(), table["high"].to_numpy()])
            # Each line against the one before it in its group, then the one before that, until one matches.
            gone, at, step = np.zeros(len(group), bool), np.arange(len(group)), 1
            while len(at := at[at >= step]) and len(at := at[group[at] == group[at - step]]):
                other = (ids[at] != ids[at - step]) | (line[at] != line[at - step])
                likely = at[other & _possible(size, digest, at, at - step)]
                gone[likely[_similar(sets, likely, likely - step)]] = True
                at = at[~gone[at]]
                step += 1
            yield _lines(table.select(["id", "line"]).filter(pa.array(gone)), tasks)

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, group in runs(batches):
        for docs, found, text in by_document(group, (SAME,)):
            data, offsets = flat(docs["text"])
            lines, own = split(data, offsets)
            gone = np.zeros(len(lines) - 1, bool)
            if len(text):
                number = np.searchsorted(lines, offsets[text]) + found["line"].to_numpy()
                gone[number[number < len(gone)]] = True
            keep = ~np.repeat(gone, np.diff(lines))
            at = np.append(0, np.cumsum(keep))[offsets]
            kept = pa.Array.from_buffers(pa.large_string(), len(docs), [None, pa.py_buffer(at.astype(np.int64).tobytes()), pa.py_buffer(data[keep].tobytes())])
            count = lambda some: pa.array(np.bincount(own[some], minlength=len(docs)))
            yield pa.RecordBatch.from_arrays([docs["id"], kept.cast(pa.string()), count(slice(None)), count(gone), docs["rest"]], ["id", "text", "n_lines", "n_removed", "rest"])


def remove_lines(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without lines that share 80 percent of their words with an earlier line, and both line counts.

    ``n_lines`` and ``n_removed`` replace columns of these names; other columns stay.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    rows = documents.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), others(documents, id, text))
    tasks = text_tasks(rows)
    named = rows.where("id is not null").select("id", "text")
    common = spark.sparkContext.broadcast(word_commonness(named))
    found = gathered(named.mapInArrow(_meet(common, tasks), SCHEMA)).mapInArrow(_pair(tasks), SCHEMA).checkpoint()
    fetched = gathered(found.where(F.col("role") == SIMILAR).union(packed_documents(named, tasks, TEXTS)), "role").mapInArrow(_fetch(common, tasks), SCHEMA)
    matched = gathered(fetched).mapInArrow(_verify(tasks), SCHEMA)
    gone = found.where(F.col("role") == SAME).union(matched)
    out = gathered(gone.union(packed_documents(rows, tasks, TEXTS)), "role").mapInArrow(
        _remove, f"id long, text string, n_lines long, n_removed long, rest {rows.schema['rest'].dataType.simpleString()}")
    return out.select(F.col("id").alias(id), F.col("text").alias(text), "n_lines", "n_removed", *restored(documents, id, text, "n_lines", "n_removed"))
