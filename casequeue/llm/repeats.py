"""Remove long passages that occur earlier in the corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
earlier: in a document with a smaller id, or before in the same one.

Sorting every suffix of a corpus would move each byte many times over, so
positions are grouped first.  Every window of ``LENGTH`` bytes is assigned to
the rarest-looking (smallest hash) 32-byte string in it, its anchor; equal
windows have equal anchors.  Neighbouring windows with one anchor make a
stretch.  A stretch that occurred before as a whole is a repeat.  Stretches
that share the anchor only, such as those at the ends of a repeated passage,
are compared as strings: suffix sorting of what follows and of what precedes
the anchor shows which of their windows agree.

Defined cases: null texts are empty; a null id takes no part and its text
stays whole; rows that repeat an id count as one document, which does not
repeat itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casequeue.llm.arrow_text import flat, mix, slices, span_hashes
from casequeue.llm.encoding import ranges
from casequeue.llm.groups import gathered, runs
from casequeue.llm.packed import SCHEMA, by_document, document_tasks, others, pack, packed_documents, restored, text_tasks, unpack
from casequeue.llm.suffixes import suffix_order
from casequeue.session import shared_dir

LENGTH, ANCHOR = 100, 32
PLACES = LENGTH - ANCHOR + 1
_BITS = np.uint64(28)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
# Rows held before they are packed.
HELD = 1_500_000
WHOLE, REPEATED = 0, 1
SPANS, WANTED, TEXTS = 0, 1, 2


def stretches(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """All stretches of some texts: text number, start, number of windows, place of the anchor, and both hashes."""
    n = len(data)
    if n < LENGTH:
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "windows", "place", "anchor", "content")}
    words = np.ndarray(n + 1 - 8, "<u8", data.tobytes(), strides=(1,)).astype(np.uint64)
    last = n - ANCHOR + 1
    h = words[:last] * _FACTORS[0]
    for k in range(1, 4):
        h ^= h >> np.uint64(29)
        h += words[8 * k : 8 * k + last] * _FACTORS[k]
    h = mix(h)
    low = (h >> _BITS) << _BITS | np.arange(last, dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32, PLACES - 64):
        low = np.minimum(low[:-step], low[step:])
    at = (low & np.uint64((1 << 28) - 1)).astype(np.int64)
    new = np.concatenate([[True], at[1:] != at[:-1]])
    new[offsets[:-1][offsets[:-1] < len(at)]] = True
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(at))
    text = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(end, offsets[text + 1] - LENGTH + 1)
    some = start < end
    start, end, text = start[some], end[some], text[some]
    anchor = at[start]
    return {"text": text, "start": start - offsets[text], "windows": end - start, "place": anchor - start,
            "anchor": h[anchor], "content": span_hashes(data, start, end + LENGTH - 1)}


def _firsts(table: pa.Table, keys: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal stretches together with the earliest first, and for each place whether a group starts."""
    columns = [table[k].to_numpy() for k in keys]
    order = np.lexsort((table["start"].to_numpy(), table["id"].to_numpy(), *columns[::-1]))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for c in columns:
        c = c[order]
        new[1:] |= c[1:] != c[:-1]
    return order, new


def _repeats(table: pa.Table, order: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Which ordered rows repeat the first of their group, which a row at the same place does not."""
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    ids, start = table["id"].to_numpy()[order], table["start"].to_numpy()[order]
    return (ids != ids[first]) | (start != start[first])


def _find(tasks: int):
    """Stretches of the documents, by anchor; those repeated within what a task holds are marked at once."""

    def send(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(held).combine_chunks()
        order, new = _firsts(table, ("anchor", "content"))
        again = _repeats(table, order, new)
        for role, rows in ((WHOLE, order[new]), (REPEATED, order[again])):
            if len(rows):
                some = table.take(pa.array(rows))
                task = (some["anchor"].to_numpy() % np.uint64(tasks)).astype(np.int64)
                yield pack(some if role == WHOLE else some.select(["id", "start", "windows"]), task, role)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in slices(batches, size=1 << 20):
            found = stretches(*flat(batch["text"]))
            ids = batch["id"].to_numpy()[found["text"]]
            held.append(pa.table({"id": ids, "start": found["start"].astype(np.uint32), "windows": found["windows"].astype(np.uint8),
                                  "place": found["place"].astype(np.uint8), "anchor": found["anchor"].astype(np.uint64), "content": found["content"].astype(np.uint64)}))
            if sum(t.num_rows for t in held) > HELD:
                yield from send(held)
                held = []
        if held:
            yield from send(held)

    return run


def _resolve(tasks: int):
    """Spans of stretches seen before, and the stretches that must be compared as strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in runs(batches):
            held = []
            for batch in group:
                for role, table in unpack(batch):
                    if role == REPEATED:
                        yield pack(table, document_tasks(table["id"].to_numpy(), tasks), SPANS)
                    else:
                        held.append(table)
            if not held:
                continue
            table = pa.concat_tables(held).combine_chunks()
            order, new = _firsts(table, ("anchor", "content"))
            again = order[_repeats(table, order, new)]
            anchor = table["anchor"].to_numpy()[order[new]]
            _, which, count = np.unique(anchor, return_inverse=True, return_counts=True)
            apart = order[new][count[which] > 1]
            for role, rows, columns in ((SPANS, again, ["id", "start", "windows"]), (WANTED, apart, ["id", "start", "windows", "place", "anchor"])):
                if len(rows):
                    some = table.select(columns).take(pa.array(rows))
                    yield pack(some, document_tasks(some["id"].to_numpy(), tasks), role)

    return run


def _fetch(tasks: int):
    """The bytes of the stretches that must be compared, by anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in runs(batches):
            for docs, wanted, text in by_document(group, (WANTED,)):
                if not len(text):
                    continue
                data, offsets = flat(docs["text"])
                size = wanted["windows"].to_numpy().astype(np.int64) + LENGTH - 1
                start = offsets[text] + wanted["start"].to_numpy()
                fits = start + size <= offsets[text + 1]
                wanted, start, size = wanted.filter(pa.array(fits)), start[fits], size[fits]
                content = data[ranges(start, size)]
                at = pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int32).tobytes())
                column = pa.Array.from_buffers(pa.binary(), len(size), [None, at, pa.py_buffer(content.tobytes())])
                anchor = wanted["anchor"].to_numpy()
                yield pack(wanted.drop_columns(["anchor"]).append_column("content", column), (anchor % np.uint64(tasks)).astype(np.int64), WANTED)

    return run


def repeated_windows(content: list[bytes], windows: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For stretches in order of occurrence, with an anchor at ``place``: which windows occur in an earlier one."""
    data = np.frombuffer(b"".join(content), np.uint8)
    size = np.array([len(x) for x in content], np.int64)
    start = np.cumsum(size) - size
    after, before = np.zeros((len(size), LENGTH), np.uint8), np.zeros((len(size), PLACES - 1), np.uint8)
    for k in range(LENGTH):
        some = np.flatnonzero(place + k < size)
        after[some, k] = data[(start + place + k)[some]]
    for k in range(PLACES - 1):
        some = np.flatnonzero(place > k)
        before[some, k] = data[(start + place - 1 - k)[some]]
    kinds = []
    for strings, shallow in ((after, 48), (before, 16)):
        order, common = suffix_order(strings, shallow)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        kinds.append((rank, common))
    found = np.zeros((len(size), PLACES), bool)
    for lead in range(PLACES):
        # Windows that start this many bytes before the anchor agree if both sides do.
        rows = np.flatnonzero((lead <= place) & (place - lead < windows))
        if len(rows) < 2:
            continue
        right = np.cumsum(kinds[0][1] < LENGTH - lead)[kinds[0][0][rows]]
        left = np.cumsum(kinds[1][1] < lead)[kinds[1][0][rows]] if lead else 0
        both = right.astype(np.int64) << 32 | left
        order = np.argsort(both, kind="stable")
        again = np.concatenate([[False], both[order][1:] == both[order][:-1]])
        rows = rows[order[again]]
        found[rows, place[rows] - lead] = True
    return found


def _sort(tasks: int):
    """Spans of the windows that stretches with one anchor share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in runs(batches):
            table = pa.concat_tables([t for batch in group for _, t in unpack(batch)]).combine_chunks()
            ids, start = table["id"].to_numpy(), table["start"].to_numpy()
            order = np.lexsort((start, ids))
            # A row that repeats an id is the same occurrence.
            order = order[np.concatenate([[True], (ids[order][1:] != ids[order][:-1]) | (start[order][1:] != start[order][:-1])])]
            ids, start = ids[order], start[order]
            table = table.take(pa.array(order))
            found = repeated_windows(table["content"].to_pylist(), table["windows"].to_numpy().astype(np.int64), table["place"].to_numpy().astype(np.int64))
            edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, first), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
            if len(row):
                spans = pa.table({"id": ids[row], "start": (start[row] + first).astype(np.uint32), "windows": (end - first).astype(np.uint8)})
                yield pack(spans, document_tasks(ids[row], tasks), SPANS)

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, group in runs(batches):
        for docs, spans, text in by_document(group, (SPANS,)):
            data, offsets = flat(docs["text"])
            edge = np.zeros(len(data) + 1, np.int64)
            if len(text):
                start = offsets[text] + spans["start"].to_numpy()
                np.add.at(edge, start, 1)
                np.add.at(edge, np.minimum(start + spans["windows"].to_numpy() + LENGTH - 1, offsets[text + 1]), -1)
            gone = np.cumsum(edge[:-1]) > 0
            first = gone.copy()
            first[1:] &= ~gone[:-1] | np.isin(np.arange(1, len(data)), offsets) if len(data) else False
            total, parts = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(first))
            kept, at = data[~gone].tobytes(), offsets - total[offsets]
            texts = [kept[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [docs["id"], pa.array(np.diff(offsets)), pa.array(np.diff(total[offsets])), pa.array(np.diff(parts[offsets])), pa.array(texts, pa.binary()), docs["rest"]],
                ["id", "n_bytes", "n_removed", "n_spans", "content", "rest"])


def remove_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its size, the bytes and spans removed, and the bytes left as ``content``, which may cut a character.

    These replace columns of the same names; other columns stay.
    """
    shared_dir(documents.sparkSession)
    rows = documents.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), others(documents, id, text))
    tasks = text_tasks(rows)
    named = rows.where("id is not null").select("id", "text")
    found = gathered(named.mapInArrow(_find(tasks), SCHEMA)).mapInArrow(_resolve(tasks), SCHEMA).checkpoint()
    fetched = gathered(found.where(F.col("role") == WANTED).union(packed_documents(named, tasks, TEXTS)), "role").mapInArrow(_fetch(tasks), SCHEMA)
    shared = gathered(fetched).mapInArrow(_sort(tasks), SCHEMA)
    spans = found.where(F.col("role") == SPANS).union(shared)
    out = gathered(spans.union(packed_documents(rows, tasks, TEXTS)), "role").mapInArrow(
        _remove, f"id long, n_bytes long, n_removed long, n_spans long, content binary, rest {rows.schema['rest'].dataType.simpleString()}")
    own = ("n_bytes", "n_removed", "n_spans", "content")
    return out.select(F.col("id").alias(id), *own, *restored(documents, id, text, *own))
