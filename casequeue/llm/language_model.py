"""Score texts with a causal self-attention model, beside an exact word-frequency baseline.

The model learns from the subword ids of all training documents.  From
the ids before it, it predicts whether the next id starts a word, and then its
class among the ids that do or do not.  Tasks fit the weights side by side,
each on its own texts, and meet in their mean after every round; the rounds
share out the windows of each text, so together they take in all of it.
Given the class of its start, a word comes either from the frequencies of whole
words or id by id until the next word starts, so every text can be written.
The most frequent words go to every task with the model; the others meet their
counts in a join after the texts are scored.  Long
texts are scored in overlapping windows: each id is scored once, with the end
of the window before it as context, and a batch of windows shares one masked
attention.

The baseline needs the count of every word in all training documents.  Words
meet by hash, each batch of texts sending every distinct word once with the
texts that hold it, and each text gets back its sum.

Defined cases: a null or empty text is the end token alone; a null id counts
as held out; rows that repeat an id share the mean of their baselines.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casequeue.llm.arrow_text import BLANK, LOWER, flat, slices, span_hashes, word_spans
from casequeue.llm.embedding_duplicates import codebook
from casequeue.llm.encoding import encoder, with_end
from casequeue.llm.groups import gathered, runs
from casequeue.llm.packed import SCHEMA, document_tasks, pack, text_tasks, unpack
from casequeue.session import shared_dir

# Ids that a task learns from, about, and how often the tasks' weights are averaged.
TASK_IDS, ROUNDS = 8_000_000, 6
WIDTH, WINDOW, OVERLAP = 16, 32, 8
CLASSES, FREQUENT = 128, 3_000
# Powers of two are quicker than those of e, so exponents are multiplied by this.
LOG2E = np.float32(np.log2(np.e))
# Queries and keys each take half of that and of the division by the root of the width.
SCALE = np.repeat(np.array([(LOG2E / WIDTH**0.5) ** 0.5] * 2 + [1], np.float32), WIDTH)
# What a step of queries, keys and values moves, as powers of e.
STEP = SCALE / np.repeat(np.array([LOG2E, LOG2E, 1], np.float32), WIDTH)
# Rows of a long product taken together.
PIECE = 128
# A corpus too small for so many steps is gone through more than once.
STEPS, BATCH = 500, 128
# Frequent words that the model holds itself, and what is taken off each word's count for words yet unseen.
WORDS, DISCOUNT = 1 << 18, 0.75
END_WORD = np.uint64(0x5DEECE66D)
NO_ID = -(1 << 63)
# The end of a text in the public byte-level vocabulary of 50,257 ids.
END_ID = 50256
SUMS, TOTALS, OFTEN, SELDOM = 0, 1, 2, 3
# Lower case, with every white space as a space.
SPACED = np.where(BLANK, 32, LOWER).astype(np.uint8)


def _powers(x: np.ndarray) -> np.ndarray:
    """Two to the power of x, within what 32 bits can hold sums of."""
    return np.exp2(np.clip(x, -86, 86))


def _summed_powers(a: np.ndarray, b: np.ndarray, weights: np.ndarray, past: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Two to the power of ``a @ b``, only where ``past`` is one if it is given, and the sum of each row times ``weights``."""
    found = a @ b
    with np.errstate(over="ignore", invalid="ignore"):
        np.exp2(found, out=found)
        if past is not None:
            found *= past
        # A product adds short rows up faster than ``sum``.
        sums = found.reshape(-1, found.shape[-1]) @ weights
    # Looking at the sums costs less than looking at every exponent or taking off each row's maximum.
    if sums.size and not (sums.min() > 1e-25 and sums.max() < 1e25):
        found = _powers(a @ b)
        if past is not None:
            found *= past
        sums = found.reshape(-1, found.shape[-1]) @ weights
    return found, sums


def _turned(x: np.ndarray) -> np.ndarray:
    """Each window's matrix with rows and columns changed over, laid out anew, which makes small products faster."""
    return np.ascontiguousarray(x.transpose(0, 2, 1))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b`` for many short rows, taken in pieces that stay near the processor."""
    cut = len(a) // PIECE * PIECE
    found = a[cut:].T @ b[cut:]
    if cut:
        found += (a[:cut].reshape(-1, PIECE, a.shape[1]).transpose(0, 2, 1) @ b[:cut].reshape(-1, PIECE, b.shape[1])).sum(0)
    return found


class AttentionModel:
    """One layer of masked self-attention over subword ids; ``end_id`` also starts every text."""

    def __init__(self, count: np.ndarray, top: np.ndarray, near: np.ndarray, opens: np.ndarray, end_id: int):
        """``count`` is how often each id occurs, ``near`` what stands beside the ``top`` ids; ``opens`` tells which ids start a word."""
        self.end_id, self.opens = end_id, opens
        self.classes = self._group(top, near, opens)
        inside = count + 0.05
        self.within = np.log(inside / np.bincount(self.classes, inside)[self.classes]).astype(np.float32)
        starts = np.bincount(self.classes[opens], count[opens], minlength=CLASSES)
        self.share = np.log(np.maximum(1, starts) / max(1, starts.sum()))
        self.words, self.frequency, self.unseen = np.zeros(0, np.uint64), np.zeros(0), 0.0
        rng = np.random.default_rng(5)
        # Queries, keys and values come from one product with "attend".
        shape = {"embed": (len(count), WIDTH), "place": (WINDOW, WIDTH), "attend": (WIDTH, 3 * WIDTH),
                 "out": (WIDTH, WIDTH), "opening": (WIDTH,), "classes": (2, WIDTH, CLASSES // 2), "bias": (2, CLASSES // 2)}
        self.weights = {k: (rng.normal(size=s) * (0 if k in ("bias", "opening") else 0.3 if k in ("embed", "place") else WIDTH**-0.5)).astype(np.float32) for k, s in shape.items()}
        self.past = np.tri(WINDOW, dtype=np.float32)

    @staticmethod
    def _group(top: np.ndarray, near: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """A class for every id, the lower half for starts of words: frequent ids by what follows and precedes them, the rest together."""
        half = CLASSES // 2
        classes = np.where(opens, half - 1, CLASSES - 1)
        near = np.sqrt(near / np.maximum(1, near.sum(1, keepdims=True)))
        for first, some in ((0, opens[top]), (half, ~opens[top])):
            if some.any():
                centres = codebook(near[some], min(half - 1, int(some.sum())))
                classes[top[some]] = first + (np.square(centres).sum(1) - 2 * near[some] @ centres.T).argmin(1)
        return classes

    def learn(self, texts: Iterator[np.ndarray], part: int, passes: int) -> int:
        """Fit the weights to every ROUNDS-th window of the texts, from the window ``part`` on; gives the number of ids learnt from."""
        rng = np.random.default_rng(part)
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        step = learnt = 0
        for ids in texts:
            # The last window reaches back, so that it is as long as the others.
            starts = np.minimum(np.arange(0, len(ids), WINDOW), max(0, len(ids) - WINDOW))[part::ROUNDS]
            places = np.arange(min(WINDOW, len(ids)))
            for _ in range(passes):
                order = rng.permutation(starts)
                for k in range(0, len(order), BATCH):
                    at = order[k : k + BATCH, None] + places
                    before = ids.take(at - 1, mode="wrap")
                    before[at[:, 0] == 0, 0] = self.end_id
                    step, learnt = step + 1, learnt + at.size
                    rate = 0.01 * (1 - part / ROUNDS) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                    for name, (rows, slope) in self._slopes(before, self.classes.take(ids.take(at))).items():
                        mean, square = moments[name]
                        w, m, s = (x[rows] if isinstance(rows, slice) else x.take(rows, 0) for x in (self.weights[name], mean, square))
                        m += 0.1 * (slope - m)
                        slope *= slope
                        s += 0.01 * (slope - s)
                        w -= rate * m / (np.sqrt(s) + 1e-8)
                        if not isinstance(rows, slice):
                            self.weights[name][rows], mean[rows], square[rows] = w, m, s
        return learnt

    def _attend(self, before: np.ndarray, skip: int = 0) -> tuple[np.ndarray, ...]:
        """What stands at each place but the first ``skip``, which only serve as context, and the steps to it."""
        w, (rows, places) = self.weights, before.shape
        x = w["embed"].take(before, 0)
        x += w["place"][:places]
        qkv = (x.reshape(-1, WIDTH) @ (w["attend"] * SCALE)).reshape(rows, places, 3 * WIDTH)
        q, k, v = qkv[..., :WIDTH], qkv[..., WIDTH : 2 * WIDTH], qkv[..., 2 * WIDTH :]
        attention, total = _summed_powers(q[:, skip:], _turned(k), np.ones((places, 1), x.dtype), self.past[skip:places, :places])
        # Dividing what is mixed costs less than dividing each share in it.
        mixed = (attention @ v).reshape(-1, WIDTH)
        mixed /= total
        h = mixed @ w["out"]
        h += x[:, skip:].reshape(-1, WIDTH)
        return x.reshape(-1, WIDTH), q, k, v, attention, total, mixed, h

    def _classes(self, h: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How likely each class of one half is, still to be multiplied by a factor for each class and divided by the row's sum."""
        factor = np.exp(self.weights["bias"][part])
        found, sums = _summed_powers(h, self.weights["classes"][part] * LOG2E, factor)
        return found, factor, sums

    def _slopes(self, before: np.ndarray, target: np.ndarray) -> dict[str, tuple[slice | np.ndarray, np.ndarray]]:
        """Gradients of the summed cross-entropy of the classes, each with the rows of the weights it is for."""
        w, shape = self.weights, (*before.shape, WIDTH)
        x, q, k, v, attention, total, mixed, h = self._attend(before)
        inside = target.ravel() >= CLASSES // 2
        turn = 1 / (1 + 1 / _powers(h @ (w["opening"] * LOG2E)))
        turn -= ~inside
        out = {"opening": turn @ h, "classes": np.empty_like(w["classes"]), "bias": np.empty_like(w["bias"])}
        # Places where a word starts go first.
        halves = np.flatnonzero(~inside), np.flatnonzero(inside)
        back = np.empty_like(h)
        at = 0
        for part, own in enumerate(halves):
            some, column = h.take(own, 0), target.ravel().take(own) - part * (CLASSES // 2)
            # Factors and sums are taken into the narrower sides of the products.
            error, factor, sums = self._classes(some, part)
            error.reshape(-1)[np.arange(0, error.size, CLASSES // 2) + column] -= sums / factor.take(column)
            share = 1 / sums
            some *= share[:, None]
            out["classes"][part], out["bias"][part] = _product(some, error) * factor, share @ error * factor
            np.multiply(error @ (w["classes"][part] * factor).T, share[:, None], out=back[at : at + len(own)])
            at += len(own)
        place = np.empty(len(h), np.intp)
        place[np.concatenate(halves)] = np.arange(len(h))
        dh = back.take(place, 0)
        dh += turn[:, None] * w["opening"]
        out["out"] = _product(mixed, dh)
        dmixed = dh @ w["out"].T
        dmixed /= total
        # How each score moves the loss: what it mixes in, less what its place mixes in already.
        ds = dmixed.reshape(shape) @ _turned(v)
        ds -= np.einsum("ij,ij->i", dmixed, mixed).reshape(*before.shape, 1)
        ds *= attention
        dattend = np.empty((*before.shape, 3 * WIDTH), dh.dtype)
        np.matmul(ds, k, out=dattend[..., :WIDTH])
        np.matmul(ds.transpose(0, 2, 1), q, out=dattend[..., WIDTH : 2 * WIDTH])
        np.matmul(attention.transpose(0, 2, 1), dmixed.reshape(shape), out=dattend[..., 2 * WIDTH :])
        dattend = dattend.reshape(-1, 3 * WIDTH)
        out["attend"] = _product(x, dattend) * STEP
        dh += dattend @ (w["attend"] * STEP).T
        found = {name: (slice(None), slope) for name, slope in out.items()}
        found["place"] = slice(before.shape[1]), dh.reshape(len(before), -1).sum(0).reshape(-1, WIDTH)
        # Short numbers are sorted by their digits.
        ids = before.ravel().astype(np.min_scalar_type(len(w["embed"])), copy=False)
        order = np.argsort(ids, kind="stable")
        ids = ids.take(order)
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        # Taken as complex numbers, two columns are added up at a time.
        pairs = np.result_type(dh, np.complex64)
        found["embed"] = ids.take(first).astype(np.intp), np.add.reduceat(dh.take(order, 0).view(pairs), first).view(dh.dtype)
        return found

    def keep_words(self, words: np.ndarray, count: np.ndarray, total: float, distinct: float) -> None:
        """Take in the hashes of frequent words with their counts among ``total`` words, ``distinct`` of them different."""
        order = np.argsort(words)
        self.words, self.frequency = words[order], np.log((count[order] - DISCOUNT) / total)
        self.unseen = float(np.log(DISCOUNT * distinct / total))

    def log10_chances(self, ids: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """The log10 probability of each text, given in a row with their ends; ``words`` are the hashes of the words and ends.

        Words that the model does not hold count as spelled id by id.  For these follow
        their places in ``words``, the log chance of that, and what their frequency is to be multiplied by, as a log.
        """
        new = WINDOW - OVERLAP
        size = np.diff(offsets)
        # The first window of a text scores all of its places, later ones those after the overlap.
        windows = 1 + np.maximum(0, -(-(size - WINDOW) // new))
        text = np.repeat(np.arange(len(size)), windows)
        number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = offsets[text] + number * new
        before = np.append(self.end_id, ids[:-1])
        before[offsets[:-1]] = self.end_id
        chance, turn = np.empty(len(ids), np.float32), np.empty(len(ids), np.float32)
        classes, half = self.classes.take(ids), CLASSES // 2
        length = np.minimum(WINDOW, offsets[text + 1] - start)
        # Windows of one length stand together, those whose overlap only serves as context apart from the others.
        for skip, group in ((0, np.flatnonzero(number == 0)), (OVERLAP, np.flatnonzero(number))):
            group = group[np.argsort(length[group].astype(np.uint8), kind="stable")]
            for k in range(0, len(group), BATCH):
                some = group[k : k + BATCH]
                places = np.arange(length[some[-1]])
                at = start[some][:, None] + places
                h = self._attend(before.take(at, mode="clip"), skip)[-1]
                at = at[:, skip:].ravel()
                if length[some[0]] < len(places):
                    scored = np.flatnonzero(places[skip:] < length[some][:, None])
                    h, at = h.take(scored, 0), at.take(scored)
                turn[at] = h @ self.weights["opening"]
                column = classes.take(at)
                for part, own in enumerate((np.flatnonzero(column < half), np.flatnonzero(column >= half))):
                    mass, factor, total = self._classes(h.take(own, 0), part)
                    which = column.take(own) - part * half
                    chance[at.take(own)] = mass.ravel().take(np.arange(0, mass.size, half) + which) * factor.take(which) / total
        # Given its class, a word comes whole or id by id.
        first = np.flatnonzero(self.opens[ids])
        # The chance that the text goes on as it does: with a new word, or within one.
        turn = -np.log(1 + _powers(np.where(classes < half, -LOG2E, LOG2E) * turn))
        chance = np.log(chance).astype(np.float64)
        # A start is certain where one is due; a word written id by id lasts until the next start.
        until = np.where(ids[first] == self.end_id, 0, np.append(turn[first[1:]], 0))
        turn[first] = 0
        word = self.unseen + np.add.reduceat(chance + turn + self.within[ids], first) + until
        place = np.minimum(np.searchsorted(self.words, words), max(0, len(self.words) - 1))
        held = self.words[place] == words if len(self.words) else np.zeros(len(words), bool)
        given = chance[first] - self.share[self.classes[ids[first]]]
        word[held] = np.logaddexp(word[held], self.frequency[place[held]] + given[held])
        total = np.append(0, np.cumsum(word))
        other = np.flatnonzero(~held)
        return np.diff(total[np.searchsorted(first, offsets)]) / np.log(10), other, word[other], given[other]


def _spaced(texts: pa.Array) -> pa.Array:
    """The texts in lower case with exactly one space before each word and no other white space."""
    data, offsets = flat(texts)
    blank = BLANK[data]
    keep = ~blank
    # White space stays where a word of the same text follows.
    keep[:-1] |= ~blank[1:]
    some = np.flatnonzero(offsets[1:] > offsets[:-1])
    last = offsets[some + 1] - 1
    keep[last] = ~blank[last]
    bare = np.zeros(len(texts), bool)
    bare[some] = ~blank[offsets[some]]
    cut = np.append(0, np.cumsum(keep))[offsets]
    out = np.insert(SPACED[data[keep]], cut[:-1][bare], 32)
    cut += np.append(0, np.cumsum(bare))
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(cut.astype(np.int64).tobytes()), pa.py_buffer(out.tobytes())])


def _vocabulary(tokenizer: str) -> dict[str, int]:
    with open(tokenizer, encoding="utf-8") as file:
        return json.load(file)["model"]["vocab"]


def _encoded(tokenizer: str, end_id: int, size: int):
    # Most vocabularies need only two bytes an id.
    kind = np.min_scalar_type(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=2 << 20):
            held = batch["held_out"].to_numpy(zero_copy_only=False)
            batch = batch.take(pa.array(np.argsort(held, kind="stable")))
            ids, offsets = with_end(*encoder(tokenizer).encode(_spaced(batch["text"])), end_id)
            sink = pa.BufferOutputStream()
            texts = pa.table({**{c: batch[c] for c in ("id", "held_out", "text")}, "size": np.diff(offsets)})
            with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write(texts)
            packed = pa.compress(ids.astype(kind).tobytes(), "zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array([int(offsets[np.count_nonzero(~held)])]), pa.array([len(ids)]), pa.array([kind.itemsize]), pa.array([packed], pa.binary()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                             ["n", "size", "width", "ids", "texts"])

    return run


def encoded(documents: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Blocks of texts with their ids, encoded once for fitting and scoring; ``id``, ``text``, ``held_out`` are the columns read.

    Held-out texts stand last in their block, behind the ``n`` ids to learn from.
    """
    return documents.select("id", "text", "held_out").mapInArrow(_encoded(tokenizer, end_id, 1 + max(end_id, *_vocabulary(tokenizer).values())), "n long, size long, width long, ids binary, texts binary").checkpoint()


def _ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The ids of every block."""
    for size, width, ids in zip(batch["size"].to_pylist(), batch["width"].to_pylist(), batch["ids"]):
        yield np.frombuffer(pa.decompress(ids.as_buffer(), width * size, "zstd"), f"u{width}")


def _added(blocks: DataFrame, size: int, found: Callable[[Iterator[np.ndarray]], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """The sum of the arrays of ``size`` numbers that ``found`` makes of each task's ids, added up in a tree of tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (ids[:n] for batch in batches for n, ids in zip(batch["n"].to_pylist(), _ids(batch)))
        yield pa.RecordBatch.from_arrays([pa.array([found(texts).astype(kind).tobytes()], pa.binary())], ["numbers"])

    arrays = blocks.select("n", "size", "width", "ids").mapInArrow(run, "numbers binary").rdd.map(lambda row: np.frombuffer(row.numbers, kind))
    return arrays.treeAggregate(np.zeros(1, kind), np.add, np.add, depth=3) + np.zeros(size, kind)


def _neighbours(top: np.ndarray, vocabulary: int):
    """How often each of the ``top`` ids, put into 256 places, follows and precedes each of them."""
    # All other ids share a last row and column, which are left out in the end.
    row, column = np.full(vocabulary, len(top)), np.full(vocabulary, 256)
    row[top] = np.arange(len(top))
    column[top] = row[top] % 256
    row *= 2 * 257

    def found(texts: Iterator[np.ndarray]) -> np.ndarray:
        near = np.zeros((len(top) + 1) * 2 * 257)
        for ids in texts:
            a, b = row.take(ids), column.take(ids)
            near += np.bincount(a[:-1] + b[1:], minlength=len(near))
            near += np.bincount(a[1:] + b[:-1] + 257, minlength=len(near))
        return near.reshape(-1, 2, 257)[:-1, :, :-1].ravel()

    return found


def _moved(shared, part: int, passes: int, total: int):
    """How far a task's texts move the weights, times its share of the ids, and that share."""

    def found(texts: Iterator[np.ndarray]) -> np.ndarray:
        model = copy(shared.value)
        model.weights = {k: w.copy() for k, w in model.weights.items()}
        share = model.learn(texts, part, passes) / total
        return np.concatenate([*((w - shared.value.weights[k]).ravel() * share for k, w in model.weights.items()), [share]])

    return found


def train(blocks: DataFrame, tokenizer: str, end_id: int = END_ID) -> AttentionModel:
    """Fit the model on all texts of the :func:`encoded` blocks that are not held out; no text may have ``end_id``."""
    words = _vocabulary(tokenizer)
    size = 1 + max(end_id, *words.values())
    opens = np.zeros(size, bool)
    # Byte-level vocabularies write the space as U+0120.
    opens[[end_id, *(number for token, number in words.items() if token.startswith("Ġ"))]] = True
    total = blocks.agg(F.sum("n")).first()[0] or 0
    blocks = blocks.coalesce(max(1, total // TASK_IDS))
    count = _added(blocks, size, lambda texts: sum((np.bincount(ids, minlength=size) for ids in texts), np.zeros(size)))
    top = np.argsort(-count, kind="stable")[:FREQUENT]
    top = top[count[top] > 0]
    model = AttentionModel(count, top, _added(blocks, len(top) * 512, _neighbours(top, size)).reshape(-1, 512), opens, end_id)
    for part in range(ROUNDS) if total else ():
        shared = blocks.sparkSession.sparkContext.broadcast(model)
        numbers = 1 + sum(w.size for w in model.weights.values())
        moved = _added(blocks, numbers, _moved(shared, part, -(-STEPS * BATCH * WINDOW // total), total), np.float32)
        cuts = np.cumsum([w.size for w in model.weights.values()])
        model = copy(model)
        model.weights = {k: w + (m / max(moved[-1], 1e-30)).reshape(w.shape) for (k, w), m in zip(model.weights.items(), np.split(moved, cuts))}
        shared.unpersist()
    return model


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in ((ids, texts) for batch in batches for ids, texts in zip(_ids(batch), batch["texts"])):
            batch = pa.ipc.open_stream(texts.as_buffer()).read_next_batch()
            offsets = np.append(0, np.cumsum(batch["size"].to_numpy()))
            data, at = flat(batch["text"])
            starts, ends = word_spans(data, at)
            to = np.searchsorted(starts, at)
            words = np.insert(span_hashes(LOWER[data], starts, ends), to[1:], END_WORD)
            chances, other, spelled, given = model.value.log10_chances(ids, offsets, words)
            cuts = np.searchsorted(other, to + np.arange(len(to))).astype(np.int32)
            others = pa.StructArray.from_arrays([pa.array(words[other].view(np.int64)), pa.array(spelled), pa.array(given)], ["word", "spelled", "given"])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["held_out"], pa.array(np.diff(to) + 1), pa.array(chances), pa.ListArray.from_arrays(pa.array(cuts), others)],
                                             ["id", "held_out", "n_tokens", "score", "others"])

    return run


def _words(tasks: int):
    """Each distinct word of some texts with its count in training texts and the rows of the texts that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=16 << 20):
            data, offsets = flat(batch["text"])
            starts, ends = word_spans(data, offsets)
            row = np.concatenate([np.searchsorted(offsets, starts, "right") - 1, np.arange(batch.num_rows)])
            word = np.concatenate([span_hashes(LOWER[data], starts, ends), np.full(batch.num_rows, END_WORD)])
            order = np.argsort(word, kind="stable")
            word, row = word[order], row[order]
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            learnt = np.add.reduceat((~batch["held_out"].to_numpy(zero_copy_only=False))[row].astype(np.int64), first)
            rows = pa.LargeListArray.from_arrays(pa.array(np.append(first, len(word))), pa.array(row.astype(np.uint32)))
            task = (word[first] >> np.uint64(20)) % np.uint64(tasks)
            table = pa.table({"word": word[first], "n": learnt, "rows": rows})
            # The texts' ids go along in the schema of every block.
            ids = batch["id"].fill_null(NO_ID).to_numpy().tobytes()
            yield pack(table.replace_schema_metadata({"ids": pa.compress(ids, "zstd", asbytes=True), "count": str(batch.num_rows)}), task.astype(np.int64), SUMS)

    return run


def _sum(tasks: int):
    """Each text's sum of log10(count + 0.1) over the words that meet here, and how many of them are known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in runs(batches):
            tables = [table for batch in group for _, table in unpack(batch)]
            words, which = np.unique(np.concatenate([t["word"].to_numpy() for t in tables]), return_inverse=True)
            count = np.bincount(which, np.concatenate([t["n"].to_numpy() for t in tables]))
            yield pack(pa.table({"all": [count.sum()], "distinct": [float((count > 0).sum())]}), np.zeros(1, np.int64), TOTALS)
            order = np.argsort(-count, kind="stable")[: np.count_nonzero(count)]
            for role, some in zip((OFTEN, SELDOM), np.split(order, [-(-WORDS // tasks)])):
                yield pack(pa.table({"word": words[some].view(np.int64), "n": count[some]}), np.zeros(len(some), np.int64), role)
            at = 0
            for table in tables:
                own = count[which[at : at + table.num_rows]]
                at += table.num_rows
                lists = table["rows"].combine_chunks()
                row, size = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
                n = int(table.schema.metadata[b"count"])
                ids = np.frombuffer(pa.decompress(table.schema.metadata[b"ids"], 8 * n, "zstd", asbytes=True), np.int64)
                base, known = (np.bincount(row, np.repeat(x, size), minlength=n) for x in (np.log10(own + 0.1), (own > 0).astype(float)))
                some = np.flatnonzero(np.bincount(row, minlength=n))
                end = np.flatnonzero(table["word"].to_numpy() == END_WORD)
                ends = np.full(n, len(end), np.uint8)
                yield pack(pa.table({"id": ids[some], "base": base[some], "known": known[some].astype(np.uint32), "ends": ends[some]}), document_tasks(ids[some], tasks), SUMS)

    return run


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, group in runs(batches):
        table = pa.concat_tables([t for batch in group for _, t in unpack(batch)])
        # Each row of a text ends once; rows that repeat an id have met in one sum, which they share.
        ids, which = np.unique(table["id"].to_numpy(), return_inverse=True)
        copies = np.maximum(1, np.bincount(which, table["ends"].to_numpy()))
        base, known = (np.bincount(which, table[c].to_numpy()) / copies for c in ("base", "known"))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(base), pa.array(known.astype(np.int64))], ["id", "base", "known"])


def _plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, table in unpack(batch):
            yield from table.to_batches()


def score(documents: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every text by the model and by word frequencies.

    Both learn from the documents whose id, as text, has a CRC-32 that ten does
    not divide; the others are ``held_out``.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    held_out = F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 10 == 0, F.lit(True))
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"), held_out.alias("held_out"))
    tasks = text_tasks(rows)
    found = gathered(rows.mapInArrow(_words(tasks), SCHEMA)).mapInArrow(_sum(tasks), SCHEMA).checkpoint()
    totals = [next(iter(pa.ipc.open_stream(r.payload).read_all().to_pylist())) for r in found.where(F.col("role") == TOTALS).collect()]
    everything, distinct = (sum(t[k] for t in totals) for k in ("all", "distinct"))
    sums = gathered(found.where(F.col("role") == SUMS)).mapInArrow(_gather, "id long, base double, known long")
    blocks = encoded(rows, tokenizer)
    fitted = train(blocks, tokenizer)
    often = [pa.ipc.open_stream(r.payload).read_all() for r in found.where(F.col("role") == OFTEN).collect()]
    if often:
        table = pa.concat_tables(often)
        fitted.keep_words(table["word"].to_numpy().view(np.uint64), table["n"].to_numpy(), everything, distinct)
    model = spark.sparkContext.broadcast(fitted)
    scored = blocks.select("size", "width", "ids", "texts").mapInArrow(_score(model), "id long, held_out boolean, n_tokens long, score double, others array<struct<word: long, spelled: double, given: double>>")
    scored = scored.select("*", F.coalesce("id", F.lit(NO_ID)).alias("key"), F.monotonically_increasing_id().alias("row")).checkpoint()
    # What a word's own frequency adds to the chance of spelling it.
    seldom = found.where(F.col("role") == SELDOM).mapInArrow(_plain, "word long, n double")
    more = F.log((F.col("n") - DISCOUNT) / max(1.0, everything)) + F.col("given") - F.col("spelled")
    gains = scored.select("row", F.inline("others")).join(seldom, "word").select("row", more.alias("more")).groupBy("row").agg(
        F.sum(F.expr("(greatest(more, 0D) + log1p(exp(-abs(more)))) / ln(10D)")).alias("gain"))
    out = scored.join(sums.withColumnRenamed("id", "key"), "key").join(gains, "row", "left")
    each = float(np.log10(everything + 0.1 * (distinct + 1)))
    return out.select(F.col("id").alias(id), "held_out", "n_tokens", F.col("known").alias("n_known"), F.lit(int(everything)).cast("long").alias("train_tokens"),
                      (F.col("base") - F.col("n_tokens") * F.lit(each)).alias("base_score"),
                      (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"))
