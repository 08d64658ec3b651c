"""Document grades by ordinal regression on hashed text.

Ratings are ordered: 0 is toxic, 1 is poor and 2 is good.  A cumulative-link
model gives a document one score, a weighted sum over its hashed words and
runs of symbols, and cuts the line of scores at rising thresholds.  All grades
share the weights, so the score orders documents, and the distances to the
thresholds give the expected grade and the chance of each tail.

The model learns from a bounded number of labelled documents, chosen by a hash
of their id, and then grades every document.

Defined cases: a null or empty text has no features, and its grade follows
from the thresholds alone; documents without a complete label are graded, not
learnt from; of repeated labels the lowest counts; without any labelled
document all get the best grade.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casequeue.llm.arrow_text import LOWER, flat, slices, span_hashes, word_spans

GRADES = 3
FEATURES = 1 << 18
# Labelled documents to learn from, at most.
SAMPLE = 12_000
# Standard deviations by which a feature must go with the grade to be used.
CHANCE = 4.5

_byte = np.arange(256)
LETTER = (_byte >= 128) | (_byte >= 97) & (_byte <= 122) | (_byte >= 65) & (_byte <= 90)
SYMBOL = (_byte > 32) & (_byte < 127) & ~LETTER & ~((_byte >= 48) & (_byte <= 57))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature number and weight of all features, by text.

    A word counts once however often it occurs.  A run of symbols counts by
    its share of all runs, since ordinary texts have some of each.
    """
    data, offsets = flat(texts)
    found = []
    for own, table in enumerate((LETTER, SYMBOL)):
        starts, ends = word_spans(data, offsets, ~table)
        number = span_hashes(LOWER[data], starts, ends) % np.uint64(FEATURES // 2) + np.uint64(own * (FEATURES // 2))
        text = np.searchsorted(offsets, starts, "right") - 1
        found.append(text.astype(np.uint64) << np.uint64(32) | number)
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    text, number = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    total = np.bincount(text, counts, minlength=len(texts))
    return text, number, np.where(number < FEATURES // 2, 1.0, 10 * counts / total[text])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class OrdinalModel:
    """P(grade <= k) = sigmoid(threshold k - score), with one weight vector for all grades."""

    def __init__(self, grades: np.ndarray, text: np.ndarray, number: np.ndarray, value: np.ndarray, rounds: int = 200, decay: float = 2e-5):
        share = np.cumsum(np.bincount(grades, minlength=GRADES)) + 1.0
        share = share[:-1] / (len(grades) + GRADES)
        self.weights, self.thresholds = np.zeros(FEATURES), np.log(share / (1 - share))
        # Only features that go with one side of a threshold beyond chance say something about other documents.
        size = np.sqrt(np.bincount(number, np.square(value), minlength=FEATURES))
        told = np.zeros(FEATURES, bool)
        for above in (grades > k for k in range(GRADES - 1)):
            lift = np.bincount(number, value * (above - above.mean())[text], minlength=FEATURES)
            told |= np.abs(lift) > CHANCE * above.std() * size
        told = told[number]
        text, number, value = text[told], number[told], value[told]
        state = [np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(GRADES - 1), np.zeros(GRADES - 1)]
        for step in range(1, rounds + 1):
            score = np.bincount(text, self.weights[number] * value, minlength=len(grades))
            edges = np.column_stack([np.zeros(len(grades)), self.below(score), np.ones(len(grades))])
            rows = np.arange(len(grades))
            upper, lower = edges[rows, grades + 1], edges[rows, grades]
            chance = np.maximum(upper - lower, 1e-12)
            # Slopes of the log-likelihood at the thresholds above and below each grade.
            up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
            slope = np.bincount(number, (up - down)[text] * value, minlength=FEATURES) / len(grades) + decay * self.weights
            cut = [(down[grades == k + 1].sum() - up[grades == k].sum()) / len(grades) for k in range(GRADES - 1)]
            for at, (parameter, gradient) in enumerate(((self.weights, slope), (self.thresholds, np.array(cut)))):
                mean, square = state[2 * at], state[2 * at + 1]
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (np.square(gradient) - square)
                parameter -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            self.thresholds.sort()

    def below(self, score: np.ndarray) -> np.ndarray:
        """The chance of each grade but the best, or a lower one."""
        return _sigmoid(self.thresholds - score[:, None])

    def grade(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade and chance of the best grade."""
        text, number, value = features(texts)
        below = self.below(np.bincount(text, self.weights[number] * value, minlength=len(texts)))
        return (1 - below).sum(1), 1 - below[:, -1]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        text, number, value = features(batch["text"])
        offsets = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch["grade"], pa.ListArray.from_arrays(offsets, pa.array(number, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(value, pa.float32()))],
            ["grade", "number", "value"])


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> OrdinalModel | None:
    """Fit the model on at most ``sample`` documents with ``quality`` and ``toxic`` ratings of 0 or 1."""
    grade = F.when(F.col("toxic") > 0, 0).when(F.col("quality") < 1, 1).otherwise(2)
    rated = labels.where("doc_id is not null and quality is not null and toxic is not null")
    rated = rated.groupBy("doc_id").agg(F.min(grade).alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = documents.select("doc_id", "text").join(rated, "doc_id").select("grade", "text")
    table = texts.mapInArrow(_extract, "grade int, number array<int>, value array<float>").toArrow()
    if not table.num_rows:
        return None
    table = table.combine_chunks()
    number = table["number"].combine_chunks()
    size = number.value_lengths().to_numpy()
    return OrdinalModel(table["grade"].to_numpy(), np.repeat(np.arange(len(size)), size), number.flatten().to_numpy(),
                        table["value"].combine_chunks().flatten().to_numpy())


def _grade(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            expected, best = model.value.grade(batch["text"]) if model.value else (np.full(batch.num_rows, GRADES - 1.0), np.ones(batch.num_rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(expected), pa.array(best)], [*batch.schema.names, "expected_grade", "good_probability"])

    return run


def grade(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The documents' own columns with ``expected_grade`` (0 to 2) and ``good_probability``, which replace columns of these names."""
    model = documents.sparkSession.sparkContext.broadcast(learn(documents, labels, sample))
    rows = documents.drop("expected_grade", "good_probability")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(_grade(model), f"{columns}, expected_grade double, good_probability double")
