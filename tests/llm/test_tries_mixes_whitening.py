"""Prefix tries, source mixes and whitening on small made-up rows with nulls, ties, repeats and clashing columns."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from casequeue.llm import mixing, prefix_tries, whitening

TURNS = "conv_id long, turn long, role string, text string, node string, path string"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    below = lambda node: [n for n in members if n[: len(node)] == node]
    return {
        (min(ids), len(n), min(members[n[:-1]]) if n else None, len(ids), len(children[n]), sum(not children[x] for x in below(n)),
         sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below(n) if x))
        for n, ids in members.items()
    }


@pytest.mark.parametrize("shards", [1, 12])
def test_trie_nodes_equal_those_of_a_plain_trie(spark, monkeypatch, shards):
    monkeypatch.setattr(prefix_tries, "SHARDS", shards)
    rng = random.Random(shards)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["a b", "c", "", "d e f", "g" * 3000]))
    talks = {c: [turn() for _ in range(rng.randint(0, 5))] for c in range(300)}
    talks |= {c: [("user", "same"), ("", "copy of many")] for c in range(300, 500)} | {500: [turn() for _ in range(150)]}
    rows = [(c, k or None, role or None, text or None, "x", "y") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    trie = prefix_tries.build(spark.createDataFrame([*rows, (None, 1, "user", "no id", "", "")], TURNS), ids)
    found = trie.nodes.collect()
    assert {tuple(r)[:7] for r in found} == plain_nodes(talks) and len(found) == len(plain_nodes(talks))
    ends = {r.node: r for r in found if r.node is not None}
    assert all(ends[r.node].depth == len(talks[r.conv_id]) for r in trie.members.collect())


def test_trie_keeps_repeated_turns_and_is_empty_without_conversations(spark):
    rows = [(1, 1, "user", "hi", "", ""), (1, 1, "user", "hi", "", ""), (2, None, None, None, "", "")]
    turns = spark.createDataFrame(rows, TURNS)
    assert {(r.conv_id, r.depth) for r in prefix_tries.build(turns).nodes.collect()} == {(1, 0), (1, 1), (1, 2), (2, 1)}
    assert prefix_tries.build(turns.where("false")).nodes.count() == 0


DOCUMENTS = "doc_id long, source string, text string, size string, stream int"


def test_mix_meets_targets_and_stays_even(spark):
    rng = random.Random(2)
    counts = {"hot": 900, "small": 60, "": 3, None: 200, "unweighted": 20}
    rows = [(len(counts) * k + i, s, " ".join(["w"] * rng.choice([0, 1, 30, 200])) or None, "x", 1)
            for i, (s, n) in enumerate(counts.items()) for k in range(n)]
    rows += [(10**6, "small", "long " * 20_000, "x", 1), (7, "hot", "same id", "x", 1), (7, "hot", "same id", "x", 1)]
    documents = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    weights = spark.createDataFrame([("hot", 1), ("small", 4), ("", 100), (None, 1), ("absent", 9)], "source string, weight int")
    mixed = mixing.mix(documents, weights, share=0.8, repeats=2, block=100)
    size = Counter()
    for _, source, text, *_ in rows:
        size[source] += len((text or "").split())
    found = mixed.documents.collect()
    assert len(found) == len(rows)
    target = {r.source: r.target for r in found}
    assert target["unweighted"] == 0 and target[""] == 2 * size[""] and target["hot"] == pytest.approx(target[None])
    assert sum(target.values()) == pytest.approx(0.8 * sum(size.values()))

    of = {r.stream: r.source for r in found}
    pieces = sorted(mixed.pieces.collect(), key=lambda p: (p.slot, p.stream, p.place))
    taken, words, halfway, seen = Counter(), Counter(), None, 0
    for p in pieces:
        taken[of[p.stream]] += p.length
        words[p.stream, p.begins] += p.length
        seen += p.length
        if halfway is None and 2 * seen >= sum(target.values()):
            halfway = dict(taken)
    assert all(taken[s] == int(target[s]) for s in target)
    assert all(abs(halfway[s] - target[s] / 2) < 500 for s in ("hot", "small", None))
    assert all(words[r.stream, r.begins] <= 2 * r.size for r in found if r["size"])
    # The same documents in another order give the same mix.
    again = mixing.mix(documents.repartition(2), weights, share=0.8, repeats=2, block=100)
    assert sorted(again.pieces.collect()) == sorted(mixed.pieces.collect())


def test_mix_of_nothing_is_empty(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    for rows in ([], [(1, "a", None, "", 0)]):
        mixed = mixing.mix(spark.createDataFrame(rows, DOCUMENTS), weights)
        assert mixed.pieces.count() == 0 and mixed.documents.count() == len(rows)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 9)) + 1e5
    rows = [(i, v, "x") for i, v in enumerate(vectors.tolist())]
    odd = [(900, None, "x"), (901, [None] * 9, "x"), (902, [float("nan")] * 9, "x"), (903, [1.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string").repartition(3)
    fitted = whitening.fit(table, components=32)
    assert fitted.rows == 400 and fitted.explained.sum() == pytest.approx(1)
    out = np.array([r.whitened for r in whitening.whiten(table, fitted).orderBy("vec_id").collect()])
    # The vectors lie in five dimensions; rounding leaves no sixth.
    assert out.shape == (400, 5) and np.allclose(out.T @ out / 400, np.eye(5), atol=1e-6)
    values = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1][:5]
    assert np.allclose(fitted.variances, values, rtol=1e-6)


def test_vectors_without_spread_have_no_components(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (1, [2.0, 3.0])], "vec_id long, embedding array<double>")
    for rows in (table, table.where("false")):
        fitted = whitening.fit(rows)
        assert [r.whitened for r in whitening.whiten(rows, fitted).collect()] == [[]] * rows.count()
