"""Corpus operators on small made-up rows, against brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import json
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casequeue.llm import byte_pairs, embedding_duplicates, encoding, language_model, lines, near_duplicates, neighbours, packing, quality, repeats, suffixes, token_files

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")


def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: near and exact copies, shared passages, and odd rows."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 9))) for _ in range(800)]
    prose = lambda n: "\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(n))
    base = [prose(rng.randint(1, 12)) for _ in range(40)]
    passage = prose(3)
    rows = list(enumerate(base))
    for i, text in enumerate(base[:20]):
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        rows += [(100 + i, " ".join(words)), (200 + i, text), (300 + i, prose(2) + passage + prose(1))]
    return rows + [(400, None), (401, ""), (402, " \n\n "), (403, "one"), (404, "one"), (405, "x" * 5000), (406, "x" * 5000), (None, base[0]), (407, "  a　\n b")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(texts(), "doc_id long, text string").selectExpr("*", "'en' id", "1 n_lines").repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


def test_near_duplicates_equal_all_pairs(documents, empty):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents, 3, 85).where("doc_id is not null").collect()}
    sets = {}
    for i, text in texts():
        if i is not None:
            words = (text or "").encode().lower().split()
            sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_copies_longer_than_a_block_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 200)
    rows = []
    for group in range(12):
        words = [f"w{group}x{k}" for k in range(300)]
        rows += [(10 * group + copy, " ".join([*words, f"end{copy}"])) for copy in range(2 + group % 2)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 10 for i, _ in rows}


def test_repeats_equal_a_scan_of_every_string(documents, empty):
    found = {r.doc_id: r for r in repeats.remove_repeats(documents).where("doc_id is not null").collect()}
    seen = set()
    for i, text in sorted((i, (t or "").encode()) for i, t in texts() if i is not None):
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - repeats.LENGTH + 1):
            part = text[p : p + repeats.LENGTH]
            gone[p : p + repeats.LENGTH] |= part in seen
            seen.add(part)
        assert found[i].content == bytes(np.frombuffer(text, np.uint8)[~gone]), i
        assert found[i].n_removed == gone.sum()
    assert repeats.remove_repeats(empty).count() == 0


def test_lines_equal_all_pairs(documents, empty):
    found = {r.doc_id: r for r in lines.remove_lines(documents).where("doc_id is not null").collect()}
    earlier: list[set[bytes]] = []
    for i, text in sorted((i, t or "") for i, t in texts() if i is not None):
        kept = []
        for line in text.split("\n"):
            words = set(line.encode().lower().split())
            if not words or not any(10 * len(words & e) >= 8 * len(words | e) for e in earlier):
                kept.append(line)
            if words:
                earlier.append(words)
        assert [x for x in found[i].text.split("\n") if x.strip(" ")] == [x for x in kept if x.strip(" ")], i
        assert found[i].id == "en"
    assert lines.remove_lines(empty).count() == 0


def test_suffix_order_is_the_sorted_order():
    rng = random.Random(2)
    strings = [b"ab" * rng.randint(0, 30) + bytes(rng.choices(b"abc", k=60)) for _ in range(300)]
    strings = [s[:60] for s in strings]
    order, common = suffixes.suffix_order(np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 60), 16)
    assert [strings[i] for i in order] == sorted(strings)
    assert all(len(os.path.commonprefix([strings[a], strings[b]])) == c for a, b, c in zip(order, order[1:], common[1:]))


def test_vectors_against_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(400, 16))
    points[200:300] = points[:100] + 0.01 * rng.normal(size=(100, 16))
    points[300:320] = points[0]
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0], 1), (904, points[0].tolist(), None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_duplicates.near_duplicates(table).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2)
    assert [found[i].n_links for i in range(400)] == (linked.sum(1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _, _ in odd)
    near = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).collect()
    points = np.vstack([points, points[:1]])
    ids = np.append(np.arange(400), 904)
    best = {q: {int(ids[j]) for j in np.lexsort((ids, -(points * points[q]).sum(1).round(9))) if ids[j] != q} and
            [int(ids[j]) for j in np.lexsort((ids, -(points * points[q]).sum(1).round(9))) if ids[j] != q][:10] for q in range(0, 400, 20)}
    assert np.mean([r.vec_id in best[r.query_id] for r in near if r.query_id in best]) > 0.95
    assert embedding_duplicates.near_duplicates(table.where("false")).count() == neighbours.nearest(table.where("false"), table).count() == 0


def test_cells_of_vectors_meet_once(spark, monkeypatch):
    rng = np.random.default_rng(3)
    points = np.repeat(rng.normal(size=(150, 8)), 4, axis=0) + rng.normal(size=(600, 8)) * 0.06
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    books = unit[:3, :4], unit[3:6, 4:]
    batch = pa.RecordBatch.from_arrays([pa.array(range(600)), pa.array([1] * 600), pa.array(["a"] * 600), pa.array(points.tolist())], ["id", "copies", "label", "vector"])
    indexed = next(embedding_duplicates._index(books, 0.04)(iter([batch])))
    assert all(visits[0] == home == min(visits) for home, visits in zip(indexed["home"].to_pylist(), indexed["visits"].to_pylist()))
    # Many small cells and blocks find the links that all pairs give.
    monkeypatch.setattr(embedding_duplicates, "CELL", 40)
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 20)
    linked = unit @ unit.T >= 0.98
    reached = np.arange(600)
    for _ in range(600):
        reached = np.where(linked, reached, 600).min(1)
    found = embedding_duplicates.near_duplicates(spark.createDataFrame([(i, v, 1) for i, v in enumerate(points.tolist())], "vec_id long, embedding array<double>, label int"))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == [(i, int(linked[i].sum()) - 1, int(reached[i])) for i in range(600)]
    assert linked.sum() > 1000


def test_bins_are_complete():
    rng = random.Random(3)
    lengths = [rng.randint(1, 60) for _ in range(500)]
    bins = packing.complete_bins(lengths, 100)
    assert sorted(x for b in bins for x in b) == sorted(lengths) and max(map(sum, bins)) <= 100
    assert len(bins) == -(-sum(lengths) // 100)
    # Best fit alone needs three bins here.
    assert len(packing.complete_bins([5, 5, 4, 3, 3], 10)) == 2
    assert packing.complete_bins([], 10) == []


def test_packing_combines_many_short_pieces():
    lengths = np.random.default_rng(0).integers(600, 901, 5000).tolist()
    bins = packing.complete_bins(lengths, 4096)
    assert sorted(n for b in bins for n in b) == sorted(lengths) and max(map(sum, bins)) <= 4096
    assert len(bins) <= 955 < len(packing.best_fit(lengths, 4096))


def test_packing_small_cases_are_optimal():
    rng = random.Random(2)
    for _ in range(60):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
        # Fewest bins, and the least in the last of them, for every set of pieces.
        best = {0: (1, 0)}
        for some in range(1, 1 << len(lengths)):
            options = []
            for i, n in enumerate(lengths):
                if some >> i & 1:
                    bins, full = best[some & ~(1 << i)]
                    options.append((bins, full + n) if full + n <= 20 else (bins + 1, n))
            best[some] = min(options)
        assert len(packing.complete_bins(lengths, 20)) == best[(1 << len(lengths)) - 1][0]


def test_search_finds_more_neighbours_than_its_usual_beam():
    vectors = np.random.default_rng(1).normal(size=(400, 8))
    shard = neighbours.Shard(np.arange(400), vectors)
    found = {i for _, i, _ in shard.nearest(np.array([3]), vectors[3:4], 150)}
    want = set(np.argsort(-(vectors @ vectors[3]), kind="stable")[:151].tolist()) - {3}
    assert len(found) == 150 and len(found & want) >= 135


@needs_tokenizers
def test_ids_equal_those_of_whole_texts(spark, documents, empty, tmp_path):
    from tokenizers import Tokenizer

    byte, word = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/word_bpe_49k.json"
    named = sorted((i, t or "") for i, t in texts() if i is not None)
    token_files.write_token_files(documents.where("doc_id is not null"), f"{tmp_path}/ids", byte)
    index = {r.doc_id: r for r in token_files.token_index(spark, f"{tmp_path}/ids").collect()}
    placed = packing.place(packing.pieces(documents.where("doc_id is not null"), word, capacity=64), 64).collect()
    at = 0
    for i, text in named:
        ids = np.array([*Tokenizer.from_file(byte).encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert (index[i].start, index[i].n_tokens, index[i].ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
        ids = np.array([*Tokenizer.from_file(word).encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(r.ids for r in sorted((r for r in placed if r.doc_id == i), key=lambda r: r.piece)) == ids.tobytes()
    assert packing.place(packing.pieces(empty, word)).count() == 0


@needs_tokenizers
def test_new_words_are_encoded_together(monkeypatch):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    # Made-up texts of words and of white space that a tokenizer treats in different ways.
    rng = random.Random(8)
    signs = ["a", "b ", "'ll", " ", " ", "\n", "\r\n", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\u200b", "é", "中", "1", "!", "<|endoftext|>"]
    odd = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(2000)]
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    text_encoder = encoding.encoder.__wrapped__(path)
    ids, offsets = text_encoder.encode(pa.array(odd))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [x.ids for x in whole.encode_batch(odd, add_special_tokens=False)]
    asked, encode_new = [], text_encoder.encode_new
    monkeypatch.setattr(text_encoder, "encode_new", lambda parts: asked.extend(parts) or encode_new(parts))
    words = " ".join(f"word{i}" for i in range(5000))
    assert text_encoder.encode(pa.array([words]))[0].tolist() == whole.encode(words, add_special_tokens=False).ids
    assert len(asked) <= 5000 // encoding.TOGETHER + 2


@needs_tokenizers
def test_byte_pairs_round_trip(documents, empty):
    ranks = f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"
    import tiktoken

    with open(ranks, "rb") as file:
        table = byte_pairs.read_ranks(file.read())
    pattern = byte_pairs.PATTERN.replace(r"\P{White_Space}", r"\S").replace(r"\p{White_Space}", r"\s")
    whole = tiktoken.Encoding("whole", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    want = dict(texts())
    for row in byte_pairs.encode_and_decode(documents, ranks).where("doc_id is not null").collect():
        assert row.input_ids == whole.encode_ordinary(want[row.doc_id] or "") and row.content == (want[row.doc_id] or "").encode()
    assert byte_pairs.encode(empty, ranks).count() == 0


def test_grades_hold_on_documents_not_learnt_from(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("aeioulnrst", k=3))
    rows, labels = [], []
    for i in range(900):
        words = [word() for _ in range(60)]
        if i % 3 == 0:
            words[rng.randrange(60)] = rng.choice(["vilest", "rottenest"])  # stand-ins for toxic words
        if i % 3 == 1:
            words = [w + "!!" for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 != 1), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rated = spark.createDataFrame([*labels[:600], (601, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    graded = quality.grade(docs, rated).where("doc_id >= 600").collect()
    assert np.mean([(r.good_probability >= 0.5) == (r.doc_id % 3 == 2) for r in graded]) > 0.95
    assert quality.grade(docs, rated.where("false")).where("good_probability < 1").count() == 0


@needs_tokenizers
def test_scores_have_the_exact_baseline(documents):
    from collections import Counter

    rows = [r for r in language_model.score(documents, f"{TOKENIZERS}/byte_bpe_50k.json").collect() if r.doc_id is not None]
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts() if i is not None}
    counts = Counter(w for i, words in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in words)
    total = sum(counts.values())
    for row in rows:
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[row.doc_id])
        assert row.base_score == pytest.approx(base) and row.n_known == sum(counts[w] > 0 for w in tokens[row.doc_id])
        assert row.train_tokens == total and row.score < 0


@needs_tokenizers
def test_scores_know_every_word(spark, documents, monkeypatch):
    scores = lambda: sorted((r.doc_id or -1, r.score) for r in language_model.score(documents, f"{TOKENIZERS}/byte_bpe_50k.json").collect())
    monkeypatch.setattr(language_model, "STEPS", 5)
    want = scores()
    monkeypatch.setattr(language_model, "WORDS", 8)
    assert np.allclose(scores(), want)


@needs_tokenizers
def test_language_model_learns_from_ends_of_long_texts(spark):
    long = spark.createDataFrame([(1, "the cat " * 4000 + "sat on a mat " * 200, False)], "id long, text string, held_out boolean")
    tokenizer = f"{TOKENIZERS}/byte_bpe_50k.json"
    model = language_model.train(language_model.encoded(long, tokenizer), tokenizer)
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8") as file:
        mat = json.load(file)["model"]["vocab"]["Ġmat"]
    # Ids that never occur share the last class of their half.
    assert model.classes[mat] != language_model.CLASSES // 2 - 1


def test_scores_equal_a_token_by_token_version():
    """Windows, masks and batches against one place at a time, for made-up ids of words of one to three ids."""
    rng = np.random.default_rng(3)
    size, end, width = 60, 59, language_model.WIDTH
    opens = np.arange(size) % 2 == 1
    top = np.arange(size - 1)
    count = rng.integers(1, 50, size).astype(float)
    model = language_model.AttentionModel(count, top, rng.random((len(top), 512)), opens, end)
    model.weights = {k: rng.normal(size=w.shape).astype(np.float32) * np.float32(0.4) for k, w in model.weights.items()}
    model.unseen = -1.5
    texts = [[i for _ in range(n) for i in (int(rng.choice(top[opens[top]])), *rng.choice(top[~opens[top]], rng.integers(0, 3)).tolist())] + [end] for n in (0, 1, 9, 70)]
    offsets = np.cumsum([0, *map(len, texts)])
    ids = np.concatenate([np.array(t, np.int32) for t in texts])
    words = np.arange(int(opens[ids].sum()), dtype=np.uint64)
    found, other, _, _ = model.log10_chances(ids, offsets, words)
    assert len(other) == len(words)
    w = {k: x.astype(float) for k, x in model.weights.items()}
    half, new = language_model.CLASSES // 2, language_model.WINDOW - language_model.OVERLAP
    for text, score in zip(texts, found):
        before, total = [end, *text[:-1]], 0.0
        for i, own in enumerate(text):
            first = 0 if i < language_model.WINDOW else new * (1 + (i - language_model.WINDOW) // new)
            x = np.array([w["embed"][b] + w["place"][k] for k, b in enumerate(before[first : i + 1])])
            q, k, v = np.split(x @ w["attend"], 3, 1)
            a = np.exp(k @ q[-1] / width**0.5)
            h = x[-1] + (a / a.sum()) @ v @ w["out"]
            part, column = divmod(int(model.classes[own]), half)
            logits = h @ w["classes"][part] + w["bias"][part]
            starts = 1 / (1 + np.exp(-h @ w["opening"]))
            total += logits[column] - np.log(np.exp(logits).sum()) + model.within[own]
            # A word is due at the start of a text; elsewhere it must be told from going on.
            total += model.unseen if opens[own] else 0
            total += (np.log(starts if opens[own] else 1 - starts)) if i else 0
        assert score == pytest.approx(total / np.log(10), rel=1e-4)


def test_language_model_gradients_match_small_moves():
    """Each weight's gradient against the change of the loss when the weight moves, for made-up ids."""
    rng = np.random.default_rng(4)
    size = 40
    opens = np.arange(size) % 2 == 1
    model = language_model.AttentionModel(rng.integers(1, 50, size).astype(float), np.arange(size - 1), rng.random((size - 1, 512)), opens, size - 1)
    model.weights = {k: rng.normal(size=w.shape) * 0.4 for k, w in model.weights.items()}
    before, target = rng.integers(0, size, (9, language_model.WINDOW)), model.classes[rng.integers(0, size, (9, language_model.WINDOW))]
    half = language_model.CLASSES // 2

    def loss():
        w = model.weights
        h = model._attend(before)[-1]
        starts, inside = -np.log1p(np.exp(-h @ w["opening"])), -np.log1p(np.exp(h @ w["opening"]))
        part, column = np.divmod(target.ravel(), half)
        logits = np.einsum("ij,ijk->ik", h, w["classes"][part]) + w["bias"][part]
        return -(np.where(part == 0, starts, inside) + logits[np.arange(len(h)), column] - np.log(np.exp(logits).sum(1))).sum()

    for name, (rows, slope) in model._slopes(before, target).items():
        way = rng.normal(size=slope.shape)
        losses = []
        for step in (1e-5, -1e-5):
            kept = model.weights[name].copy()
            model.weights[name][rows] += step * way
            losses.append(loss())
            model.weights[name] = kept
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx((slope * way).sum(), rel=1e-3, abs=1e-3)


def test_places_that_only_serve_as_context_are_left_out():
    rng = np.random.default_rng(5)
    model = language_model.AttentionModel(np.ones(20), np.arange(20), rng.random((20, 512)), np.arange(20) % 2 == 1, 19)
    before, skip = rng.integers(0, 20, (3, language_model.WINDOW)), language_model.OVERLAP
    every = model._attend(before)[-1].reshape(3, language_model.WINDOW, -1)
    assert np.allclose(model._attend(before, skip)[-1].reshape(3, language_model.WINDOW - skip, -1), every[:, skip:], atol=1e-5)


def test_exponents_beyond_the_range_of_numbers_are_bounded():
    a, b = np.diag(np.array([1, 300, -300], np.float32)), np.ones((3, 2), np.float32)
    found, sums = language_model._summed_powers(a, b, np.ones(2, np.float32))
    assert np.allclose(found, np.exp2([[1, 1], [86, 86], [-86, -86]])) and np.allclose(sums, found.sum(1))


def test_ids_beside_each_other_are_counted():
    """Against a count pair by pair, for made-up ids of which 300 are frequent."""
    rng = np.random.default_rng(6)
    top, texts = rng.permutation(400)[:300], [rng.integers(0, 400, n).astype(np.uint16) for n in (1, 50, 5000)]
    place, want = {int(t): k for k, t in enumerate(top)}, np.zeros((300, 512))
    for ids in texts:
        for a, b in zip(ids[:-1].tolist(), ids[1:].tolist()):
            if a in place and b in place:
                want[place[a], place[b] % 256] += 1
                want[place[b], 256 + place[a] % 256] += 1
    assert np.array_equal(language_model._neighbours(top, 400)(iter(texts)), want.ravel())


@needs_tokenizers
def test_ids_are_kept_in_two_bytes_where_they_fit(spark):
    text = spark.createDataFrame([(1, "The cat  sat", False), (2, None, True)], "id long, text string, held_out boolean").coalesce(1)
    block = language_model.encoded(text, f"{TOKENIZERS}/byte_bpe_50k.json").toArrow().to_batches()[0]
    ids = next(language_model._ids(block))
    assert ids.dtype == np.uint16 and ids[-2:].tolist() == [language_model.END_ID] * 2 and len(ids) == block["size"][0].as_py()


def test_words_are_set_apart_by_one_space():
    found = language_model._spaced(pa.array(["A\t\tb ", None, " ", "c", "", "\n d\u00e9 "]))
    assert found.to_pylist() == [" a b", "", "", " c", "", " d\u00e9"]


def test_token_files_are_ordered_by_their_documents(spark, tmp_path):
    # Made-up files as Spark names them once there are more than 100,000.
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int32()), ("input_ids", pa.list_(pa.int32()))])
    for name, doc in (("part-10001", 1), ("part-100000", 2)):
        pq.write_table(pa.Table.from_pylist([{"doc_id": doc, "n_tokens": doc, "input_ids": [7] * doc}], schema), f"{tmp_path}/{name}.parquet")
    assert [(r.doc_id, r.start) for r in token_files.token_index(spark, str(tmp_path)).orderBy("doc_id").collect()] == [(1, 0), (2, 1)]
