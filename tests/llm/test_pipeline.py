"""The corpus pipeline's stages on made-up documents whose columns and ids clash."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline

COLUMNS = "gone string, doc_id long, text string, content int, n_lines string, good_probability string, n_chars long, id string, kept string"


def prose(rng: random.Random, lines: int) -> str:
    return "\n".join(" ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(12)) for _ in range(lines))


def test_stages_keep_columns_and_every_text_of_a_repeated_id(spark, tmp_path):
    rng = random.Random(3)
    texts = {k: prose(rng, 8) for k in range(30)}
    copy = texts[1].replace(" ", " also ", 1)
    passage = prose(rng, 4)
    rows = [*texts.items(), (50, texts[2]), (50, "only here " + prose(rng, 6)), (51, copy), (52, texts[3]), (52, texts[3]),
            (60, prose(rng, 3) + "�x" + passage + "é"), (61, prose(rng, 3) + "�y" + passage + "è"), (62, None), (None, "no id")]
    docs = spark.createDataFrame([("g", i, t, 7, "n", "p", len(t or ""), "i", "k") for i, t in rows], COLUMNS)
    labels = [(k, int(k % 3 > 0), 0) for k in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    for name, stage in pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns and [f.dataType for f in found.schema] == [f.dataType for f in docs.schema], name
        left = found.collect()
        assert all((r.gone, r.content, r.n_lines, r.good_probability, r.id, r.kept) == ("g", 7, "n", "p", "i", "k") for r in left), name
        assert all(r.n_chars == len(r.text or "") for r in left), name

    left = [(r.doc_id, r.text) for r in pipeline.distinct_documents(spark, docs, "").collect()]
    assert len(left) == len(rows) - 4 and sum(t in (texts[1], copy) for _, t in left) == 1
    assert sum(t == texts[2] for _, t in left) == sum(t == texts[3] for _, t in left) == 1
    assert any(i == 50 and t.startswith("only here") for i, t in left)
    texts_left = {r.doc_id: r.text for r in pipeline.distinct_passages(spark, docs.where("doc_id in (60, 61)"), "").collect()}
    assert texts_left[60] == dict(rows)[60] and texts_left[61].endswith("�y")
