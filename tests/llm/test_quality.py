"""Held-out accuracy of the quality classifier; texts and insults are made up for the test."""

import random
import tracemalloc

import numpy as np

from gamepulse.llm import quality
from gamepulse.llm.quality import drop_rejected, score_documents, train

COLUMNS = "doc_id long, text string, source string, lang string, n_chars long, quality int"


def _documents(n):
    draw = random.Random(6)
    rows, truth = [], {}
    for i in range(n):
        words = ["".join(draw.choice("abcdeimnorst") for _ in range(draw.randrange(2, 9))) for _ in range(draw.randrange(30, 200))]
        good, toxic = draw.random() < 0.8, draw.random() < 0.15
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(["grumbleface", "mudbrain"])
        text = " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)
        rows.append((i, text, draw.choice(["a", "b", None]) if good else "b", "en", len(text), 3))
        truth[i] = (int(good), int(toxic))
    return rows, truth


def test_held_out_accuracy(spark):
    rows, truth = _documents(2000)
    labels = spark.createDataFrame([(i, *truth[i]) for i in range(0, 2000, 2)] + [(None, 1, 0), (99_999, 0, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    documents = spark.createDataFrame(rows, COLUMNS)
    scored = score_documents(documents, train(documents, labels)).collect()
    held = [(r.accepted, truth[r.doc_id] == (1, 0)) for r in scored if r.doc_id % 2]
    assert sum(a == b for a, b in held) > 0.98 * len(held)
    kept = drop_rejected(documents, labels)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {r.doc_id for r in scored if r.accepted}


def test_a_rare_label_is_learned_from_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE", 60)
    rows, truth = _documents(1500)
    documents = spark.createDataFrame(rows, COLUMNS)
    models = train(documents, spark.createDataFrame([(i, *truth[i]) for i in range(1500)], "doc_id long, quality int, toxic int"))
    right = [(r.toxic >= 0.5) == truth[r.doc_id][1] for r in score_documents(documents, models).collect()]
    assert sum(right) > 0.97 * len(right)


def test_odd_rows_and_missing_labels(spark):
    rows = [(None, None, None, None, None, None), (1, "", "", "", -5, 0), (2, "word " * 100_000, "s", "de", 1, 0), (2, "word", "s", "de", 1, 0)]
    documents = spark.createDataFrame(rows, COLUMNS)
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    assert score_documents(documents, train(documents, labels)).count() == 4
    assert drop_rejected(documents, labels.limit(0)).count() == 4
    assert drop_rejected(documents.limit(0), labels).count() == 0


def test_fitting_does_not_copy_the_sample():
    draw = np.random.default_rng(1)
    view, side = draw.random((20_000, 50)), draw.integers(0, 2, 20_000).astype(float)
    tracemalloc.start()
    try:
        quality._fit(view, side)
        assert tracemalloc.get_traced_memory()[1] < view.nbytes / 2
    finally:
        tracemalloc.stop()
