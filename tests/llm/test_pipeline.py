"""The whole corpus pipeline over planted rows; texts, items and insults are random made-up words."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, source string, lang string, n_chars long, kind string"


def _tables():
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeimnorst") for _ in range(draw.randrange(3, 9)))
    text = lambda: " ".join(word() for _ in range(120))
    toxic = lambda: f"{text()} grumbleface {text()}"
    item = " ".join(word() for _ in range(30))
    rows = [(i, toxic() if i % 6 == 0 else text(), "toxic" if i % 6 == 0 else "clean") for i in range(900)]
    labels = [(i, 1, int(i % 6 == 0)) for i in range(900)]
    twin = text()
    # Rows without an id, and rows that share one with a clean document.
    rows += [(None, toxic(), "toxic"), (1, toxic(), "toxic"), (None, f"{text()} {item} {text()}", "leaked"), (2, f"{text()} {item}", "leaked")]
    rows += [(None, text(), "clean"), (None, twin, "twin"), (None, f"{twin} end", "twin"), (3, f"start {twin}", "twin")]
    return [(i, t, "ab"[n % 2], "en", len(t), kind) for n, (i, t, kind) in enumerate(rows)], labels, [(0, item), (1, None)]


def test_rows_are_judged_by_themselves_and_clean_ones_stay(spark, tmp_path):
    rows, labels, benchmark = _tables()
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")], name
    kept = [r.kind for r in docs.collect()]
    clean = sum(kind == "clean" for *_, kind in rows)
    assert kept.count("clean") >= 0.99 * clean
    assert kept.count("toxic") == kept.count("leaked") == 0 and kept.count("twin") == 1
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert set(docs.columns) <= set(mixed.columns)
    found = mixed.select("source", "kind").distinct().collect()
    assert {r.source for r in found} == {"a", "b"}
    assert {r.kind for r in found} <= {"clean", "twin"}  # the mix leaves out what a source has beyond its target
