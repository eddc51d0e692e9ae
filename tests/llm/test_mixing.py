"""Mixing sources; the texts are made up of numbered words."""

from pyspark.sql import functions as F

from gamepulse.llm import mixing


def _documents(spark, sizes):
    rows = [(i, " ".join(f"w{i}" for _ in range(n)) if n is not None else None, s, 7) for i, (s, n) in enumerate(sizes)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")


def _targets(sizes, weights, most):
    """Share by weight again and again until no source is above its limit."""
    names = sorted({s for s, _ in sizes}, key=lambda s: (s is None, s))
    size = {s: sum(n or 0 for t, n in sizes if t == s) for s in names}
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = sum(size.values()) - sum(most * size[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: most * size[s] if s in full else left * weight[s] / rest for s in names}
        over = {s for s in names if target[s] > most * size[s] + 1e-9}
        if not over:
            return size, target
        full |= over


SIZES = [("a", 40), ("a", 3), ("b", 900), ("b", 0), ("c", None), ("c", 500), (None, 300), ("d", 5), ("d", 6)]


def test_targets_and_words_taken(spark):
    size, target = _targets(SIZES, (5, 2, 1), 3)
    rows = mixing.mix_shares(_documents(spark, SIZES), block_words=16).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(SIZES)))
    for name in size:
        own = [r for r in rows if r.source == name]
        assert {r.source_size for r in own} == {size[name]}
        assert all(abs(r.target - target[name]) < 1e-6 for r in own)
        assert abs(sum(r.taken for r in own) - target[name]) <= 1
    assert all(r.taken <= 3 * r.size for r in rows)


def test_every_stretch_of_the_mix_is_near_the_target_shares(spark):
    documents = _documents(spark, [("a", 4000)] * 10 + [("b", 4000)] * 10)
    sizes = mixing.document_sizes(documents)
    sources = mixing.source_targets(sizes, (3, 1), 3)
    slots = mixing.schedule(spark, sources, 100).orderBy("slot").collect()
    for i in range(0, 800, 40):
        assert 28 <= sum(r.source_no == 0 for r in slots[i : i + 40]) <= 32


def test_mixed_documents_keep_columns_and_cut_one_text_a_source(spark):
    documents = _documents(spark, SIZES)
    mixed = mixing.mixed_documents(documents, block_words=16)
    assert mixed.columns == ["doc_id", "text", "source", "slot", "mix"]
    size, target = _targets(SIZES, (5, 2, 1), 3)
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert all(abs(words.get(s, 0) - target[s]) <= 1 for s in target)


def test_repeated_and_missing_ids_are_mixed_one_by_one(spark):
    rows = [(1, "a b c", "x")] * 3 + [(1, "a b", "x"), (1, "a b c", None)] + [(None, "d e f g", "x")] * 2 + [(None, "h " * 40, "y"), (None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shares = mixing.mix_shares(documents, block_words=4).collect()
    assert sorted((repr(r.doc_id), r.size) for r in shares) == sorted((repr(i), len((t or "").split())) for i, t, _ in rows)
    _, target = _targets([(s, len((t or "").split())) for _, t, s in rows], (5, 2, 1), 3)
    mixed = mixing.mixed_documents(documents, block_words=4).collect()
    for source in target:
        taken = sum(r.taken for r in shares if r.source == source)
        assert abs(taken - target[source]) <= 1
        assert sum(len(r.text.split()) for r in mixed if r.source == source) == taken
    assert all(r.taken <= 3 * r.size and (r.first_slot is None) == (r.taken == 0) for r in shares)


def test_empty_and_wordless_tables(spark):
    assert mixing.mix_shares(_documents(spark, [])).count() == 0
    assert [r.taken for r in mixing.mix_shares(_documents(spark, [("a", 0), (None, None)])).collect()] == [0, 0]
