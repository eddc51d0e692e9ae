"""Leaked benchmark items; items and documents are random made-up words."""

import random

from gamepulse.llm.decontamination import MIN_SCORE, BenchmarkIndex, benchmark_leaks, drop_contaminated, plain_words


def _words(draw, n):
    return [draw.choice(["the", "of", "and", "to"]) if draw.random() < 0.4 else "".join(draw.choice("klmnop") for _ in range(5)) for _ in range(n)]


def _tables():
    draw = random.Random(9)
    items = [" ".join(_words(draw, draw.randrange(12, 50))) + "\n" * (i % 2) + " ".join(_words(draw, i % 2 * 3)) for i in range(80)]
    texts, leaks = [None, "", "of", " ".join(["of the"] * 4000)], set()
    for i in range(60):
        words = _words(draw, 400)
        if i % 2:
            item = draw.randrange(len(items))
            at = draw.randrange(400)
            words[at:at] = [items[item].upper() if i % 3 else items[item].replace(" ", " , ")]
            leaks.add((len(texts), item))
        texts.append(" ".join(words))
    half = items[3].split()
    texts.append(" ".join(half[: len(half) // 2]))
    return items, texts, leaks


def test_leaks_are_found_and_others_left_alone(spark):
    items, texts, leaks = _tables()
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(900, None), (901, " ")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(documents, benchmark).collect()} == leaks
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in leaks}
    assert benchmark_leaks(documents, benchmark.limit(0)).count() == 0
    assert benchmark_leaks(documents.limit(0), benchmark).count() == 0


def test_retrieval_finds_all_items_above_the_threshold():
    items, texts, _ = _tables()
    index = BenchmarkIndex(list(enumerate(items)))
    draw = random.Random(1)
    for _ in range(200):
        mixed = " ".join(" ".join(x.split()[: draw.randrange(30)]) for x in draw.sample(items, 3)) + " the of and to"
        terms = sorted({int(t) for t in index.terms.searchsorted(plain_words(mixed)) if t < len(index.terms)})
        scores = {}
        for term in terms:
            for item, weight in zip(index.postings[term].items, index.postings[term].weights):
                scores[item] = scores.get(item, 0) + weight
        found = index.retrieve(index.terms.searchsorted(index.terms[terms]))
        assert {i for i, s in scores.items() if s >= MIN_SCORE} <= found
        assert all(scores[i] >= MIN_SCORE - 0.001 for i in found)
