"""Near duplicates against a comparison of all pairs; the texts are random made-up words."""

import random

from gamepulse.llm.components import connected_components
from gamepulse.llm.near_dedup import drop_near_duplicates, near_duplicates
from gamepulse.llm.storage import Workspace

COLUMNS = "doc_id long, text string, component long"


def _texts():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdef") for _ in range(4))
    passage = " ".join(word() for _ in range(50))
    texts = [None, "", " \t", "one two", "ONE  two", "one", "word " * 5000]
    for group in range(12):
        base = [word() for _ in range(draw.choice([12, 80, 200]))]
        for _ in range(10):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2, 4, 8])):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [f"{passage} {' '.join(word() for _ in range(20))}" for _ in range(40)]
    chain = [word() for _ in range(100)]
    for _ in range(15):  # each like the one before, the ends unlike
        chain = chain[4:] + [word() for _ in range(4)]
        texts.append(" ".join(chain))
    draw.shuffle(texts)
    return texts


def _components(texts, words, percent):
    sets = []
    for text in texts:
        own = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        n = min(words, len(own))
        sets.append({tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set())
    leader = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and leader[a] != leader[b]:
                low, high = sorted((leader[a], leader[b]))
                leader = [low if x == high else x for x in leader]
    return sets, leader


def test_same_groups_as_all_pairs(spark):
    texts = _texts()
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], COLUMNS)
    sets, leader = _components(texts, 4, 80)
    rows = near_duplicates(documents, shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, leader))
    }
    kept = drop_near_duplicates(documents, shingle_words=4)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(leader))


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], COLUMNS)).count() == 0
    rows = [(None, "a b c d e f", 0), (3, "a b c d e f", 0), (3, "a b c d e f", 0), (7, "a b c d e f", 0)]
    got = near_duplicates(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [(0, 3, True), (3, 3, True), (3, 3, True), (7, 3, False)]


def test_one_row_of_a_group_stays_whatever_the_ids(spark):
    rows = [(None, "a b c d e f", 0), (3, "a b c d e f", 1), (3, "a b c d e f", 2), (3, "other words under the same id", 3)]
    rows += [(None, "both without an id at all", 4), (None, "both without an id at all", 5), (9, None, 6), (9, "", 7)]
    kept = [r.component for r in drop_near_duplicates(spark.createDataFrame(rows, COLUMNS).coalesce(1)).collect()]
    assert sorted(kept) == [1, 3, 4, 6, 7]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (2, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test"), "c").collect()
    assert {r.node: r.component for r in found} == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


def test_very_short_texts_at_the_limit_are_found(spark):
    draw = random.Random(9)
    rows = []
    for i in range(3000):
        words = ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(9)]
        rows += [(2 * i, " ".join(words), None), (2 * i + 1, " ".join(words[:8]), None)]  # 5 and 4 shingles, 4 of them shared
    found = near_duplicates(spark.createDataFrame(rows, COLUMNS)).where("NOT kept").collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(2 * i + 1, 2 * i) for i in range(3000)}
