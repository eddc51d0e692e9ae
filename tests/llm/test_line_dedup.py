"""Repeated line runs against a direct search; the lines are random made-up words."""

import random

from pyspark.sql import functions as F

from gamepulse.llm.line_dedup import deleted_lines, drop_repeated_lines


def _documents():
    draw = random.Random(3)
    line = lambda n: " ".join("".join(draw.choice("xyzuv") for _ in range(5)) for _ in range(n))
    passages = [[line(draw.choice([2, 9, 20])) for _ in range(8)] for _ in range(4)] + [[line(60)]]
    texts = [None, "", "\n\n", line(500), passages[0][0]]
    for _ in range(60):
        lines = []
        for _ in range(draw.randrange(1, 5)):
            lines += [line(draw.choice([1, 6, 15, 55])) for _ in range(draw.randrange(3))]
            own = draw.choice(passages)
            start = draw.randrange(len(own))
            lines += [f" {x}\r" if draw.random() < 0.2 else x for x in own[start : start + draw.randrange(1, 9)]] + [""] * draw.randrange(2)
        texts.append("\n".join(lines))
    return texts


def _cleaned(texts, least):
    seen, out = set(), []
    for text in texts:
        lines, drop = (text or "").split("\n"), set()
        full = [i for i, x in enumerate(lines) if x.split()]
        for a in range(len(full)):
            words = 0
            for b in range(a, len(full)):
                words += len(lines[full[b]].split())
                if words >= least:
                    run = tuple(lines[i].strip(" \t\r") for i in full[a : b + 1])
                    if run in seen:
                        drop |= set(range(full[a], full[b] + 1))
                    seen.add(run)
        out.append(None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in drop))
    return out


def test_same_lines_go_as_in_a_direct_search(spark):
    texts = _documents()
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    want = dict(enumerate(_cleaned(texts, 50)))
    assert {r.doc_id: r.text for r in deleted_lines(documents).collect()} == want
    assert want != dict(enumerate(texts))


def test_the_last_lines_of_a_repeated_run_go(spark):
    lines = [" ".join(f"w{i}-{j}" for j in range(20)) for i in range(4)] + ["two words", "the end"]
    texts = [lines[:3], lines + ["a"], ["b"] + lines + ["c"], lines]
    documents = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in deleted_lines(documents).collect()} == {
        0: "\n".join(lines[:3]), 1: "\n".join([*lines[3:], "a"]), 2: "b\nc", 3: ""
    }


def test_emptied_documents_go_and_empty_ones_stay(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long, 9), (2, long, 9), (3, f"{long}\nmine", 9), (4, None, None), (5, "", 0), (None, "short", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = drop_repeated_lines(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {
        1: (long, 9), 3: ("mine", 4), 4: (None, None), 5: ("", 0), None: ("short", 5)
    }


def test_repeated_rows_are_one_document(spark):
    long = " ".join(f"w{i}" for i in range(60))
    documents = spark.createDataFrame([(1, long), (1, long)], "doc_id long, text string")
    assert [r.text for r in deleted_lines(documents).collect()] == [long, long]
    assert deleted_lines(documents.where(F.lit(False))).count() == 0
