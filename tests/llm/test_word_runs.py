"""Runs against a direct scan of every lag; the texts are random made-up words."""

import hashlib
import random

from gamepulse.llm.word_runs import run_report, word_runs


def _direct(words):
    """All runs, by trying every period; a stretch counts with its smallest period only."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if length >= max(24, 3 * q) and not any(s <= start and start + length <= s + n for s, n, p in found if q % p == 0):
                found[start, length, q] = True
            start = end + 1
    return sorted(found)


def _collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def _texts():
    draw = random.Random(8)
    texts = [None, "", " \t\n", "a", "a " * 23, "a " * 24, "Ab\x0bab " * 12, "  x y " * 30, "b" * 40000]
    for _ in range(400):
        words = []
        for _ in range(draw.choice([1, 2, 4])):
            letters = draw.choice(["ab", "abcdefgh", [f"w{i}" for i in range(300)]])
            words += draw.choices(letters, k=draw.choice([0, 3, 40]))
            period = draw.choices(letters, k=draw.choice([1, 2, 5, 8, 9, 10, 13, 14, 21, 22, 40, 77]))
            length = draw.choice([2 * len(period), 3 * len(period) - 1, 3 * len(period), 24, 4 * len(period) + 3])
            words += (period * (length // len(period) + 1))[:length]
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    nested = (["x", "y"] * 20 + draw.choices("abcdef", k=30)) * 4
    return texts + [" ".join(nested), " ".join(draw.choices([f"w{i}" for i in range(900)], k=700) * 5)]


def test_same_runs_and_collapsed_texts_as_a_direct_scan(spark):
    texts = _texts()
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in word_runs(frame.repartition(3)).collect()}
    several = 0
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = _direct(words)
        several += len(runs) > 1
        assert [tuple(r) for r in got[i].runs] == runs, i
        assert got[i].collapsed == _collapse(words, runs), i
    assert several > 50


def test_report_names_the_run_with_most_repeats(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    period = " ".join(f"p{i}" for i in range(10))
    text = f"{'a b ' * 15}{' '.join([period] * 4)} {'c d ' * 15}"
    frame = spark.createDataFrame([(1, text), (1, text), (None, None)], "doc_id long, text string")
    rows = sorted(map(tuple, run_report(frame).collect()), key=repr)
    kept = f"a b {period} c d"
    full = (1, 3, 0, 30, 2, 15000, sha("0,30,2\n30,40,10\n70,30,2\n"), sha(kept))
    assert rows == [full, full, (None, 0, None, None, None, None, sha(""), sha(""))]
    assert run_report(frame.limit(0)).count() == 0
