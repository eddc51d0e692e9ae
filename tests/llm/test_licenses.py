"""Licence notices placed anywhere in texts of made-up words."""

import random

import pytest

from gamepulse.llm.licenses import NOTICES, NoticeIndex, find_licenses


def test_notices_are_found_at_any_place(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("ghijk") for _ in range(5))
    texts, want = [None, "", "MIT", "the license of the work " * 50], set()
    for name, notices in NOTICES.items():
        for notice in notices:
            for _ in range(12):
                words = [word() for _ in range(draw.choice([0, 3, 40, 900]))]
                at = draw.randrange(len(words) + 1)
                changed = notice.split()
                if len(changed) > 40:
                    changed[-1] = "x"
                words[at:at] = [" ".join(changed).upper() + "."]
                want.add((len(texts), name))
                texts.append(" ".join(words))
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    assert {(r.doc_id, r.license) for r in find_licenses(documents).collect()} == want
    assert find_licenses(documents.limit(0)).count() == 0


def test_short_notices_are_found_as_a_whole():
    filler = [f"w{i}" for i in range(900)]
    index = NoticeIndex(NOTICES)
    for at in (0, 1, 450, 900):
        text = " ".join(filler[:at] + ["(All Rights", "Reserved.)"] + filler[at:])
        assert index.notices(text) == [("All rights reserved", at, 1.0)]
    assert index.notices("all rights are reserved, all rights") == []
    assert NoticeIndex({"free": ["free to use"], "CC0": ["CC0"]}).notices("cc0: free to use") == [("CC0", 0, 1.0), ("free", 1, 1.0)]


def test_notices_without_words_are_refused():
    with pytest.raises(ValueError):
        NoticeIndex({"none": ["..."]})
