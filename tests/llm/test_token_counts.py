"""Token counts by line against the offsets that the tokenizer itself gives."""

import os
from bisect import bisect_right

import pytest

from gamepulse.llm.token_counts import _tokenizer, count_tokens

TEXTS = [None, "", "\n", "one line", "a\n\n\n b  \nc", "Größe\nnaïve 日本語\n\n  x", "x" * 100_000, "l\n" * 3000]


@pytest.mark.parametrize("rule", ["first", "last"])
def test_counts_follow_the_rule(spark, rule):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, _ = _tokenizer(open(path, "rb").read())
    rows = [(i, t, t and t[::-1], 1) for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, title string, text string, tokens int")
    got = {}
    for r in count_tokens(documents, path, ("title", "text"), rule).collect():
        got.setdefault(r.doc_id, {})[r.field, r.line] = r.tokens
    for doc_id, title, text, _ in rows:
        whole = f"{title or ''}\n{text or ''}"
        data, at, want = whole.encode(), 0, {}
        sections = [("title", i) for i in range((title or "").count("\n") + 1)] + [("text", i) for i in range((text or "").count("\n") + 1)]
        starts = [0] + [i + 1 for i, byte in enumerate(data) if byte == 10]
        want = dict.fromkeys(sections, 0)
        for token in encoding.encode_ordinary(whole):
            size = len(encoding.decode_single_token_bytes(token))
            want[sections[bisect_right(starts, at if rule == "first" else at + size - 1) - 1]] += 1
            at += size
        assert got[doc_id] == want


def test_empty_table_and_unknown_rule(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(documents, path).count() == 0
    with pytest.raises(ValueError):
        count_tokens(documents, path, rule="middle")
