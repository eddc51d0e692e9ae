"""Token counts of a document's sections, from one encoding of the whole document.

The fields of a row are joined and encoded once, as a model will see them. The
lengths of the tokens give their spans, and the spans are joined with those of
the sections: the lines of each field. A token that crosses a boundary goes by
``rule`` to the section of its first byte ("first") or of its last ("last"), so
the counts of the sections always add up to that of the document.

Defined cases: a null or empty field is one section without text of its own; a
field's separator belongs to the field before it; rows are counted one by one,
so repeated rows and null ids keep their counts.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

#: How byte-level BPE vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = "\n"
LINE_FEED = 10


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file's content, and the length in bytes of each token."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(tokens.values()) + 1, np.int64)
    for token, rank in tokens.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={}), lengths


def section_starts(fields: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where each section begins in the joined fields, in bytes, and each section's field."""
    starts, owners, at = [], [], 0
    for number, field in enumerate(fields):
        data = np.frombuffer(field.encode(), np.uint8)
        own = np.append(0, np.flatnonzero(data == LINE_FEED) + 1) + at
        starts.append(own)
        owners.append(np.full(len(own), number))
        at += len(data) + len(SEPARATOR)
    return np.concatenate(starts), np.concatenate(owners)


def section_tokens(fields: list[str], ranks: bytes, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and each section's field."""
    encoding, lengths = _tokenizer(ranks)
    ends = np.cumsum(lengths[encoding.encode_to_numpy(SEPARATOR.join(fields), disallowed_special=())])
    owned = np.append(0, ends[:-1]) if rule == "first" else ends - 1
    starts, owners = section_starts(fields)
    before = np.searchsorted(owned[: len(ends)], starts)
    return np.diff(before, append=len(ends)), owners


def count_tokens(documents: DataFrame, ranks_file: str, fields: tuple[str, ...] = ("text",), rule: str = "first") -> DataFrame:
    """doc_id, field, line (from 0) and tokens for each line of each field."""
    if rule not in ("first", "last"):
        raise ValueError(f"unknown rule {rule!r}")
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def run(batches):
        for batch in batches:
            for part in (batch.iloc[i : i + 256] for i in range(0, len(batch), 256)):
                counted = [
                    section_tokens([x if isinstance(x, str) else "" for x in row], ranks, rule)
                    for row in part[list(fields)].itertuples(index=False)
                ]
                if not counted:
                    continue
                owners = [o for _, o in counted]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].repeat([len(o) for o in owners]).array,
                    "field": np.array(fields, object)[np.concatenate(owners)],
                    "line": np.concatenate([np.arange(len(o)) - np.searchsorted(o, o) for o in owners]),
                    "tokens": np.concatenate([t for t, _ in counted]),
                })

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", *fields).mapInPandas(run, f"doc_id {id_type}, field string, line int, tokens long")
