"""Benchmark items leaked into documents: BM25 retrieval with block-max WAND, then verification.

The benchmark's items form an inverted index. Weights are BM25 weights divided
by the score an item has with itself, so a passage that holds a whole item
scores 1 and ``MIN_SCORE`` is a share of the item. Every document is cut into
overlapping passages long enough for any item to lie wholly in one, and each
passage is a query. Block-max WAND finds all items that reach the threshold:
it moves through the posting lists in item order and skips whatever the terms'
largest weights, overall or in the next block of items, cannot lift above it.
Most passages reach the threshold in no block; they are told apart first, for a
whole document at a time.

A retrieved item counts as leaked if at least 80% of the five-word shingles of
its question, and of its answer, occur in the document. The last line of an
item of several lines is its answer; other items are all question.

An index has a bounded number of items, and a pass over the documents a bounded
number of indexes, so what a task holds does not grow with the benchmark.

Words are compared without ASCII punctuation and case. Defined cases: null and
empty texts and items have no words and match nothing; rows without an id match
but are reported under a null id; repeated items are reported once each; an
empty benchmark finds nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.text import common, plain_words, shingle_hashes

INDEX_ITEMS = 1000
PASS_ITEMS = 4000
BLOCK_ITEMS = 4
TEXTS = 64
MIN_SCORE = 0.6
ROUNDING = 1e-4
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
K1, B = 1.2, 0.75


class Postings:
    """One term's items in ascending order, with weights and the largest weight of each block."""

    def __init__(self, items: list[int], weights: list[float]):
        self.items, self.weights, self.most = items, weights, max(weights)
        self.block_most: dict[int, float] = defaultdict(float)
        for item, weight in zip(items, weights):
            block = item // BLOCK_ITEMS
            self.block_most[block] = max(self.block_most[block], weight)


class BenchmarkIndex:
    def __init__(self, items: list[tuple[object, str]]):
        parts = []
        for item_id, text in items:
            question, _, answer = (text or "").strip().rpartition("\n")
            own = [w for w in (plain_words(question), plain_words(answer)) if len(w)]
            if own:
                parts.append((item_id, own))
        parts.sort(key=lambda x: sum(map(len, x[1])))  # neighbours of like length have like weights
        self.ids = [item_id for item_id, _ in parts]
        self.shingles = [[np.unique(shingle_hashes(w, SHINGLE_WORDS)) for w in own] for _, own in parts]
        self.shingle_words = [[min(SHINGLE_WORDS, len(w)) for w in own] for _, own in parts]
        words = [np.concatenate(own) for _, own in parts]
        self.longest = max(map(len, words), default=0)
        self._weigh(words)

    def _weigh(self, words: list[np.ndarray]) -> None:
        counted = [np.unique(w, return_counts=True) for w in words]
        found_in: dict[int, int] = defaultdict(int)
        for terms, _ in counted:
            for term in terms.tolist():
                found_in[term] += 1
        mean = sum(map(len, words)) / max(len(words), 1)
        lists: dict[int, tuple[list, list]] = defaultdict(lambda: ([], []))
        for item, ((terms, counts), own) in enumerate(zip(counted, words)):
            n = np.array([found_in[t] for t in terms.tolist()])
            idf = np.log(1 + (len(words) - n + 0.5) / (n + 0.5))
            weights = idf * counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(own) / mean))
            for term, weight in zip(terms.tolist(), (weights / weights.sum()).tolist()):
                lists[term][0].append(item)
                lists[term][1].append(weight)
        self.terms = np.array(sorted(lists), np.uint64)
        self.postings = [Postings(*lists[t]) for t in self.terms.tolist()]
        self.block_most = np.zeros((len(self.terms), -(-len(words) // BLOCK_ITEMS)), np.float32)
        for row, postings in zip(self.block_most, self.postings):
            row[list(postings.block_most)] = list(postings.block_most.values())

    def passages(self, texts: list[np.ndarray]):
        """(text, distinct index terms) of each passage that could reach the threshold in some block.

        A passage is two steps long, and the reaches of its steps add up to at
        least its own. An empty step keeps the passages of two texts apart.
        """
        if not len(self.terms) or not texts:
            return
        lengths = np.array([len(t) for t in texts])
        first_step = np.cumsum(lengths // self.longest + 2) - lengths // self.longest - 1
        words, place = np.concatenate(texts), np.arange(lengths.sum())
        step = np.repeat(first_step, lengths) + (place - np.repeat(np.cumsum(lengths) - lengths, lengths)) // self.longest
        at = np.searchsorted(self.terms, words)
        at[at == len(self.terms)] = 0
        known = self.terms[at] == words
        if not known.any():
            return
        step, terms = np.divmod(np.unique(step[known] * len(self.terms) + at[known]), len(self.terms))
        starts = np.flatnonzero(np.diff(step, prepend=-1))
        reach = np.zeros((step[-1] + 2, self.block_most.shape[1]), np.float32)
        reach[step[starts]] = np.add.reduceat(self.block_most[terms], starts, axis=0)
        for first in np.flatnonzero((reach[:-1] + reach[1:]).max(axis=1) >= MIN_SCORE - ROUNDING):
            own = np.unique(terms[np.searchsorted(step, first) : np.searchsorted(step, first + 1, "right")])
            if self.block_most[own].sum(axis=0).max() >= MIN_SCORE - ROUNDING:
                yield int(np.searchsorted(first_step, first + 1, "right")) - 1, own

    def retrieve(self, terms: np.ndarray) -> set[int]:
        """All items whose score with these terms is at least MIN_SCORE (block-max WAND)."""
        cursors = [[p.items[0], 0, p] for p in (self.postings[t] for t in terms.tolist())]
        found = set()
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for i, cursor in enumerate(cursors):
                bound += cursor[2].most
                if bound >= MIN_SCORE - ROUNDING:
                    pivot = i
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            block = item // BLOCK_ITEMS
            if sum(c[2].block_most.get(block, 0.0) for c in cursors[: pivot + 1]) < MIN_SCORE - ROUNDING:
                after = (block + 1) * BLOCK_ITEMS
                target = min(after, cursors[pivot + 1][0]) if pivot + 1 < len(cursors) else after
            else:
                score = sum(
                    p.weights[at] for _, at, p in (_moved(c, item) for c in cursors[: pivot + 1]) if at < len(p.items) and p.items[at] == item
                )
                if score >= MIN_SCORE - ROUNDING:
                    found.add(item)
                target = item + 1
            for cursor in cursors[: pivot + 1]:
                _moved(cursor, target)
            cursors = [c for c in cursors if c[1] < len(c[2].items)]
        return found

    def overlap(self, item: int, words: np.ndarray, cache: dict[int, np.ndarray]) -> float:
        """The smaller of the shares of the question's and the answer's shingles that the words hold."""
        shares = []
        for shingles, size in zip(self.shingles[item], self.shingle_words[item]):
            if size not in cache:
                cache[size] = np.unique(shingle_hashes(words, size))
            shares.append(common(shingles, cache[size]) / len(shingles))
        return min(shares)

    def leaks(self, texts: list[np.ndarray]) -> list[tuple[int, object, float]]:
        """(place in ``texts``, item_id, overlap) of each item leaked into one of the texts."""
        retrieved, found = defaultdict(set), []
        for text, terms in self.passages(texts):
            retrieved[text] |= self.retrieve(terms)
        for text, items in retrieved.items():
            cache: dict[int, np.ndarray] = {}
            shares = ((self.ids[i], self.overlap(i, texts[text], cache)) for i in sorted(items))
            found += [(text, item_id, share) for item_id, share in shares if share >= MIN_OVERLAP]
        return found


def _moved(cursor: list, target: int) -> list:
    """The cursor at its first item from ``target`` on; past the end its item stays as it was."""
    _, at, postings = cursor
    while at < len(postings.items) and postings.items[at] < target:
        at += 1
    cursor[1] = at
    if at < len(postings.items):
        cursor[0] = postings.items[at]
    return cursor


def _find_leaks(items: list[tuple[object, str]]):
    def run(batches):
        indexes = [BenchmarkIndex(items[i : i + INDEX_ITEMS]) for i in range(0, len(items), INDEX_ITEMS)]
        for batch in batches:
            leaks = []
            for i in range(0, len(batch), TEXTS):
                part = batch.iloc[i : i + TEXTS]
                ids, texts = part["doc_id"].tolist(), [plain_words(t) for t in part["text"]]
                leaks += [(ids[text], *leak) for index in indexes for text, *leak in index.leaks(texts)]
            yield pd.DataFrame(leaks, columns=["doc_id", "item_id", "overlap"])

    return run


def _leaky(items: list[tuple[object, str]]):
    """Column function: whether a text holds one of the items."""
    find = _find_leaks(items)

    @F.pandas_udf("boolean")
    def leaky(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        places = np.arange(0)

        def numbered():
            nonlocal places
            for batch in texts:
                places = np.arange(len(batch))
                yield pd.DataFrame({"doc_id": places, "text": batch.array})

        for leaks in find(numbered()):
            yield pd.Series(np.isin(places, leaks["doc_id"].to_numpy(np.int64)))

    return leaky


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The different items, at most about PASS_ITEMS at a time."""
    items = benchmark.select("item_id", "text").distinct()
    passes = -(-items.count() // PASS_ITEMS)
    for i in range(passes):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()]


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and overlap for each benchmark item found in a document."""
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((documents, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, overlap double"
    found = [documents.select("doc_id", "text").mapInPandas(_find_leaks(items), schema) for items in _passes(benchmark)]
    return reduce(DataFrame.unionByName, found) if found else documents.sparkSession.createDataFrame([], schema)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item; each row is judged by itself, whatever its id."""
    for items in _passes(benchmark):
        documents = documents.where(~_leaky(items)("text"))
    return documents
