"""Periodic runs of words: passages that repeat themselves three times or more.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal), at least ``MIN_WORDS`` and three periods long, that no neighbouring word
extends. Every run of a text is found:

* Periods up to ``SHORT_PERIOD`` are scanned for directly, one lag after the other.
* Longer periods are split into scales ``low..high``, high about 1.5 times low.
  At a scale, all windows of ``2 * low - high + 1`` grams of ``high`` words choose
  their smallest hash. Two windows one period apart fit into every run of the
  scale and hold the same grams, so both choose the same gram, one period apart.
  A gram at least as long as the period occurs nowhere in between. Equal chosen
  grams that follow each other at a distance within the scale are therefore all
  seeds that are needed. Seeds are extended word by word on both sides, which
  also makes up for any hash collision.

A task works on many short texts at once, laid end to end with a number between
them that no word has. The work grows with words times the logarithm of the
longest text.

Defined cases: a null, empty or short text has no runs, and its collapsed text is
its words joined by one space (empty for null). Rows that repeat an id are
separate. Words are told apart by 64-bit hashes, case included.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.text import hash_words

MIN_WORDS = 24
SHORT_PERIOD = 8
GROUP_WORDS = 1 << 18

RUN = "struct<start:long,length:long,period:long>"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each pair."""
    mixed = (left ^ (left >> _SHIFT)) * _MIX + right
    return (mixed ^ (mixed >> _SHIFT)) * _STEP


def _sliding(choose, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest value of each window, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return choose(values[:-rest], values[rest:]) if rest else values


def _chosen(grams: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the smallest of some window."""
    least = _sliding(np.minimum, grams, width)
    edge = np.zeros(width - 1, np.uint64)
    greatest = _sliding(np.maximum, np.concatenate([edge, least, edge]), width)
    return np.flatnonzero(greatest == grams)


def _equal_ahead(words: np.ndarray, at: int, lag: int) -> int:
    """How many words from ``at`` on equal the one ``lag`` later."""
    first, step = at, 64
    while at + lag < len(words):
        stop = min(at + step, len(words) - lag)
        differ = words[at:stop] != words[at + lag : stop + lag]
        if differ.any():
            return at + int(differ.argmax()) - first
        at, step = stop, 2 * step
    return at - first


def _equal_behind(words: np.ndarray, at: int, lag: int) -> int:
    """How many words before ``at`` equal the one ``lag`` later."""
    end, step = at, 64
    while at > 0:
        start = max(at - step, 0)
        differ = words[start:at] != words[start + lag : at + lag]
        if differ.any():
            return end - at + int(differ[::-1].argmax())
        at, step = start, 2 * step
    return end


def _is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether no divisor of ``period`` is a period of the run that starts here."""
    part, rest = 2, period
    while rest > 1:
        if part * part > rest:
            part = rest
        if rest % part == 0:
            shorter = period // part
            if (words[start : start + period - shorter] == words[start + shorter : start + period]).all():
                return False
            while rest % part == 0:
                rest //= part
        part += 1
    return True


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in texts of up to ``longest`` words, sorted by start and period."""
    found = set()

    def add(start: int, length: int, period: int) -> None:
        if length >= max(MIN_WORDS, 3 * period) and _is_smallest(words, start, period):
            found.add((start, length, period))

    for lag in range(1, min(SHORT_PERIOD, longest // 3) + 1):
        breaks = np.concatenate([[-1], np.flatnonzero(words[lag:] != words[:-lag]), [len(words) - lag]])
        equal = np.diff(breaks) - 1
        for i in np.flatnonzero(equal + lag >= max(MIN_WORDS, 3 * lag)):
            add(int(breaks[i]) + 1, int(equal[i]) + lag, lag)

    low, span, hashes = SHORT_PERIOD + 1, 1, _joined(words, words)
    while 3 * low <= longest:
        high = min(low * 3 // 2, longest // 3)
        while 2 * span <= high:
            hashes = _joined(hashes[:-span], hashes[span:])
            span *= 2
        rest = high - span
        grams = _joined(hashes[: len(hashes) - rest], hashes[rest:])
        places = _chosen(grams, 2 * low - high + 1)
        places = places[np.argsort(grams[places], kind="stable")]
        lags = np.diff(places)
        seeds = (grams[places[1:]] == grams[places[:-1]]) & (lags >= low) & (lags <= high)
        covered: dict[int, int] = {}  # by period, up to where seeds have been extended
        for at, lag in sorted(zip(places[:-1][seeds].tolist(), lags[seeds].tolist())):
            if at < covered.get(lag, 0):
                continue
            start = at - _equal_behind(words, at, lag)
            end = at + _equal_ahead(words, at, lag)
            covered[lag] = end
            add(start, end - start + lag, lag)
        low = high + 1
    return sorted(found)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that a run has after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [w for w, keep in zip(words, kept) if keep]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def _runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, found in all of them at once."""
    lengths = np.array([len(words) for words in texts])
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    parts = []
    for i, words in enumerate(texts):
        parts += [hash_words(words), np.array([i], np.uint64)]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(np.concatenate(parts), int(lengths.max())):
        text = int(np.searchsorted(starts, start, side="right")) - 1
        runs[text].append((start - int(starts[text]), length, period))
    return runs


def _scan(batches):
    """Runs and collapsed text of each row; texts of like length are scanned together."""
    for batch in batches:
        texts = [t.encode("utf-8", "surrogatepass").split() if t else [] for t in batch["text"]]
        runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        group, size = [], 0
        order = sorted((i for i, words in enumerate(texts) if len(words) >= MIN_WORDS), key=lambda i: len(texts[i]))
        for i in order:
            group.append(i)
            size += len(texts[i])
            if size >= GROUP_WORDS or i == order[-1]:
                for row, own in zip(group, _runs_of([texts[j] for j in group])):
                    runs[row] = own
                group, size = [], 0
        yield pd.DataFrame({
            "doc_id": batch["doc_id"],
            "runs": [[{"start": s, "length": n, "period": q} for s, n, q in own] for own in runs],
            "collapsed": [_collapsed(words, own) for words, own in zip(texts, runs)],
        })


def word_runs(documents: DataFrame) -> DataFrame:
    """doc_id, its runs sorted by start and period, and its text with each run cut to one period."""
    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(_scan, f"doc_id {ids}, runs array<{RUN}>, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repeats, and digests of all runs and of the collapsed text.

    Of runs with equally many repeats the first counts, and of those the one with the
    shortest period. Without runs its columns are null.
    """
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return word_runs(documents).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
