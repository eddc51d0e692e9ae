"""Licence notices in documents: MinHash over overlapping windows, then exact containment.

A document's word pairs are covered by windows of 16, 32, 64 ... pairs, each
overlapping half of the next. A notice is looked for in the windows at least
twice its length, so every occurrence lies wholly in one of them and makes up
at least a quarter of it. Every hash function is a band of its own: window and
notice meet if they have one of 32 minima in common. That happens for a notice
that fills a quarter of its window with a probability above 0.9998. The minima of a window are those of its two halves,
so all window sizes together cost little more than the smallest.

A notice that was met counts if at least 80% of its five-word shingles are in
the window. A notice of fewer than five words is a single shingle, too small a
part of any window to be met reliably; it is looked for at every word instead,
and counts where all its words follow each other.

Words are compared without ASCII punctuation and case. Defined cases: null and
empty texts have no notices; a notice without words is refused; repeated rows
each keep their matches; an empty table gives none.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from gamepulse.llm.minhash import MinHasher
from gamepulse.llm.text import common, plain_words, shingle_hashes

HASHES = 32
HALF = 8
SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
PIECE = 1 << 14

#: Notices as they are commonly written at the head or foot of a text: licences, and the reservation of all rights.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ],
    "All rights reserved": ["All rights reserved"],
}


class NoticeIndex:
    """The notices' minima by window size and their shingles; short notices by their number of words."""

    def __init__(self, notices: dict[str, list[str]]):
        self.hasher = MinHasher(HASHES, 1)
        self.names, self.shingles = [], []
        self.short: dict[int, list[tuple[np.uint64, str]]] = {}
        minima: dict[int, list] = {}
        for name, texts in notices.items():
            for text in texts:
                words = plain_words(text)
                if not len(words):
                    raise ValueError(f"a notice of {name} has no words")
                if len(words) < SHINGLE_WORDS:
                    self.short.setdefault(len(words), []).append((shingle_hashes(words, len(words))[0], name))
                    continue
                half = HALF
                while half < len(words) - 1:
                    half *= 2
                keys = self._keys(self.hasher.signature(shingle_hashes(words, 2)))
                minima.setdefault(half, []).extend((key, len(self.names)) for key in keys.tolist())
                self.names.append(name)
                self.shingles.append(np.unique(shingle_hashes(words, SHINGLE_WORDS)))
        self.minima = {half: sorted(found) for half, found in sorted(minima.items())}
        self.lookup = {half: np.array([key for key, _ in found], np.uint64) for half, found in self.minima.items()}

    @staticmethod
    def _keys(minima: np.ndarray) -> np.ndarray:
        """A minimum and the number of its hash function in one value."""
        return minima.astype(np.uint64) * np.uint64(HASHES) + np.arange(HASHES, dtype=np.uint64)

    def _candidates(self, pairs: np.ndarray):
        """(notice, first pair, pairs) of each window that has a minimum in common with a notice."""
        blocks = []
        for i in range(0, len(pairs), PIECE):
            piece = pairs[i : i + PIECE]
            filled = np.append(piece, np.repeat(piece[-1:], -len(piece) % HALF))
            blocks.append(self.hasher.values(filled).reshape(-1, HALF, HASHES).min(axis=1))
        minima, half = np.concatenate(blocks), HALF
        while half <= max(self.minima, default=0):
            if half in self.minima:
                windows = self._keys(np.minimum(minima, np.concatenate([minima[1:], minima[-1:]])))
                keys = self.lookup[half]
                at = np.searchsorted(keys, windows)
                at[at == len(keys)] = 0
                for window, hash_no in np.argwhere(keys[at] == windows).tolist():
                    place, key = int(at[window, hash_no]), int(windows[window, hash_no])
                    while place < len(keys) and self.minima[half][place][0] == key:
                        yield self.minima[half][place][1], window * half, 2 * half
                        place += 1
            if len(minima) % 2:
                minima = np.concatenate([minima, minima[-1:]])
            minima, half = np.minimum(minima[::2], minima[1::2]), half * 2

    def notices(self, text: str | None) -> list[tuple[str, int, float]]:
        """(licence, first word of the window or short notice, containment) for each licence in a text, at its best match."""
        words = plain_words(text)
        if not len(words):
            return []
        best: dict[str, tuple[float, int]] = {}
        for size, short in self.short.items():
            if size <= len(words):
                runs = shingle_hashes(words, size)
                for key, name in short:
                    for first in np.flatnonzero(runs == key)[:1].tolist():
                        best[name] = max(best.get(name, (0.0, 0)), (1.0, -first))
        for notice, first, size in set(self._candidates(shingle_hashes(words, 2))):
            window = np.unique(shingle_hashes(words[first : first + size + 1], SHINGLE_WORDS))
            share = common(self.shingles[notice], window) / len(self.shingles[notice])
            if share >= MIN_CONTAINMENT:
                name = self.names[notice]
                best[name] = max(best.get(name, (0.0, 0)), (share, -first))
        return [(name, -first, share) for name, (share, first) in sorted(best.items())]


def find_licenses(documents: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """doc_id, license, near_word and containment for each licence that a document names."""

    def run(batches):
        index = NoticeIndex(notices)
        for batch in batches:
            found = [(d, *notice) for d, text in zip(batch["doc_id"], batch["text"]) for notice in index.notices(text)]
            yield pd.DataFrame(found, columns=["doc_id", "license", "near_word", "containment"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        run, f"doc_id {id_type}, license string, near_word long, containment double"
    )
