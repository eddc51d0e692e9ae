"""MinHash signatures: for each of many universal hash functions, the least value over a set."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
_STEP = 2048


class MinHasher:
    """``bands`` times ``rows`` hash functions (a * x + b modulo 2^32, a odd)."""

    def __init__(self, bands: int, rows: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        n = bands * rows
        self.bands, self.rows = bands, rows
        self.a = draw.integers(0, 2**31, n, np.uint32) * np.uint32(2) + np.uint32(1)
        self.b = draw.integers(0, 2**32, n, np.uint32)

    def values(self, shingles: np.ndarray) -> np.ndarray:
        """The hash values of each shingle, a row each."""
        return (shingles >> _SHIFT).astype(np.uint32)[:, None] * self.a + self.b

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        parts = [self.values(shingles[i : i + _STEP]).min(axis=0) for i in range(0, len(shingles), _STEP)]
        return np.min(parts, axis=0)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """A key for each band of each signature; equal keys mean equal rows of the same band."""
        rows = signatures.reshape(*signatures.shape[:-1], self.bands, self.rows).astype(np.uint64)
        keys = np.broadcast_to(np.arange(1, self.bands + 1, dtype=np.uint64), rows.shape[:-1]).copy()
        for i in range(self.rows):
            keys = (keys ^ rows[..., i]) * _MIX
            keys ^= keys >> _SHIFT
        return keys.view(np.int64)
