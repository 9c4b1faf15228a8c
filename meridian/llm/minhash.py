"""MinHash signatures of texts: the minima of many universal hash functions over word shingles."""

from __future__ import annotations

import math

import numpy as np

from meridian.llm.words import mixed, stream, text_groups

SHINGLES_AT_ONCE = 1 << 15  # keeps the hash values of one step in the processor's cache


def minima(shingles: np.ndarray, borders: np.ndarray, functions: int) -> np.ndarray:
    """One row per text with the least value of each of ``functions`` hash functions
    ``(a * x + b) mod 2^32`` over its shingles; texts without shingles get the largest value."""
    a, b = (stream(seed, functions).astype(np.uint32) for seed in (11, 12))
    a |= np.uint32(1)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full((len(borders) - 1, functions), np.uint32(0xFFFFFFFF))
    for first, last in text_groups(borders, SHINGLES_AT_ONCE):
        full = first + np.flatnonzero(np.diff(borders[first:last + 1]))
        if not len(full):
            continue
        part = values[borders[first]:borders[last]]
        starts = borders[full] - borders[first]
        hashed = np.empty_like(part)
        for i in range(functions):
            np.multiply(part, a[i], out=hashed)
            hashed += b[i]
            out[full, i] = np.minimum.reduceat(hashed, starts)
    return out


def banding(similarity: float, miss: float = 1e-5) -> tuple[int, int]:
    """``(bands, rows per band)`` so that a pair of texts at ``similarity`` shares no band with a
    probability of at most ``miss``.  About a fifth of such pairs share any one band, which keeps
    clearly less similar texts apart."""
    rows = max(1, round(math.log(0.18) / math.log(similarity)))
    return math.ceil(math.log(miss) / math.log1p(-similarity ** rows)), rows


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per text and band, different between bands."""
    factors = stream(13, bands * rows) | np.uint64(1)
    own = (signatures[:, :bands * rows].astype(np.uint64) + np.uint64(1)) * factors
    return mixed(own.reshape(len(signatures), bands, rows).sum(axis=2, dtype=np.uint64) + stream(14, bands))
