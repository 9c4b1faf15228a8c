"""Words of Arrow text columns as 64-bit hashes, without one Python object per word.

A word is a maximal run of bytes other than ASCII white space, with A-Z folded
to a-z.  Its hash is a polynomial over random byte values, taken from running
sums, so one NumPy pass hashes every word of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 16  # text hashed at once; longer texts take several blocks

WORD = r"([^\x20\x09-\x0D]+)"  # a longest run without ASCII white space, for Spark's regular expressions


def mixed(x: np.ndarray) -> np.ndarray:
    """The 64-bit finaliser of splitmix64: spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stream(seed: int, n: int) -> np.ndarray:
    """``n`` pseudo-random 64-bit values fixed by ``seed``, the same on every machine."""
    with np.errstate(over="ignore"):
        return mixed((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15))


SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = stream(1, 256)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[SPACE] = 0
_BASE = int(stream(2, 1)[0]) | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, dtype=np.uint64)]), dtype=np.uint64)


_TABLES = (_powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts (one more entry at the end); nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the column in order, and each text's first word position (one more entry at the end)."""
    data, offsets = text_bytes(column)
    hashes, starts = [], []
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = _word_border(data, offsets, min(at + BLOCK_BYTES, end), end)
        h, s = _hash_block(data[at:stop], offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at)
        hashes.append(h)
        starts.append(s + at)
        at = stop
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return hashes, np.searchsorted(starts, offsets)


def _word_border(data: np.ndarray, offsets: np.ndarray, stop: int, end: int) -> int:
    """The first position from ``stop`` on where no word is cut: white space, a text's start or the end."""
    border = int(offsets[np.searchsorted(offsets, stop)])
    while stop < border:
        found = np.flatnonzero(SPACE[data[stop:min(stop + 4096, border)]])
        if len(found):
            return stop + int(found[0])
        stop += 4096
    return min(border, end)


def _hash_block(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = borders[borders < len(data)]
    first[borders] = inside[borders]  # a word ends where its text ends
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    powers, inverses = _TABLES if len(data) <= BLOCK_BYTES else (_powers(_BASE, len(data)), _powers(_INVERSE, len(data)))
    values = _BYTE[data]
    values *= powers[:len(data)]
    # white space adds nothing, so a sum up to the next word's start is the word's own
    return mixed(np.add.reduceat(values, starts) * inverses[starts]), starts


def shingle_hashes(words: np.ndarray, borders: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside each text, and each text's first run position.

    A text with fewer words has one run, all its words; a text without words has none."""
    counts = np.diff(borders)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(runs)])
    if not out[-1]:
        return np.zeros(0, np.uint64), out
    factors = stream(3, width) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(width - 1, np.uint64)])
    total = words * factors[0]
    for i in range(1, width):
        total += padded[i:i + len(words)] * factors[i]
    begins = np.repeat(borders[:-1] - out[:-1], runs) + np.arange(out[-1])
    hashes = total[begins]
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        own = words[borders[text]:borders[text + 1]]
        hashes[out[text]] = np.sum(own * factors[:len(own)], dtype=np.uint64) + np.uint64(len(own))
    return mixed(hashes), out


def text_groups(borders: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``most`` items together, so that a step over them stays small."""
    first, n = 0, len(borders) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + most, side="right")) - 1)
        yield first, min(last, n)
        first = last
