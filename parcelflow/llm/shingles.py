"""Hashes of word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from parcelflow.llm.columnar import text_bytes

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
# A fixed random number for each byte value, and odd factors.
LETTER = np.random.default_rng(20_200).integers(1, 1 << 63, 256, np.uint64)
STEP, JOIN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit number over all of it."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts end to end, and how many words each text has.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    data, at = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at) - 1, np.int64)
    inside = ~BLANK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row = at[:-1][np.diff(at) > 0]
    begins[row] = inside[row]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(at) - 1, np.int64)
    spans = np.diff(np.append(starts, len(data)))
    power = np.ones(int(spans.max()), np.uint64)
    power[1:] = STEP
    power = np.multiply.accumulate(power)
    letters = LETTER[LOWER[data]]
    letters[~inside] = 0
    letters[starts[0] :] *= power[np.arange(starts[0], len(data)) - np.repeat(starts, spans)]
    return mixed(np.add.reduceat(letters, starts)), np.diff(np.searchsorted(starts, at))


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and how many each text has.

    A text with fewer than ``width`` words has one shingle of them all; one without words has none.
    """
    words, counts = word_hashes(column)
    ends = np.cumsum(counts)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    joined = words.copy()
    for k in range(1, width):
        joined[:-k] = joined[:-k] * JOIN + words[k:]
    short = np.flatnonzero((counts < width) & (counts > 0))
    for r in short:
        h = np.uint64(counts[r])
        for w in words[ends[r] - counts[r] : ends[r]]:
            h = np.uint64((int(h) * int(JOIN) + int(w)) & (2**64 - 1))
        joined[ends[r] - counts[r]] = h
    keep = np.arange(len(words)) - np.repeat(ends - counts, counts) < np.repeat(n, counts)
    hashes = mixed(joined[keep])
    stops = np.cumsum(n)
    for a, b in zip(stops - n, stops):
        hashes[a:b].sort()
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    first[(stops - n)[n > 0]] = True
    return hashes[first], np.diff(np.concatenate([[0], np.cumsum(first)])[np.concatenate([[0], stops])])
