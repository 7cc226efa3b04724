"""Suffix arrays and common prefixes of byte strings, in numpy."""

from __future__ import annotations

import numpy as np

LANE = 256


def words_at(data: np.ndarray, more: int = 0) -> np.ndarray:
    """The eight bytes from each place on as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(more + 8, np.uint8)])
    word = np.zeros(len(data) + more, np.uint64)
    for k in range(8):
        word = (word << np.uint64(8)) | padded[k : k + len(word)]
    return word


def sorted_places(key: np.ndarray, bits: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places`` in the order of their keys, and the keys; ``bits`` is the width of a key.

    Where key and place fit into one number, numbers are sorted outright, which is much faster.
    """
    width = int(places.max(initial=0)).bit_length()
    if bits + width <= 64:
        packed = (key.astype(np.uint64) << np.uint64(width)) | places.astype(np.uint64)
        packed.sort()
        return (packed & np.uint64((1 << width) - 1)).astype(np.int64), packed >> np.uint64(width)
    turn = np.argsort(key, kind="stable")
    return places[turn], key[turn]


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Places of ``data`` in the order of their suffixes.

    Larsson-Sadakane refinement: suffixes sorted by their first h bytes are grouped, and each
    group of several is sorted by the groups that stand h bytes further on, which doubles h.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    h = 5
    order, key = sorted_places(words_at(data) >> np.uint64(24), 40, np.arange(n))
    heads = np.concatenate([[True], key[1:] != key[:-1]])
    # Group 0 is the empty suffix behind the end.
    group = np.zeros(n + 1, np.int64)
    group[order] = np.maximum.accumulate(np.where(heads, np.arange(1, n + 1), 0))
    open_ = np.flatnonzero(~(heads & np.append(heads[1:], True)))
    bits = n.bit_length()
    while len(open_):
        at = order[open_]
        at, key = sorted_places((group[at] << bits) | group[np.minimum(at + h, n)], 2 * bits, at)
        order[open_] = at
        heads = np.concatenate([[True], key[1:] != key[:-1]])
        group[at] = open_[np.maximum.accumulate(np.where(heads, np.arange(len(at)), 0))] + 1
        open_ = open_[~(heads & np.append(heads[1:], True))]
        h *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in ``order``, how many bytes it shares with the one before it, up to ``most``.

    Kasai's walk along the text, where a length drops by one at most from place to place. Many
    stretches of the text are walked abreast.
    """
    n = len(data)
    word = words_at(data, most + 16)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[:1]] = -1
    out = np.zeros(n, np.int32)
    starts = np.arange(0, n, LANE)
    length = np.zeros(len(starts), np.int64)
    for step in range(LANE):
        at = starts + step
        if at[-1] >= n:
            at, starts, length = at[:-1], starts[:-1], length[:-1]
            if not len(at):
                break
        other = before[at]
        length = np.maximum(length - 1, 0)
        length[other < 0] = 0
        go = np.flatnonzero(other >= 0)
        while len(go):
            reach = length[go]
            differ = word[at[go] + reach] ^ word[other[go] + reach]
            same = np.full(len(go), 8)
            some = np.flatnonzero(differ)
            # Equal leading bytes, from the exponent of the highest bit that differs.
            top = differ[some] & ~(differ[some] >> np.uint64(1))
            same[some] = 7 - ((np.frexp(top.astype(np.float64))[1] - 1) >> 3)
            length[go] = np.minimum(reach + same, most)
            go = go[(same == 8) & (length[go] < most)]
        out[at] = length
    return out[order]
