"""Suffix order and repeated windows of bytes, by two-stage sorting with numpy.

A suffix is rising if it is smaller than the one that begins a byte later. Only
rising suffixes are sorted directly, eight bytes at a time. The falling ones
follow from them: going through the byte values in order, all suffixes that
begin with smaller bytes are already placed, and a falling suffix is a run of its
first byte followed by such a smaller suffix.
"""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes at every position as one big-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        padded = padded[:-step] << np.uint64(8 * step) | padded[step:]
    return padded[:len(data)]


def _at(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.where(places < len(words), words[np.minimum(places, len(words) - 1)], np.uint64(0))


def _sort_directly(words: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of their first ``depth`` bytes at least."""
    order = places[np.argsort(words[places], kind="stable")]
    group = np.cumsum(np.concatenate([[0], np.diff(words[order]) != 0])) if len(order) else order
    for done in range(8, depth, 8):
        tied = np.zeros(len(order), bool)
        same = group[1:] == group[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        where = np.flatnonzero(tied)
        if not len(where):
            break
        nexts, groups = _at(words, order[where] + done), group[where]
        # Groups that go on alike, as copies do, need no sorting this time.
        number = np.cumsum(np.concatenate([[False], groups[1:] != groups[:-1]]))
        uneven = np.zeros(number[-1] + 1, bool)
        uneven[number[1:][(number[1:] == number[:-1]) & (nexts[1:] != nexts[:-1])]] = True
        moved = np.flatnonzero(uneven[number])
        turn = moved[np.lexsort((nexts[moved], groups[moved]))]
        order[where[moved]] = order[where[turn]]
        nexts[moved] = nexts[turn]
        fresh = np.ones(len(where), bool)
        fresh[1:] = (nexts[1:] != nexts[:-1]) | (groups[1:] != groups[:-1])
        # A group is named by the place of its first member, which keeps names in order.
        group[where] = where[np.maximum.accumulate(np.where(fresh, np.arange(len(where)), 0))]
        if done == 8:
            alone = ~tied
            group[alone] = np.flatnonzero(alone)
    return order


def suffix_order(data: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Every position of ``data``, ordered by its suffix as far as the first ``depth`` bytes.

    With ``wanted``, only those positions and the ones that their order follows from.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    value = np.append(data.astype(np.int16), -1)  # the end is smaller than any byte
    change = np.flatnonzero(value[1:] != value[:-1]) + 1
    run_end = np.repeat(change, np.diff(np.concatenate([[0], change])))[:n]  # first other byte after a position
    falling = value[run_end] < data
    needed = np.ones(n, bool)
    if wanted is not None:
        needed[:] = False
        while len(wanted):
            needed[wanted] = True
            wanted = run_end[wanted[falling[wanted]]]
            wanted = wanted[wanted < n]
            wanted = wanted[~needed[wanted]]
    rising = np.flatnonzero(~falling & needed)
    direct = _sort_directly(_words(data), rising, depth + 8)
    rank = np.zeros(n + 1, np.int64)
    rank[n] = -1
    order, placed = np.empty(needed.sum(), np.int64), 0
    down = np.flatnonzero(falling & needed)
    down = down[np.argsort(data[down], kind="stable")]
    starts_down = np.searchsorted(data[down], np.arange(257))
    starts_up = np.searchsorted(data[direct], np.arange(257))
    for byte in range(256):
        own = down[starts_down[byte]:starts_down[byte + 1]]
        # A shorter run meets the smaller byte sooner and comes first.
        own = own[np.lexsort((rank[run_end[own]], run_end[own] - own))]
        for part in (own, direct[starts_up[byte]:starts_up[byte + 1]]):
            order[placed:placed + len(part)] = part
            rank[part] = np.arange(placed, placed + len(part))
            placed += len(part)
    return order


def repeated_windows(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For every position in ``starts`` whether its next ``size`` bytes also begin at another of them.

    Neighbours in suffix order are compared; equal windows are always neighbours.
    """
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = suffix_order(data, size, starts)
    order = order[wanted[order]]
    left, right = order[:-1], order[1:]
    words, same = _words(data), np.arange(max(0, len(order) - 1))
    for done in [*range(0, size - 7, 8), size - 8]:  # common prefixes, eight bytes at a time
        same = same[words[left[same] + done] == words[right[same] + done]]
    found = np.zeros(len(data), bool)
    found[left[same]] = True
    found[right[same]] = True
    return found[starts]
