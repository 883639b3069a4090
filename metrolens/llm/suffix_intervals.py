"""Groups of equal substrings in a set of strings, from a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` (7 or more) symbols of 0 to 256.

    Ranks by seven symbols are packed into one integer; each further sort
    joins the ranks of two places and doubles the length that they cover.
    """
    n = len(symbols)
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(7, np.int64)])
    keys = np.zeros(n, np.int64)
    for i in range(7):
        keys = (keys << 9) | padded[i:i + n]
    length = 7
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        if length >= depth:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        step = min(length, depth - length)
        later = np.zeros(n, np.int64)
        later[:n - step] = rank[step:]
        keys = (rank << 32) | later
        length += step


def repeat_boundaries(symbols: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Which places of ``order`` begin a group: a suffix that shares fewer than
    ``least`` symbols with the one before it.

    Breadth-first backward extension: all suffixes that begin with a string w
    form an interval.  Putting a symbol before w maps it to another interval,
    and a right end that no shorter string has reached yet separates two
    suffixes with len(w) symbols in common.  Common prefixes thus appear by
    increasing length; those of ``least`` or more are never separated.
    """
    n = len(symbols)
    boundary = np.zeros(n + 1, bool)
    boundary[[0, n]] = True
    before = symbols[order - 1]
    # Where each place's suffix goes when its preceding symbol is put in front,
    # and the next and last place with the same preceding symbol.
    by_symbol = np.argsort(before, kind="stable")
    extended = np.empty(n, np.int64)
    extended[by_symbol] = np.arange(n)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following, preceding = np.full(n, n), np.full(n, -1)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    preceding[by_symbol[1:][same]] = by_symbol[:-1][same]
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        size = high - low
        place = np.repeat(low - (np.cumsum(size) - size), size) + np.arange(size.sum())
        # The first and last place of each symbol inside an interval bound the
        # extended interval; these never overlap, so sorting pairs them up.
        last = np.sort(extended[place[following[place] >= np.repeat(high, size)]]) + 1
        first = np.sort(extended[place[preceding[place] < np.repeat(low, size)]])
        new = ~boundary[last]
        boundary[last[new]] = True
        low, high = first[new], last[new]
        if not len(low):
            break
    return boundary[:n]


def repeated_windows(pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece number, offset, group) of every window of ``width`` bytes; equal windows share a group."""
    lengths = np.array([len(p) for p in pieces])
    ends = np.cumsum(lengths + 1)
    symbols = np.zeros(int(ends[-1]), np.int16)
    inside = np.ones(len(symbols), bool)
    inside[ends - 1] = False
    symbols[inside] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int16) + 1
    order = suffix_order(symbols, width)
    group = np.cumsum(repeat_boundaries(symbols, order, width))
    piece = np.searchsorted(ends, order, "right")
    offset = order - (ends - lengths - 1)[piece]
    whole = offset + width <= lengths[piece]
    return piece[whole], offset[whole], group[whole]
