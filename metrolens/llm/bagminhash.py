"""Weighted MinHash signatures of word shingles by BagMinHash.

Every shingle of a text carries its number of occurrences as weight.  Its
weight axis is cut into the dyadic ranges (0, 1], (1, 2], (2, 4] and so on, each
with a Poisson process of its own, seeded by the shingle and the range.  A
point counts if it lies within the weight.  It goes to a random place of the
signature, which keeps its earliest point.  Two texts then agree in a place
with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from metrolens.llm.common import RollingHash, mix, words_by_text

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 20, 4
PLACES = BANDS * BAND_ROWS


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, shingle hash, occurrences) of all distinct shingles.

    A shingle is five words in a row.  A text of fewer words is one shingle,
    also if it has none.
    """
    starts, ends, owner = words_by_text(data, offsets)
    words = RollingHash(data).of(starts, ends)
    counts = np.bincount(owner, minlength=len(offsets) - 1)
    long = counts >= SHINGLE_WORDS
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    hashes = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE_WORDS):
        hashes = (hashes + padded[i:i + len(words)]) * np.uint64(0x9E3779B97F4A7C15)
    firsts = np.cumsum(counts) - counts
    whole = np.arange(len(words)) - firsts[owner] <= counts[owner] - SHINGLE_WORDS
    short = np.flatnonzero(~long)
    sums = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE_WORDS - 1):
        has = counts[short] > i
        sums[has] = (sums[has] + words[firsts[short[has]] + i]) * np.uint64(0xC2B2AE3D27D4EB4F)
    owner = np.concatenate([owner[whole], short])
    hashes = mix(np.concatenate([hashes[whole], sums]))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return owner[at], hashes[at], np.diff(np.append(at, len(owner)))


def signatures(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """A row of PLACES earliest points per text."""
    first = np.full(texts * PLACES, np.inf)
    # One process per shingle and dyadic range that its weight reaches into.
    levels = np.zeros(len(weights), np.int64)
    active = [(owner, hashes, weights, levels)]
    level = 1
    while (more := weights > (1 << (level - 1))).any():
        active.append((owner[more], hashes[more], weights[more], np.full(int(more.sum()), level)))
        level += 1
    owner, hashes, weights, levels = (np.concatenate(x) for x in zip(*active, strict=True))
    low = np.where(levels > 0, 1 << np.maximum(levels - 1, 0), 0)
    width = np.maximum(low, 1)
    state = mix(hashes + levels.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    time = np.zeros(len(owner))
    while len(owner):
        state = mix(state + np.uint64(0xE7037ED1A0B428DB))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / width
        spot = mix(state ^ np.uint64(0x8EBC6AF09C88C6E3))
        place = ((spot >> np.uint64(32)) * np.uint64(PLACES) >> np.uint64(32)).astype(np.int64)
        counted = low + (spot & np.uint64(0xFFFFFFFF)).astype(np.int64) % width < weights
        np.minimum.at(first, (owner * PLACES + place)[counted], time[counted])
        # A process stops when it is later than every place of its text.
        live = time < first.reshape(texts, PLACES).max(axis=1)[owner]
        owner, weights, low, width, state, time = (x[live] for x in (owner, weights, low, width, state, time))
    return first.reshape(texts, PLACES)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band of BAND_ROWS places, distinct between bands."""
    places = signature.view(np.uint64).reshape(len(signature), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signature), BANDS)).copy()
    for i in range(BAND_ROWS):
        keys = mix((keys ^ places[:, :, i]) * np.uint64(0x9E3779B97F4A7C15))
    return keys.view(np.int64)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two (sorted hashes, occurrences)."""
    at = np.searchsorted(b[0], a[0])
    at[at == len(b[0])] = 0
    same = b[0][at] == a[0]
    both = int(np.minimum(a[1][same], b[1][at[same]]).sum())
    return both / (int(a[1].sum()) + int(b[1].sum()) - both)
