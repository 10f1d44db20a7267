"""Word shingles of texts as sets of 64-bit hashes, and their min-max signatures.

Words are the longest runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased. Other letters keep
their case, so a text's words do not depend on locale or Unicode version.
"""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Hashes evaluated together while a signature is computed; bounds its working memory.
_CHUNK = 8192


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order: the sum of hashed (byte, place in word)."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.concatenate(([False], ~_SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = raw[inside[1:-1]].astype(np.uint64) + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(256)
    return mix(np.add.reduceat(mix(letters * _STEP), first))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of ``text``.

    A text of fewer words than ``width`` has its whole word sequence as its
    one shingle; a text without words, or a missing one, has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    windows = len(words) - width + 1
    shingles = np.full(windows, width, np.uint64)
    for place in range(width):
        shingles = mix(shingles * _STEP + words[place : place + windows])
    return np.unique(shingles)


def permutations(count: int, seed: int = 1) -> np.ndarray:
    """Odd multipliers that each reorder the 32-bit numbers; the same for every run."""
    return np.random.default_rng(seed).integers(0, 2**31, count, np.uint32) * np.uint32(2) + np.uint32(1)


def min_max_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Smallest and largest value of a non-empty set under each permutation, side by side.

    Each of the two agrees between two sets with the probability of their
    Jaccard similarity, so one hash evaluation serves two signature places.
    """
    values = (shingles >> _HALF).astype(np.uint32)
    low = np.full(len(multipliers), 2**32 - 1, np.uint32)
    high = np.zeros(len(multipliers), np.uint32)
    for start in range(0, len(values), _CHUNK):
        permuted = multipliers[:, None] * values[None, start : start + _CHUNK]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.stack([low, high], axis=1).ravel()


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One signed 64-bit hash for each of ``bands`` equal slices of a signature."""
    parts = signature.reshape(bands, -1).astype(np.uint64)
    hashes = np.arange(1, bands + 1, dtype=np.uint64)
    for place in range(parts.shape[1]):
        hashes = mix(hashes * _STEP + parts[:, place])
    return hashes.view(np.int64)
