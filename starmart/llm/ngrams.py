"""Hashed word sequences of many texts at once.

Words are the longest runs of ASCII letters and digits and of all characters
beyond ASCII, with A-Z lower-cased. A feature is a run of consecutive words
joined by one space; its bucket is the CRC-32 of its UTF-8 bytes modulo the
number of buckets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_ALL = np.uint32(0xFFFFFFFF)
# Bytes of a word that are hashed for all words together; the rest of a longer one is hashed by itself.
_TOGETHER = 24
# Texts are worked on in groups of about this many bytes, a longer one alone.
_AT_ONCE = 2 << 20


def _crc_table() -> np.ndarray:
    """The remainder that each byte leaves."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _crc_table()


class Features(NamedTuple):
    """The features of neighbouring texts."""

    texts: slice
    words: np.ndarray  # number of words of each text
    owners: np.ndarray  # text of each feature, counted from the first one
    buckets: np.ndarray


def features_of(column: pa.Array, longest: int, buckets: int) -> Iterator[Features]:
    """Features of one to ``longest`` words of all texts of a string column, in groups of texts.

    A missing text has none.
    """
    column = pc.fill_null(column, "")
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    cuts = np.flatnonzero(np.diff((bounds[:-1] - bounds[0]) // _AT_ONCE)) + 1
    for first, end in zip([0, *cuts], [*cuts, len(column)]):
        if end > first:
            ends = bounds[first + 1 : end + 1] - bounds[first]
            texts = _LOWER[raw[bounds[first] : bounds[end]]]
            yield Features(slice(int(first), int(end)), *_hashed(texts, ends, longest, buckets))


def _hashed(
    texts: np.ndarray, ends: np.ndarray, longest: int, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and owner and bucket of each feature, of texts that lie one after another."""
    inside = _INSIDE[texts]
    begins = np.zeros(len(texts) + 1, bool)  # places where a text begins
    begins[0] = True
    begins[ends] = True
    starts = np.flatnonzero(inside & (begins[:-1] | ~np.concatenate(([False], inside[:-1]))))
    lengths = np.flatnonzero(inside & (begins[1:] | ~np.concatenate((inside[1:], [False])))) + 1 - starts
    owner = np.searchsorted(ends, starts, "right")
    crc = np.full(len(starts), _ALL)
    owners, found = [], []
    for width in range(1, longest + 1):
        last = np.arange(width - 1, len(starts))  # last word of each run of ``width`` words
        same = owner[last] == owner[last - width + 1]
        if width > 1:
            crc = crc[:-1]
            crc = _TABLE[(crc ^ ord(" ")) & 255] ^ (crc >> 8)
        crc = _extended(crc, texts, starts[last], lengths[last])
        owners.append(owner[last][same])
        found.append((crc[same] ^ _ALL) % buckets)
        if not len(last):
            break
    return np.bincount(owner, minlength=len(ends)), np.concatenate(owners), np.concatenate(found)


def _extended(crc: np.ndarray, texts: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Unfinished checksums after one more word each."""
    crc = crc.copy()
    live = np.arange(len(crc))
    for place in range(_TOGETHER):
        live = live[lengths[live] > place]
        if not len(live):
            return crc
        now = crc[live]
        crc[live] = _TABLE[(now ^ texts[starts[live] + place]) & 255] ^ (now >> 8)
    for word in live[lengths[live] > _TOGETHER]:
        rest = texts[starts[word] + _TOGETHER : starts[word] + lengths[word]]
        crc[word] = zlib.crc32(rest.tobytes(), int(crc[word] ^ _ALL)) ^ 0xFFFFFFFF
    return crc
