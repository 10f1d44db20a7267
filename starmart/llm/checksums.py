"""Masked CRC-32C checksums of many messages at once, as binary record files carry them."""

from __future__ import annotations

import numpy as np

_POLYNOMIAL = np.uint32(0x82F63B78)
_ALL = np.uint32(0xFFFFFFFF)
# Messages are checked in blocks of so many 16-bit units.
_BLOCK = 128


def _byte_effects() -> np.ndarray:
    """What each byte at each place of a block adds to the block's remainder."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ _POLYNOMIAL, one >> 1)
    effects = [one]
    for _ in range(2 * _BLOCK - 1):
        effects.append((effects[-1] >> 8) ^ one[effects[-1] & 255])
    return np.array(effects[::-1])


_EFFECTS = _byte_effects()


def _opening() -> np.ndarray:
    """The four bytes that leave a remainder of all ones, with which every check begins."""
    last, remainder = _EFFECTS[-1], _ALL
    for _ in range(4):
        byte = np.flatnonzero(last >> 24 == remainder >> 24)[0].astype(np.uint32)
        remainder = ((remainder ^ last[byte]) << np.uint32(8)) | byte
    return np.array([remainder], "<u4").view("<u2")


_OPENING = _opening()


def masked_crc32c(units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of messages that lie one after another in ``units``, of ``lengths`` units each.

    Units are little-endian 16-bit numbers. A checksum is rotated by 15 bits
    and moved by a constant, so that messages which hold checksums themselves
    stay well checked.
    """
    blocks = (lengths + 1) // _BLOCK + 1
    last = np.cumsum(blocks) * _BLOCK
    # A remainder ignores zeros in front, so every message ends with its last block.
    shift = last - np.cumsum(lengths)
    padded = np.zeros(int(blocks.sum()) * _BLOCK, "<u2")
    padded[np.arange(len(units)) + np.repeat(shift, lengths)] = units
    padded[last - lengths - 2], padded[last - lengths - 1] = _OPENING
    columns = np.ascontiguousarray(padded.view(np.uint8).reshape(-1, 2 * _BLOCK).T)
    parts = np.zeros(columns.shape[1], np.uint32)
    for place, column in enumerate(columns):
        parts ^= _EFFECTS[place][column]

    crc, first = np.zeros(len(lengths), np.uint32), np.cumsum(blocks) - blocks
    for step in range(int(blocks.max(initial=0))):
        live = np.flatnonzero(blocks > step)
        before = crc[live]
        carried = parts[first[live] + step]
        for place in range(4):
            carried = carried ^ _EFFECTS[place][(before >> np.uint32(8 * place)) & 255]
        crc[live] = carried
    crc ^= _ALL
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)
