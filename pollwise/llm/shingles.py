"""Word shingles of whole texts as 64-bit numbers, vectorised over Arrow buffers.

Words are runs of bytes other than ASCII white space (0x20, 0x09 to 0x0D), with
A to Z lower-cased. A shingle is ``SHINGLE_WORDS`` words in a row. A text with
fewer words is one shingle, its whole sequence; a text without words has none.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = np.arange(256)
    codes[65:91] += 32
    return _mix(codes.astype(np.uint64) + np.uint64(0x51ED270B))


_CODES = _byte_codes()


@cache
def _power_table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2 to the 64."""
    return _power_table(base, max(1 << 12, 1 << n.bit_length()))[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word of ``data`` (bytes of one text)."""
    gap = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True])).astype(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    # A polynomial hash of every prefix; a word's own hash is a difference, shifted back to position 0.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[data] * _powers(_BASE, len(data)))))
    back = _powers(_BASE_INVERSE, len(data) + 1)
    return starts, ends, _mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(data: np.ndarray, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes (uint64) of the bytes of one text, and the length of each one's words in bytes.

    Blanks between the words don't count, so a shingle has one length in all texts.
    """
    starts, ends, hashes = word_hashes(data)
    if not len(hashes):
        return hashes, starts
    width = min(words, len(hashes))
    count = len(hashes) - width + 1
    out = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : count + i]
    found, first = np.unique(_mix(out), return_index=True)
    before = np.concatenate(([0], np.cumsum(ends - starts)))
    return found, before[first + width] - before[first]
