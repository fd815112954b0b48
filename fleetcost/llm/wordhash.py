"""Word and word-window hashes of whole text columns, computed with numpy.

Words are runs of bytes outside a separator set, so a definition such as
"everything but white space" holds for UTF-8 text without decoding it. A batch
is hashed at once: no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and letters.
NOT_WORD = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C17)
_WINDOW_STEP = 0xD6E8FEB86659FD93
_CHUNK_BYTES = 1 << 21


@dataclass
class Words:
    """Words of consecutive rows of a text column.

    ``first``/``last`` are byte positions in ``data`` (last is exclusive),
    ``hashes`` the words' 64-bit hashes, and ``bounds[i]:bounds[i + 1]`` the
    words of row ``row + i``. ``text_bounds`` holds the rows' byte positions.
    """

    row: int
    data: np.ndarray
    text_bounds: np.ndarray
    first: np.ndarray
    last: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words_of(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True) -> Iterator[Words]:
    """Hash the words of every text, a few megabytes at a time.

    A NULL text has no words. A text longer than a chunk makes a chunk of its own.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, values = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + _CHUNK_BYTES, "right")) - 1)
        yield _hash_words(row, data[at[row] : at[end]], at[row : end + 1] - at[row], separators, lower)
        row = end


def _hash_words(row: int, data: np.ndarray, text_bounds: np.ndarray, separators: bytes, lower: bool) -> Words:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    is_word = inside[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[text_bounds] = True
    starts = is_word.copy()
    starts[1:] &= ~is_word[:-1] | breaks[1:-1]
    ends = is_word.copy()
    ends[:-1] &= ~is_word[1:] | breaks[1:-1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    bounds = np.searchsorted(first, text_bounds)
    if not len(first):
        return Words(row, data, text_bounds, first, last, np.zeros(0, np.uint64), bounds)
    values = np.where(inside, _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES, np.uint64(0))
    powers = np.cumprod(np.full(int((last - first).max()) + 1, _STEP, np.uint64))
    base = first[0]
    place = np.arange(len(data) - base) - np.repeat(first - base, np.diff(first, append=len(data)))
    terms = values[data[base:]] * powers[np.minimum(place, len(powers) - 1)]
    return Words(row, data, text_bounds, first, last, mix(np.add.reduceat(terms, first - base)), bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums and products of them stay well mixed."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; a window may cross rows.

    Windows are joined from halves, so the cost grows with log2(size).
    """
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    result, joined, part, length = None, 0, hashes, 1
    while True:
        if size & length:
            result = part if result is None else _join(result, joined, part, length)
            joined += length
        if joined == size:
            return mix(result)
        part, length = _join(part, length, part, length), 2 * length


def _join(left: np.ndarray, size: int, right: np.ndarray, more: int) -> np.ndarray:
    right = right[size:]
    return left[: len(right)] * np.uint64(pow(_WINDOW_STEP, more, 1 << 64)) + right


def row_of_each(bounds: np.ndarray) -> np.ndarray:
    """The row index of every word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
