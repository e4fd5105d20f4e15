"""Hashes of words and word shingles for whole Arrow string columns.

Everything works on the column's UTF-8 bytes: ASCII white space and letters can be told from
single bytes, so no Python string is made. Work proceeds in blocks of words, which bounds the
memory beside the column itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 16  # bytes hashed at a time
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, np.uint64)
    out[1:] = base
    return np.multiply.accumulate(out)


_UP = _powers(int(_BASE), BLOCK)
_DOWN = _powers(pow(int(_BASE), -1, 1 << 64), BLOCK)

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

_letters = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_letters[ord("A") : ord("Z") + 1] = _letters[ord("a") : ord("z") + 1]
_letters[SPACE] = 0
LETTERS = _letters


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets; nulls are empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_starts(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> np.ndarray:
    """Byte positions at which words begin; ``breaks`` marks the bytes between words."""
    gap = breaks[data]
    start = ~gap
    start[1:] &= gap[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[rows] = ~gap[rows]
    return np.flatnonzero(start)


def word_hashes(data: np.ndarray, starts: np.ndarray, letters: np.ndarray = LETTERS) -> np.ndarray:
    """A 64-bit hash of each word; ``letters`` gives each byte's value, 0 between words.

    By default A-Z equal a-z. A word's hash doesn't depend on where it stands.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(starts, low + BLOCK, "right")) - 1
        high = starts[j] if j > i and j < len(starts) - 1 else None
        if high is None:  # the last words, or one word longer than a block
            j = i + 1 if j <= i else len(starts)
            high = starts[j] if j < len(starts) else len(data)
        if high - low > BLOCK:
            j = i + 1
            high = starts[j] if j < len(starts) else len(data)
        if high - low > BLOCK:
            out[i] = _long_word(letters[data[low:high]])
        else:
            values = letters[data[low:high]] * _UP[: high - low]
            at = starts[i:j] - low
            out[i:j] = np.add.reduceat(values, at) * _DOWN[at]
        i = j
    return mix(out)


def _long_word(values: np.ndarray) -> np.uint64:
    total, scale = np.uint64(0), np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(0, len(values), BLOCK):
            part = values[k : k + BLOCK]
            total += np.add.reduce(part * _UP[: len(part)]) * scale
            scale *= _UP[-1] * _BASE
    return total


def words_of_rows(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each row's words begin and end in ``starts``: one number more than rows."""
    return np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` neighbouring words, rows ignored; ``size`` - 1 fewer than words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out *= _BASE
        out += hashes[k : k + count]
    return mix(out)


def parts(batch: pa.RecordBatch, column: str, size: int = 4 << 20):
    """``batch`` in runs of rows whose texts hold about ``size`` bytes; a longer text stands alone."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    _, offsets = utf8(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield batch.slice(low, high - low), texts.slice(low, high - low)
        low = high
