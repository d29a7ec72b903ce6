"""Vectorised word hashing for text operators that run inside Arrow tasks.

A word is a run of bytes other than blank, tab, newline, vertical tab, form
feed and carriage return; A-Z count as a-z.  Each word becomes one 64-bit
hash, computed for a whole batch of texts with a handful of numpy passes, so
no text is ever looped over word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds a task's scratch memory.
SLICE_BYTES = 1 << 19
SHINGLE_WORDS = 5

_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix64(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers evenly (the finaliser of the SplitMix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_values() -> np.ndarray:
    values = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_VALUES = _letter_values()
_BYTES = mix64(np.arange(1001, 1257, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
_IS_BLANK = _VALUES == 0


class _Powers:
    """Powers of one odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            base = np.full(size, _STEP, dtype=np.uint64)
            inverse = np.full(size, pow(_STEP, -1, 1 << 64), dtype=np.uint64)
            base[0] = inverse[0] = 1
            self.up, self.down = np.multiply.accumulate(base), np.multiply.accumulate(inverse)
        return self.up, self.down


_POWERS = _Powers()


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, text starts) for slices of about ``limit`` bytes.

    Null texts count as empty.  ``text starts`` has one entry more than the
    slice has rows.  A text longer than ``limit`` makes a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, side="right")) - 1)
        yield row, end, raw[starts[row]:starts[end]], starts[row:end + 1] - starts[row]
        row = end


def token_starts(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where each word begins, and where each text does that starts with blanks; together they cover every byte."""
    if not len(raw):
        return np.zeros(0, dtype=np.int64)
    blank = _IS_BLANK[raw]
    opens = np.empty(len(raw), dtype=bool)
    opens[0] = True
    opens[1:] = blank[:-1] & ~blank[1:]
    opens[starts[:-1][starts[:-1] < len(raw)]] = True
    return np.flatnonzero(opens)


def fold(parts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash consecutive runs of ``parts`` (bytes, or hashes of smaller parts); ``first`` says where each run begins."""
    if not len(first):
        return np.zeros(0, dtype=np.uint64)
    up, down = _POWERS.upto(len(parts))
    values = _BYTES[parts] if parts.dtype == np.uint8 else parts
    return mix64(np.add.reduceat(values * up[:len(parts)], first) * down[first])


class RunHashes:
    """Hashes any runs of some bytes, each as :func:`fold` would."""

    def __init__(self, raw: np.ndarray):
        self.up, self.down = _POWERS.upto(len(raw) + 1)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTES[raw] * self.up[:len(raw)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((self.sums[end] - self.sums[start]) * self.down[start])


def word_hashes(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts in ``raw``; also return each text's first word index.

    The second array has one entry more than there are texts.
    """
    if not len(raw):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(starts), dtype=np.int64)
    blank = _IS_BLANK[raw]
    opens = np.empty(len(raw), dtype=bool)
    opens[0] = True
    opens[1:] = blank[:-1]
    inner = starts[:-1]
    opens[inner[inner < len(raw)]] = True
    opens &= ~blank
    first = np.flatnonzero(opens)
    if not len(first):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(starts), dtype=np.int64)
    up, down = _POWERS.upto(len(raw))
    sums = np.add.reduceat(_VALUES[raw] * up[:len(raw)], first)
    return mix64(sums * down[first]), np.searchsorted(first, starts)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of one text's runs of ``size`` words.

    A shorter text has one shingle, all its words; a text without words none.
    """
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(min(size, len(words))):
        total += words[i:i + n] * np.uint64(pow(_STEP, i + 1, 1 << 64))
    return np.unique(mix64(total))
