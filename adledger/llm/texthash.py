"""Hashes of words and character n-grams for many texts at once, with numpy.

Texts are joined into one byte buffer and hashed with a few array operations, so the cost per
character stays near that of reading it. Hashes depend only on the bytes, never on the process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
CHUNK_BYTES = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, np.uint64(base % 2**64))
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(int(BASE), 1 << 16)


def powers(places: np.ndarray) -> np.ndarray:
    """The factor of a byte at each of these places in its word."""
    return _POWERS[places & 0xFFFF]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def chunks(texts: list[str], size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``size`` characters each; a longer text stands alone."""
    first = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def buffer_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One byte array of the lower-cased texts, a blank before and after each, and their starts."""
    parts = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
    return data, starts


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes above the blank and control characters."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[:-1] = data > 32
    edge = np.diff(inside, prepend=np.int8(0))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all lower-cased words in order, and the number of words in each text."""
    data, starts = buffer_of(texts)
    first, last = word_spans(data)
    if not len(first):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    length = last - first
    begin = np.concatenate([[0], np.cumsum(length)[:-1]])
    letters = data[data > 32].astype(np.uint64) + np.uint64(1)
    inner = np.arange(len(letters)) - np.repeat(begin, length)
    hashes = np.add.reduceat(letters * powers(inner), begin)
    counts = np.diff(np.searchsorted(first, starts))
    return mix(hashes + length.astype(np.uint64)), counts
