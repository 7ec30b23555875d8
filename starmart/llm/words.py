"""Word and shingle hashes of whole Arrow text columns, computed without a Python loop over words.

A word is a maximal run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return; ASCII capitals count as small letters.  A shingle is ``size`` consecutive words of
one text; a text with fewer words has its whole sequence as its only shingle, an empty or null text
has none.  Both are represented by 64-bit hashes that are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK = 1 << 17
_random = np.random.Generator(np.random.PCG64(20_240_501))
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES[_IS_SPACE] = 0
ASCII_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, _CHUNK), _powers(_BASE_INVERSE, _CHUNK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column, one after the other, and the n + 1 limits between them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, limits, data = texts.buffers()
    limits = np.frombuffer(limits, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if limits[-1] == limits[0]:
        return np.empty(0, np.uint8), limits - limits[0]
    return np.frombuffer(data, np.uint8)[limits[0] : limits[-1]], limits - limits[0]


def word_spans(data: np.ndarray, limits: np.ndarray, apart: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of words of every text."""
    inside = ~apart[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = limits[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(first, limits))


def word_hashes(texts: pa.Array, bare: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words of every text.

    With ``bare``, ASCII punctuation separates words as white space does.
    """
    data, limits = text_bytes(texts)
    first, end, counts = word_spans(data, limits, ASCII_SEPARATORS if bare else _IS_SPACE)
    out = np.empty(len(first), np.uint64)
    i = 0
    while i < len(first):
        j = max(i + 1, int(np.searchsorted(end, first[i] + _CHUNK, "right")))
        base, size = first[i], int(end[j - 1] - first[i])
        up, down = (_UP, _DOWN) if size <= _CHUNK else (_powers(_BASE, size), _powers(_BASE_INVERSE, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[base : base + size]] * up[:size], out=sums[1:])
        out[i:j] = (sums[end[i:j] - base] - sums[first[i:j] - base]) * down[first[i:j] - base]
        i = j
    return mix(out), counts


def shingles(words: np.ndarray, counts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle in order, repeats included, and the number of shingles of every text."""
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    last = np.cumsum(counts)
    room = np.repeat(last, counts) - np.arange(len(words))  # words from here to the end of the text
    whole = np.repeat(counts < size, counts)
    start = (room >= size) | (whole & (room == np.repeat(counts, counts)))
    at = np.flatnonzero(start)
    room = np.minimum(room[at], size)
    out = words[at] * _PLACE_CODES[0]
    for k in range(1, size):
        there = room > k
        if there.all():
            out += words[at + k] * _PLACE_CODES[k]
        else:
            out[there] += words[at[there] + k] * _PLACE_CODES[k]
    return mix(out), made


def distinct_sets(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of every text, one text after the other, and how many each has."""
    limits = np.concatenate([[0], np.cumsum(counts)])
    sets = [np.unique(values[a:b]) for a, b in zip(limits[:-1], limits[1:])]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), sizes


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
