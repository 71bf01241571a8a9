"""Words of whole texts as 64-bit hashes, for many texts at once with numpy.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  These separators are single
bytes in UTF-8, so words are found on the bytes Arrow already holds and no
Python string is made.  Hashes are 64 bits wide: two different words of a
corpus with ten million distinct words share one with odds of about 1 in 400,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are hashed about this many bytes at a time; one longer text is taken alone.
CHUNK_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 32
_LOWERED_VALUES = _BYTE_VALUES[_LOWER]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        inverse = pow(_BASE, -1, 1 << 64)
        for i, base in enumerate((_BASE, inverse)):
            steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row and the offset of each text; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``size`` bytes each, at least one row."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), rows)
        yield start, stop
        start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of the texts that begin at ``offsets`` in ``data``; none runs across texts."""
    n = len(data)
    inside = np.zeros(n + 1, bool)
    np.logical_not(separator[data], out=inside[:n])
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:n]
    return np.flatnonzero(inside & (~before | cut)), np.flatnonzero(before & (~inside | cut))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """Hashes of parts of ``data``; with ``lower`` the letters A-Z count as a-z."""
    power, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWERED_VALUES if lower else _BYTE_VALUES)[data] * power, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    return mix(hashes + (ends - starts).astype(np.uint64) * np.uint64(_BASE))


def word_hashes(texts: pa.Array, lower: bool = True,
                separator: np.ndarray = _SEPARATOR) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, hashes, bounds) for successive chunks of ``texts``.

    ``hashes`` holds the words of the chunk's texts in order and ``bounds``
    where each text's words begin, with the end as last entry.  With ``lower``
    the letters A-Z count as a-z; other letters stay as they are.
    ``separator`` marks the bytes that part words; all must be below 128.
    """
    data, offsets = utf8(texts)
    for first, end in chunks(offsets):
        part = data[offsets[first]:offsets[end]]
        offs = offsets[first:end + 1] - offsets[first]
        if len(part) == 0:
            yield first, end, np.zeros(0, np.uint64), np.zeros(end - first + 1, np.int64)
            continue
        starts, ends = word_spans(part, offs, separator)
        yield first, end, span_hashes(part, starts, ends, lower), np.searchsorted(starts, offs)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of one text.

    A text with fewer words, but at least one, has its whole sequence as the
    only shingle; a text without words has none.
    """
    if len(words) == 0:
        return words
    width = min(size, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(_BASE) + words[i:i + n])
    return np.unique(total)
