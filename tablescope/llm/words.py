"""Words, lines and their hashes, computed for many texts at once.

Texts are looked at as UTF-8 bytes.  White space is the six ASCII characters
``[\\x20\\x09-\\x0D]``, so a word is what ``bytes.split()`` returns, and lower case
means A-Z only.  All functions work on NumPy arrays over slices of about one
megabyte, which bounds memory however many texts a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


class _Scales:
    """Powers of the hash base and of its inverse.  They are not sent with tasks, which make their own."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self):
        return _Scales, ()

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """At least n powers of each."""
        if len(self.up) < n:
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(max(n, 1 << 21) - 1, base)), dtype=np.uint64) for base in (_BASE, _INVERSE))
        return self.up, self.down


_scales = _Scales()


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for every pair, from one running sum."""
    up, down = _scales.of(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def slices(texts: pa.Array | pa.ChunkedArray, size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of texts of about size bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("")
    _, where, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text boundary."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every \\n-separated line, and the number of lines before each text boundary."""
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    text = np.searchsorted(offsets, breaks, "right") - 1
    starts = np.zeros(before[-1], np.int64)
    ends = np.zeros(before[-1], np.int64)
    starts[before[:-1]] = offsets[:-1]
    starts[np.arange(len(breaks)) + text + 1] = breaks + 1
    ends[before[1:] - 1] = offsets[1:]
    ends[np.arange(len(breaks)) + text] = breaks
    return starts, ends, before


def stripped(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same ranges without white space at both ends; ranges of white space alone become empty."""
    solid = np.append(np.flatnonzero(~SPACE[data]), len(data))
    first = np.searchsorted(solid, starts)
    last = np.searchsorted(solid, ends)
    full = last > first
    return np.where(full, solid[first], starts), np.where(full, solid[last - 1] + 1, starts)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes of every range; each seed gives an independent one."""
    table = mix(_BYTE + np.uint64(seed)) if seed else _BYTE
    return _ranges(table[data], starts, ends)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive words; the caller leaves out grams that cross a text boundary."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(words) - n + 1)
    return _ranges(words, starts, starts + n)


def within(counts: np.ndarray, n: int) -> np.ndarray:
    """For words counted before each text boundary: which grams of n words lie in one text."""
    total = int(counts[-1])
    if total < n:
        return np.zeros(0, bool)
    inside = np.ones(total - n + 1, bool)
    for k in range(1, n):  # a boundary cuts the n - 1 grams that begin just before it
        at = counts[1:-1] - k
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside
