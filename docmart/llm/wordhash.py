"""Words of many texts at once: their places and 64-bit hashes, as NumPy arrays.

The texts of an Arrow column lie back to back in one buffer. Words are found
and hashed over that buffer in blocks, with a fixed number of array operations
instead of a Python step for each word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words are runs of anything but ASCII white space.
WHITE_SPACE = _separators((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII lower-case letters, digits and non-ASCII characters.
NOT_ALPHANUMERIC = _separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (SplitMix64's last step)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_powers: list[np.ndarray] = []


def _tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64, for ``n`` places at least."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, _BLOCK + 4096)
        _powers[:] = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers.append(np.cumprod(steps, dtype=np.uint64))
    return _powers


class Words(NamedTuple):
    """All words of a batch of texts, in order."""

    hashes: np.ndarray  #: uint64 hash of each word, lower-cased A-Z
    starts: np.ndarray  #: byte at which it begins in the batch's buffer
    ends: np.ndarray
    bounds: np.ndarray  #: words of text i are bounds[i] to bounds[i + 1]
    data: np.ndarray  #: the buffer, lower-cased A-Z
    offsets: np.ndarray  #: bytes of text i are offsets[i] to offsets[i + 1]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, back to back, and their offsets. A null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def scan_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Find and hash the words of every text of an Arrow string column."""
    data, offsets = text_buffer(column)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    # a word that runs on from one text into the next is two words
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return Words(hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), data, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash modulo 2**64 of data[start:end] for sorted, disjoint spans."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
        block = data[base : ends[last - 1]]
        powers, inverses = _tables(len(block))
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[block] * powers[: len(block)], dtype=np.uint64, out=sums[1:])
        s = starts[first:last] - base
        hashes[first:last] = (sums[ends[first:last] - base] - sums[s]) * inverses[s]
        first = last
    return mix(hashes)


def hash_words(words: list[str], separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """Hashes of single words, as ``scan_words`` gives them."""
    return scan_words(pa.array(words, type=pa.string()), separators).hashes


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` neighbouring hashes."""
    total = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
    for j in range(width):
        total = total * np.uint64(_BASE) + hashes[j : j + len(total)]
    return mix(total + np.uint64(width))
