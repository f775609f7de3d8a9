"""Words, runs of words and their hashes, computed on the bytes of a text with NumPy.

A word is a run of bytes other than the space and the control characters tab
to carriage return. Hashes depend on the words alone, not on what separates
them or where they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

SEPARATORS = b" \t\n\v\f\r"
# Texts are hashed in blocks of about this many bytes, cut between words.
BLOCK_BYTES = 1 << 20

_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[list(SEPARATORS)] = True
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, size: int) -> np.ndarray:
    """base**0 to base**(size - 1) modulo 2**64."""
    return _powers(base, 1 << max(10, (size - 1).bit_length()))[:size]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums of a positional hash; see range_hashes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * powers(_MULTIPLIER, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end), equal for equal bytes."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def blocks(data: bytes) -> Iterator[np.ndarray]:
    """A text in pieces that end between words; a longer word stays whole."""
    start = 0
    codes = np.frombuffer(data, dtype=np.uint8)
    while start < len(codes):
        end = start + BLOCK_BYTES
        while end < len(codes) and not _IS_SEPARATOR[codes[end]]:
            end += 1
        yield codes[start:end]
        start = end


def bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the words."""
    edges = np.ones(len(codes) + 2, dtype=bool)
    edges[1:-1] = _IS_SEPARATOR[codes]
    turns = np.flatnonzero(edges[1:] != edges[:-1])
    return turns[::2], turns[1::2]


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    found = [np.zeros(0, dtype=np.uint64)]
    for codes in blocks(data):
        starts, ends = bounds(codes)
        found.append(range_hashes(prefix_sums(codes), starts, ends))
    return np.concatenate(found)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of so many consecutive words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_MULTIPLIER) + words[i : i + n]
    return mix(total)
