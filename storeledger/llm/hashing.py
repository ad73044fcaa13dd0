"""64-bit hashes of words and word shingles, computed on a text's bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Words are separated by the space and the control characters from tab to carriage return.
_IN_WORD = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of ``text``, in order: a polynomial over the word's
    bytes, taken from running sums over the whole text."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    bits = max(12, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, bits)[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, bits)[starts])


def shingles(text: str, words: int) -> np.ndarray:
    """The distinct hashes, ascending, of all runs of ``words`` words. A
    shorter text is one shingle; a text without words has none."""
    hashes = word_hashes(text)
    width = min(words, len(hashes))
    if not width:
        return hashes
    runs = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        runs = runs * np.uint64(_BASE) + hashes[i : i + len(runs)]
    return np.unique(mixed(runs))
