"""Word hashing over UTF-8 bytes, vectorised per text.

Words are runs of bytes other than ASCII white space, with the letters A-Z lower-cased.
A word's 64-bit hash is the sum of a random value per byte times a random weight per
place, so the hash of every word of a text comes from a few whole-array operations.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = 4096
_PLACE_WEIGHTS = _RNG.integers(1, 2**63, _PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FAR_STEP = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all input bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end positions of the words in an array of bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_WHITE[data]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_hashes(text: bytes | None) -> np.ndarray:
    """The hash of each word of a text, in order; no text has no words."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    firsts = starts if starts[0] == 0 else np.concatenate(([0], starts))
    place = np.arange(len(data)) - np.repeat(firsts, np.diff(np.append(firsts, len(data))))
    weights = _PLACE_WEIGHTS[place % _PLACES]
    if place.max() >= _PLACES:
        weights = weights + (place // _PLACES).astype(np.uint64) * _FAR_STEP
    terms = np.where(_WHITE[data], np.uint64(0), _BYTE_VALUES[data] * weights)
    return mix(np.add.reduceat(terms, starts) + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words, but not none, has its whole sequence as the one shingle.
    """
    if not len(words):
        return np.empty(0, dtype=np.uint64)
    width = min(width, len(words))
    last = len(words) - width + 1
    total = np.full(last, width, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(0x100000001B3) + words[k:k + last]
    return np.unique(mix(total))
