"""Words of whole texts, and their 64-bit hashes, over UTF-8 bytes.

Working on bytes keeps every rule an ASCII rule: multi-byte characters are
never white space or punctuation here, and lower-casing touches A-Z only.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

_ASCII_ALNUM = bytes(range(48, 58)) + bytes(range(97, 123))
#: Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space.
FOLD_TO_ALNUM = bytes(
    c if c >= 128 or c in _ASCII_ALNUM else c + 32 if 65 <= c <= 90 else 32
    for c in range(256))

#: Texts longer than this are hashed piece by piece, cut at white space.
PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SPACE_AFTER = re.compile(rb"[\x09-\x0d\x20]")
_RNG = np.random.default_rng(20201)
_BYTE_CODE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def alnum_words(data: bytes) -> list[bytes]:
    """Runs of letters and digits, A-Z in lower case; non-ASCII characters count as letters."""
    return data.translate(FOLD_TO_ALNUM).split()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers modulo 2**64 of an odd base, and of its inverse."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 12)
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverse_powers = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n], _inverse_powers[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the spans of `codes` (bytes) between places; equal spans hash alike anywhere."""
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[codes] * up[:-1], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


def _piece_hashes(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[codes], prepend=True, append=True))
    if not len(edges):
        return np.zeros(0, dtype=np.uint64)
    return span_hashes(codes)(edges[::2], edges[1::2])


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each white-space separated word, in order."""
    if len(data) <= PIECE_BYTES:
        return _piece_hashes(data)
    pieces, start = [], 0
    while start < len(data):
        cut = _SPACE_AFTER.search(data, start + PIECE_BYTES)
        end = cut.end() if cut else len(data)
        pieces.append(_piece_hashes(data[start:end]))
        start = end
    return np.concatenate(pieces)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of `width` consecutive words; none if there are fewer words."""
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[:len(words) - width + 1])
