"""Vectorised 64-bit hashes of byte ranges, words and word shingles.

A text is hashed once into running sums; the hash of any byte range then takes
two look-ups. Everything wraps modulo 2**64 and is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64
SHINGLE_WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _U(0xD1342543DE82EF95))
_powers = {"up": np.ones(1, _U), "down": np.ones(1, _U)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n of the base, or of its inverse; kept for the longest text so far."""
    if len(_powers[kind]) <= n:
        steps = np.full(max(n, 65_536) + 1, _U(_BASE if kind == "up" else _INVERSE))
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][: n + 1]


def running_sums(text: bytes) -> np.ndarray:
    """Sums over every prefix of the text, the empty one first."""
    codes = _BYTE_CODES[np.frombuffer(text, np.uint8)]
    sums = np.zeros(len(text) + 1, _U)
    np.cumsum(codes * _power("up", len(text))[:-1], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range [start, end); equal ranges have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power("down", len(sums) - 1)[starts] + (ends - starts).astype(_U))


def window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of one size, by start."""
    count = len(sums) - size
    if count <= 0:
        return np.empty(0, _U)
    return mix((sums[size:] - sums[:count]) * _power("down", len(sums) - 1)[:count] + _U(size))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word; words are runs of bytes other than ASCII white space."""
    blank = np.ones(len(text) + 2, bool)
    blank[1:-1] = _SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return range_hashes(running_sums(text), edges[::2], edges[1::2]), edges[::2]


def shingle_sets(texts: Iterable[str | None]) -> list[np.ndarray]:
    """For each text its sorted distinct shingles of five words, A-Z lower-cased.

    A text with fewer words is one shingle; null, empty and blank texts have none.
    Texts are hashed together, in pieces of bounded size.
    """
    found: list[np.ndarray] = []
    waiting: list[bytes] = []
    size = 0
    for text in texts:
        waiting.append(b"" if text is None else text.encode("utf-8", "replace").lower())
        size += len(waiting[-1])
        if size >= 1 << 20:
            found += _shingle_sets(waiting)
            waiting, size = [], 0
    return found + _shingle_sets(waiting)


def _shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    whole = b" ".join(texts)
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    words, at = word_hashes(whole)
    first = np.searchsorted(at, starts)
    shingles = _joined(words, SHINGLE_WORDS)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        out.append(np.unique(shingles[a : b - SHINGLE_WORDS + 1]) if b - a >= SHINGLE_WORDS else _joined(words[a:b], b - a))
    return out


def _joined(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of so many words."""
    count = len(words) - size + 1
    if size == 0 or count <= 0:
        return np.empty(0, _U)
    total = np.full(count, _U(size))
    for i in range(size):
        total = mix(total + words[i : i + count]) * _U(_BASE)
    return total
