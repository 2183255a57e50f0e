"""Vectorised hashing of bytes and words over batches of texts.

Everything works on the byte buffers of Arrow string columns, so hashing a
corpus costs a few numpy passes per byte and no Python call per word. Hashes
are 64-bit, the same on every worker and in every run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Any odd multiplier works; its powers are invertible modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWERED_VALUES = _BYTE_VALUES[_LOWER]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Sums modulo 2**64 can be equal for different texts of a regular pattern from about 1,000 bytes on.
LONG_WORD = 256

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, up to exponent n at least."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, 2 * len(_powers))
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _INVERSE
        _inverses = np.multiply.accumulate(steps)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is usable as a key."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def prefix_sums(data: np.ndarray, lowered: bool = False) -> np.ndarray:
    """Running polynomial sums of a byte array; ``span_hashes`` turns differences into hashes."""
    powers, _ = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWERED_VALUES if lowered else _BYTE_VALUES)[data] * powers[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end): equal bytes give equal hashes wherever they stand."""
    _, inverses = _power_tables(len(sums))
    return (sums[ends] - sums[starts]) * inverses[starts]


def rolling_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all ``width``-byte strings, by start."""
    n = len(sums) - width
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    _, inverses = _power_tables(len(sums))
    return (sums[width:] - sums[:n]) * inverses[:n]


def text_chunks(column: pa.Array, max_bytes: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``max_bytes``.

    Yields (first row, last row + 1, bytes, offsets of the texts in the bytes).
    NULL texts count as empty. A single longer text forms a run of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a run of texts, and where each text's words begin.

    Words are maximal runs of bytes other than space, tab, line feed, vertical
    tab, form feed and carriage return; they never cross texts.
    """
    inside = ~_IS_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a run of texts, A-Z lower-cased, and where each text's words begin.

    Words longer than ``LONG_WORD`` bytes, which are few, are hashed by a digest.
    """
    starts, ends, first = word_spans(data, offsets)
    hashes = mix(span_hashes(prefix_sums(data, lowered=True), starts, ends))
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        digest = hashlib.blake2b(_LOWER[data[starts[i] : ends[i]]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes, first


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of ``width`` words by start; fewer words form one run, none give none."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    h = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        h = h * _BASE + words[i : i + n]
    return mix(h)
