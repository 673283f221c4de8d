"""Words of whole texts, as byte strings or as 64-bit hashes computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # A-Z only
#: Bytes that belong to words split at white space, and to words of digits, letters and non-ASCII characters.
NOT_SPACE = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
ALPHANUMERIC = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Texts are hashed together up to this many bytes; a longer text is hashed alone.
CHUNK_BYTES = 4_000_000

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows, so that a task holds few texts as Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of the texts, each of at most `limit` bytes or of one text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size + len(text) > limit and i > start:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1), modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, out=out)


_POWERS: dict[int, np.ndarray] = {}


def cached_powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        _POWERS[base] = powers(base, n + n // 4)
    return _POWERS[base][:n]


def rolling(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2^64, of the stretches codes[start:end], from one running sum."""
    prefix = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * cached_powers(BASE, len(codes)), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * cached_powers(INVERSE, len(codes) + 1)[starts])


@dataclass
class HashedWords:
    """Words of several texts in order: their hashes, and the first word's index for each text and the end."""

    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every `size` consecutive words of one text."""
        starts = np.arange(max(0, len(self.hashes) - size + 1))
        left = np.repeat(self.bounds[1:], np.diff(self.bounds))[: len(starts)]
        starts = starts[starts + size <= left]
        return starts, rolling(self.hashes, starts, starts + size)


def hashed_words(texts: list[bytes], is_word: np.ndarray, lower: bool = False) -> HashedWords:
    """Hash every word of the texts; `is_word` says which bytes belong to words (never the newline)."""
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined.translate(LOWER) if lower else joined, np.uint8)
    inside = is_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    return HashedWords(rolling(BYTE_CODES[data], starts, ends), bounds)
