"""Vectorised hashing of words and word shingles, straight from Arrow string buffers.

The functions work on a *block*: the UTF-8 bytes of several texts laid end to end, with
the offsets at which each text begins.  No Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

# ASCII white space separates words: space and the controls 0x09 to 0x0D.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Finish 64-bit hashes so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, bytes, offsets)`` blocks of bounded size.

    Null counts as the empty text.  A text longer than ``max_bytes`` forms its own block,
    so memory is bounded by the longest text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    large = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, dtype=np.int64 if large else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    text_edge = np.zeros(len(data) + 1, dtype=bool)
    text_edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | text_edge[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | text_edge[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes in each span; ``lower`` folds A-Z first."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    up, down = _powers(max(BLOCK_BYTES, len(data) + 1))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def shingle_hashes(word_hashes: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and for each text the index of its first run.

    A text with fewer words, but at least one, has one run: its whole word sequence.
    """
    n_words = np.diff(first_word)
    n_runs = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    first_run = np.concatenate([[0], np.cumsum(n_runs)])
    at = np.arange(first_run[-1]) + np.repeat(first_word[:-1] - first_run[:-1], n_runs)
    padded = np.concatenate([word_hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), dtype=np.uint64)
    for j in range(size):
        out = out * np.uint64(_BASE) + padded[at + j]
    for text in np.flatnonzero((n_words > 0) & (n_words < size)):
        value = int(n_words[text])
        for w in word_hashes[first_word[text] : first_word[text + 1]].tolist():
            value = (value * _BASE + w) % (1 << 64)
        out[first_run[text]] = value
    return mix(out), first_run


def character_span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the code points in each span."""
    up, down = _powers(max(BLOCK_BYTES, len(codes) + 1))
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-cased code point of every letter, and a space for every other character."""
    codes = np.full(0x110000, 0x20, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            codes[code] = ord(lower) if len(lower) == 1 else code
    return codes


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a block, and the index of each text's first one."""
    leads = (data & 0xC0) != 0x80
    at = np.flatnonzero(leads)
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    first = data[at].astype(np.uint32)
    codes = first.copy()
    for extra, floor in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
        long = np.flatnonzero((first >= floor) & (first < (0xE0, 0xF0, 0x100)[extra - 1]))
        value = first[long] & (0x3F >> extra)
        for j in range(1, extra + 1):
            value = (value << np.uint32(6)) | (padded[at[long] + j] & 0x3F)
        codes[long] = np.minimum(value, 0x10FFFF)
    return codes, np.searchsorted(at, offsets)


def letters_only(codes: np.ndarray) -> np.ndarray:
    """Letters in lower case; every other character becomes a space."""
    return _letters()[codes]


def gram_buckets(codes: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Bucket (``bits`` wide) of the ``size`` characters that start at each position.

    Runs near the end of the block are completed with spaces.
    """
    padded = np.concatenate([codes, np.full(size - 1, 0x20, np.uint32)]) if size > 1 else codes
    total = np.full(len(codes), size, dtype=np.uint32)
    for j in range(size):
        total = (total ^ padded[j : j + len(codes)]) * np.uint32(0x9E3779B1)
        total ^= total >> np.uint32(15)
    return total >> np.uint32(32 - bits)
