"""Whole Arrow batches of text as numpy arrays: bytes, words and span hashes.

The operators that must look at every byte or word run inside ``mapInArrow``.
These helpers let them treat a batch of texts as one byte array, so the cost per
text is a few vector operations and no Python loop over characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text that are worked on at a time; temporaries take about 60 times this.
SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = b" \t\n\v\f\r"


def return_memory() -> None:
    """Hands freed memory back to the system. A Python worker lives on after its task, and
    several wait on every executor, so what each of them kept would add up."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text; a longer text
    comes alone and whole."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        row = 0
        while row < len(ends):
            start = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, start + SLICE_BYTES, side="right")))
            yield batch.slice(row, stop - row)
            row = stop
    return_memory()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts joined, and the n + 1 offsets between them. A null
    text has no bytes."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 word offsets of the texts.
    ``in_word`` tells for each of the 256 byte values whether it belongs to words;
    a word never spans two texts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | first))
    ends = np.flatnonzero(before & (~inside | first))
    return starts, ends, np.searchsorted(starts, offsets)


def separated_by(separators: bytes) -> np.ndarray:
    """The ``in_word`` table of words that end at any of the separators."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def letters_and_digits() -> np.ndarray:
    """The ``in_word`` table of ASCII letters and digits and all non-ASCII bytes."""
    return np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=4)
def byte_values(fold_case: bool = False) -> np.ndarray:
    """A random 64-bit number for each byte value, the same in every process."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.full((2, n), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


_slice_powers = lru_cache(maxsize=1)(_powers)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2 ** 64 for i below n. Those for a slice of text are
    kept; a longer text gets its own."""
    up, down = _slice_powers(SLICE_BYTES + 1) if n <= SLICE_BYTES + 1 else _powers(n)
    return up[:n], down[:n]


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums of values[i] * BASE ** i; any span's hash follows from two of them."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=sums[1:])
    return sums


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans, equal for equal contents wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def window_hash(values: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` values, by start."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    prefix = prefix_hash(values)
    return mix((prefix[length:] - prefix[:-length]) * powers(len(prefix))[1][:len(prefix) - length])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def within(offsets: np.ndarray, length: int, total: int) -> np.ndarray:
    """Whether a window of ``length`` items starting at i stays inside its text, for
    every window start in a sequence of ``total`` items."""
    n = max(0, total - length + 1)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:n]
    return np.arange(n) + length <= ends
