"""Document fingerprints from prefix polynomial hashes.

One pass over a text gives the hashes of all its prefixes, modulo a prime. The hash of
any span follows from two of them, whatever the span's length. A fingerprint holds the
hash of the whole text and, for each of 64 groups of its 16-byte spans, the least span
hash. Two texts' fingerprints agree in about as many groups as they share spans.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.llm import arrays

PRIME = (1 << 31) - 1
BASES = (911_382_323, 1_972_663_091 % PRIME)
SPAN = 16
GROUPS = 64
# Least hashes of long texts are all small, so they need many bits to differ.
EMPTY = 0xFFFFFFFF
WHOLE_DIGITS, GROUP_DIGITS = 16, 8


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """base ** i modulo PRIME for i below ``size``."""
    out, factor = np.ones(1, np.uint64), base
    while len(out) < size:
        out = np.concatenate((out, out * np.uint64(factor) % np.uint64(PRIME)))
        factor = factor * factor % PRIME
    return out


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(21, n.bit_length()))[:n]


def prefix_array(data: np.ndarray, base: int) -> np.ndarray:
    """Modular hashes of all prefixes of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(base, len(data)), out=sums[1:])
    return sums % np.uint64(PRIME)


def spans(prefix: np.ndarray, base: int, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of spans, equal for equal contents wherever they stand."""
    down = powers(pow(base, -1, PRIME), len(prefix))
    return (prefix[ends] + np.uint64(PRIME) - prefix[starts]) * down[starts] % np.uint64(PRIME)


def common_start(one: np.ndarray, one_offsets: np.ndarray, two: np.ndarray, two_offsets: np.ndarray) -> np.ndarray:
    """Bytes that each text of ``one`` and its partner in ``two`` share from their start:
    the longest common extension, by binary search on span equality."""
    hashes = [(base, prefix_array(one, base), prefix_array(two, base)) for base in BASES]
    a, b = one_offsets[:-1], two_offsets[:-1]
    low, high = np.zeros(len(a), np.int64), np.minimum(np.diff(one_offsets), np.diff(two_offsets))
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = np.ones(len(a), bool)
        for base, x, y in hashes:
            same &= spans(x, base, a, a + middle) == spans(y, base, b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: the whole text's hash in two numbers, then the 64 groups'."""
    sizes, a, b = np.diff(offsets), offsets[:-1], offsets[1:]
    whole = []
    for base in BASES:
        prefix = prefix_array(data, base)
        whole.append(spans(prefix, base, a, b))
    groups = np.full((len(sizes), GROUPS), EMPTY, np.uint32)
    n = max(0, len(data) - SPAN + 1)
    text = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.flatnonzero(np.arange(n) + SPAN <= b[text[:n]])
    mixed = spans(prefix, base, slice(0, n), slice(SPAN, SPAN + n))[inside]
    owner = text[:n][inside]
    short = np.flatnonzero((sizes > 0) & (sizes < SPAN))
    mixed, owner = np.concatenate((mixed, whole[1][short])), np.concatenate((owner, short))
    mixed = arrays.mix(mixed)
    value = ((mixed >> np.uint64(32)) % np.uint64(EMPTY)).astype(np.uint32)
    np.minimum.at(groups.reshape(-1), owner * GROUPS + (mixed % np.uint64(GROUPS)).astype(np.int64), value)
    return np.column_stack((*whole, groups.astype(np.uint64)))


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of a whole text as hexadecimal digits; null counts as empty. Equal
    texts have equal fingerprints."""
    out = []
    for batch in arrays.slices([pa.record_batch([text], ["text"])]):
        rows = fingerprints(*arrays.text_bytes(batch.column("text")))
        groups = rows[:, 2:].astype(">u4").tobytes().hex()
        width = GROUPS * GROUP_DIGITS
        out += [f"{a:08x}{b:08x}{groups[i * width:(i + 1) * width]}" for i, (a, b) in enumerate(rows[:, :2].tolist())]
    return pa.array(out, pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(one: pa.Array, two: pa.Array) -> pa.Array:
    """Share of their spans that two fingerprinted texts have in common, about: twice the
    common spans over the spans of both. 1 for equal texts, two empty ones included."""
    digits = lambda column: np.array([list(bytes.fromhex(f)) for f in column.to_pylist()], np.uint8).reshape(len(column), -1)
    a, b = digits(one), digits(two)
    equal = (a == b).all(axis=1)
    a, b = (x[:, WHOLE_DIGITS // 2:].copy().view(np.uint32) for x in (a, b))
    filled = np.maximum(1, ((a != EMPTY) | (b != EMPTY)).sum(axis=1))
    jaccard = ((a == b) & (a != EMPTY)).sum(axis=1) / filled
    return pa.array(np.where(equal, 1.0, 2 * jaccard / (1 + jaccard)))


@F.arrow_udf(T.LongType())
def shared_start(one: pa.Array, two: pa.Array) -> pa.Array:
    """Bytes that two whole texts have in common from their start."""
    out = [np.zeros(0, np.int64)]
    for batch in arrays.slices([pa.record_batch([one, two], ["text", "other"])]):
        out.append(common_start(*arrays.text_bytes(batch.column("text")), *arrays.text_bytes(batch.column("other"))))
    return pa.array(np.concatenate(out))
