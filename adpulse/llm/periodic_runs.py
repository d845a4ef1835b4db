"""Stretches of text that repeat themselves with a fixed period, and texts without them.

A run has period q when words q apart are identical. Periods are searched by octaves, P to
2P - 1 words each. For each octave a text is cut into overlapping tiles, one around every
P-th word (its boundary). A long enough run holds a boundary from which P words come again
one period later, so all other tiles are dropped at once. The rest are solved on their
own: the Z-function of the words from the boundary on says for every period how far the
repetition goes on, and that of the words before it, read backwards, how far it reaches
back. Neighbouring tiles then hold fragments of the same run, which meet by document and
period and are stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.llm import arrays

# A run has at least this many words, and repeats its period at least so often.
LEAST_WORDS = 24
LEAST_TIMES = 3
# The first octave takes all shorter periods as well: LEAST_WORDS words of any of them
# hold two boundaries.
FIRST_OCTAVE = 8
# Tiles that leave a task's Python worker at a time.
TILE_BYTES = 1 << 22
IN_WORD = arrays.separated_by(arrays.WHITE_SPACE)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the word offsets of the texts."""
    data, offsets = arrays.text_bytes(column)
    starts, ends, word_offsets = arrays.word_spans(data, offsets, IN_WORD)
    return arrays.span_hash(arrays.prefix_hash(arrays.byte_values()[data]), starts, ends), word_offsets


def boundaries(hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each octave P the boundaries whose next P words come again one period later in
    the same text, and the number of that text."""
    octave, longest = FIRST_OCTAVE, int(np.diff(offsets).max(initial=0))
    prefix, down = arrays.prefix_hash(hashes), arrays.powers(len(hashes) + 1)[1]
    while octave == FIRST_OCTAVE or LEAST_TIMES * octave <= longest:
        grams = (prefix[octave:] - prefix[:-octave]) * down[:max(0, len(hashes) + 1 - octave)]
        rows = -(-len(grams) // octave)
        # Zeros fill up the last row; no hash is expected to be 0.
        grams = np.concatenate((grams, np.zeros((rows + 1) * octave - len(grams), np.uint64))).reshape(-1, octave)
        again = (grams[1:] == grams[:-1, :1]).any(axis=1)
        if octave == FIRST_OCTAVE:
            again |= (grams[:-1, 1:] == grams[:-1, :1]).any(axis=1)
        found = np.flatnonzero(again) * octave
        text = np.searchsorted(offsets, found, side="right") - 1
        least = 1 if octave == FIRST_OCTAVE else octave
        inside = found + octave + least <= offsets[text + 1] if len(found) else np.zeros(0, bool)
        yield octave, found[inside], text[inside]
        octave *= 2


@F.arrow_udf(T.BooleanType())
def has_tiles(text: pa.Array) -> pa.Array:
    """Whether a text has any tile to solve; one without has no run."""
    out = []
    for batch in arrays.slices([pa.record_batch([text], ["text"])]):
        tiled = np.zeros(batch.num_rows, bool)
        for _, _, texts in boundaries(*_words(batch.column("text"))):
            tiled[texts] = True
        out.append(pa.array(tiled))
    return pa.concat_arrays(out) if out else pa.array([], pa.bool_())


def explode_tiles(texts: DataFrame) -> DataFrame:
    """The tiles of all texts: doc_id, content, octave, start (first word of the tile),
    boundary (its place in the tile) and words (their hashes)."""

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            hashes, offsets = _words(batch.column("text"))
            for octave, found, text in boundaries(hashes, offsets):
                starts = np.maximum(found - octave, offsets[text])
                ends = np.minimum(found + 4 * octave, offsets[text + 1])
                lot = max(1, TILE_BYTES // (40 * octave))
                for i in range(0, len(found), lot):
                    t, a, b = text[i:i + lot], starts[i:i + lot], ends[i:i + lot]
                    yield pa.record_batch(
                        [
                            batch.column("doc_id").take(pa.array(t)),
                            batch.column("content").take(pa.array(t)),
                            pa.array(np.full(len(t), octave, np.int32)),
                            pa.array(a - offsets[t]),
                            pa.array((found[i:i + lot] - a).astype(np.int32)),
                            pa.array([hashes[x:y].tobytes() for x, y in zip(a.tolist(), b.tolist())], pa.binary()),
                        ],
                        ["doc_id", "content", "octave", "start", "boundary", "words"],
                    )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(tiles, f"doc_id {kind}, content long, octave int, start long, boundary int, words binary")


def z_function(words: list[int]) -> list[int]:
    """For every place, how many words from there on equal those at the beginning."""
    n = len(words)
    z, left, right = [n] + [0] * (n - 1), 0, 0
    for i in range(1, n):
        size = min(right - i, z[i - left]) if i < right else 0
        while i + size < n and words[size] == words[i + size]:
            size += 1
        z[i] = size
        if i + size > right:
            left, right = i, i + size
    return z


@lru_cache(maxsize=1 << 16)
def largest_parts(period: int) -> tuple[int, ...]:
    """The period divided by each of its prime factors."""
    factors, left, factor = [], period, 2
    while left > 1:
        if factor * factor > left:
            factor = left
        if left % factor == 0:
            factors.append(period // factor)
            while left % factor == 0:
                left //= factor
        factor += 1
    return tuple(factors)


def solve_tile(words: list[int], boundary: int, octave: int) -> list[tuple[int, int, int]]:
    """Fragments in one tile: period, and the first and the end of the words around the
    boundary that come again one period later. Forward they end after two octaves and
    backward after one, where the next tile goes on. Multiples of a shorter period are
    left out."""
    ahead = z_function(words[boundary:])
    least = 1 if octave == FIRST_OCTAVE else octave
    periods = [
        p for p in range(least, min(2 * octave, len(ahead)))
        if ahead[p] >= octave and not any(ahead[part] >= p - part for part in largest_parts(p))
    ]
    if not periods:
        return []
    before = words[:boundary][::-1]
    # None equals no word, so no match runs on past the boundary.
    behind = z_function([*before, None, *words[:boundary + 2 * octave][::-1]])
    last = len(before) + min(len(words), boundary + 2 * octave)
    return [(p, boundary - behind[last - boundary - p + 1], boundary + min(ahead[p], 2 * octave)) for p in periods]


def solve_tiles(tiles: DataFrame) -> DataFrame:
    """doc_id, content, period, start and end of all fragments."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, fragments = [], []
            columns = (batch.column(c).to_pylist() for c in ("words", "boundary", "octave", "start"))
            for i, (words, boundary, octave, start) in enumerate(zip(*columns)):
                for period, a, b in solve_tile(np.frombuffer(words, np.uint64).tolist(), boundary, octave):
                    places.append(i)
                    fragments.append((period, start + a, start + b))
            own = [batch.column(c).take(pa.array(places, pa.int64())) for c in ("doc_id", "content")]
            numbers = np.array(fragments, np.int64).reshape(-1, 3)
            yield pa.record_batch([*own, *(pa.array(numbers[:, i]) for i in range(3))], ["doc_id", "content", "period", "start", "end"])

    kind = tiles.schema["doc_id"].dataType.simpleString()
    return tiles.mapInArrow(solve, f"doc_id {kind}, content long, period long, start long, end long")


def stitch(fragments: DataFrame) -> DataFrame:
    """doc_id, content and runs (start, period, length; sorted) of every text with runs."""
    key = ["doc_id", "content", "period"]
    along = Window.partitionBy(*key).orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    opens = fragments.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    numbered = opens.withColumn("run", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(*key, "run").agg(F.min("start").alias("start"), (F.max("end") + F.col("period") - F.min("start")).alias("length"))
    long_enough = runs.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_TIMES * F.col("period")))
    return long_enough.groupBy("doc_id", "content").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


@F.arrow_udf(T.StringType())
def first_periods_only(text: pa.Array, runs: pa.Array) -> pa.Array:
    """The words of each text, joined by single spaces, without those that a run holds
    after its first period."""
    out = []
    for row in range(len(text)):
        words = (text[row].as_py() or "").encode().split()
        if runs[row].is_valid:
            own = runs.slice(row, 1).flatten()
            start, period, length = (own.field(c).to_numpy(zero_copy_only=False) for c in ("start", "period", "length"))
            change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
            words = [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]
        out.append(b" ".join(words).decode())
    return pa.array(out, pa.string())


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Finds every run of words with a smallest period q, at least LEAST_TIMES * q and
    LEAST_WORDS words long, that neither neighbouring word extends, and removes all of it
    but the first period.

    Returns doc_id, runs (start: word number from 0, period, length; by start, then period)
    and collapsed (the remaining words, joined by single spaces), one row for each row of
    ``documents``. Words end at ASCII white space and are compared unchanged. A null text
    has no words. Ids may be null or repeat; other columns are ignored. Only texts that may
    hold a run are shuffled.
    """
    texts = documents.select("doc_id", "text")
    busy = texts.where(has_tiles("text")).withColumn("content", F.xxhash64("text"))
    found = stitch(solve_tiles(explode_tiles(texts.withColumn("content", F.xxhash64("text")))))
    found = found.withColumnsRenamed({"doc_id": "id", "content": "same"})
    joined = busy.join(found, busy["doc_id"].eqNullSafe(found["id"]) & (busy["content"] == found["same"]), "left").select("doc_id", "text", "runs")
    calm = texts.where(~has_tiles("text")).withColumn("runs", F.lit(None).cast(joined.schema["runs"].dataType))
    return joined.union(calm).select("doc_id", F.coalesce("runs", F.array()).alias("runs"), first_periods_only("text", "runs").alias("collapsed"))
