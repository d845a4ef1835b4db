"""Removing repeated byte strings with suffix arrays.

Texts that may share a string of the given length are found by their anchors, and only
the distinct stretches around shared anchors are sorted. The sort is two-stage: of the
suffixes, those smaller than their successor are sorted directly; one scan over the
buckets of first bytes puts all others in place. Equal strings are then neighbours, and
the common prefixes of neighbours show them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.llm import arrays, passages
from adpulse.session import new_run_dir

LENGTH = 200
GRAM = 24
# No UTF-8 text has this byte.
END = b"\xff"


def _next_true(flags: np.ndarray) -> np.ndarray:
    """For every place the next one, itself included, with a true flag."""
    place = np.where(flags, np.arange(len(flags)), len(flags) - 1)
    return np.minimum.accumulate(place[::-1])[::-1]


def sorted_suffixes(text: bytes, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted suffixes in the order of their first ``depth`` bytes. ``text`` ends in
    END, and no wanted suffix starts at one."""
    data = np.frombuffer(text, np.uint8)
    steps = np.append(np.diff(data.astype(np.int16)), -1)
    rises = steps[_next_true(steps != 0)] > 0
    # A falling suffix is placed by way of its successors up to the next rising one.
    after = np.zeros(len(data) + 1, np.int64)
    falling = np.flatnonzero(wanted & ~rises)
    np.add.at(after, falling, 1)
    np.add.at(after, _next_true(rises)[falling] + 1, -1)
    needed = wanted | (np.cumsum(after[:-1]) > 0)

    direct = sorted(np.flatnonzero(needed & rises).tolist(), key=lambda i: text[i:i + depth])
    buckets: list[tuple[list[int], list[int]]] = [([], []) for _ in range(256)]
    for i in direct:
        buckets[text[i]][1].append(i)
    placed = (needed & ~rises).tobytes()
    for induced, given in buckets:
        for part in (induced, given):
            for i in part:
                if placed[i - 1]:
                    buckets[text[i - 1]][0].append(i - 1)
    order = np.array([i for both in buckets for part in both for i in part], np.int64)
    return order[wanted[order]]


def same_prefix(text: bytes, one: np.ndarray, two: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at each pair of places share ``length`` bytes or more."""
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    left = np.arange(len(one))
    for at in [*range(0, length - 7, 8), length - 8]:
        left = left[eights[one[left] + at] == eights[two[left] + at]]
    same = np.zeros(len(one), bool)
    same[left] = True
    return same


def may_repeat(text: bytes, wanted: np.ndarray, length: int) -> np.ndarray:
    """The wanted suffixes without those whose first ``length`` bytes begin or end like no
    other's: a string occurs twice only if both of its ends do."""
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    starts = np.flatnonzero(wanted)
    ends = arrays.mix(eights[starts] + arrays.mix(eights[starts + length - 8]))
    slots = (ends >> np.uint64(64 - max(1, 4 * len(starts)).bit_length())).astype(np.int64)
    left = np.zeros(len(wanted), bool)
    left[starts[np.bincount(slots)[slots] > 1]] = True
    return left


def repeated_starts(pieces: list[bytes], sizes: list[int], length: int) -> list[np.ndarray]:
    """For each piece, which of its first ``sizes`` strings of ``length`` bytes start
    anywhere else in the pieces as well."""
    text = END.join(pieces) + END
    offsets = np.cumsum([0, *(len(p) + 1 for p in pieces)])[:-1]
    wanted = np.zeros(len(text), bool)
    for offset, size in zip(offsets.tolist(), sizes):
        wanted[offset:offset + size] = True
    order = sorted_suffixes(text, may_repeat(text, wanted, length), length)
    same = same_prefix(text, order[:-1], order[1:], length)
    found = np.zeros(len(text), bool)
    found[order[:-1][same]] = True
    found[order[1:][same]] = True
    return [found[offset:offset + size] for offset, size in zip(offsets.tolist(), sizes)]


def _bytes_as_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return arrays.byte_values()[data], offsets


def _decide(length: int):
    def decide(table: pa.Table) -> list[np.ndarray]:
        anchor = table.column("anchor").to_numpy()
        n, copies = table.column("n").to_pylist(), table.column("copies").to_numpy()
        alone = np.r_[True, anchor[1:] != anchor[:-1]] & np.r_[anchor[1:] != anchor[:-1], True]
        # A run that only has exact copies is repeated from end to end.
        compared = np.flatnonzero(~alone | (copies == 1))
        flags = [np.ones(size, bool) for size in n]
        content = table.column("content").take(pa.array(compared)).to_pylist()
        if len(compared):
            for row, found in zip(compared, repeated_starts(content, [n[i] for i in compared], length)):
                flags[row] = found | (copies[row] > 1)
        return flags

    return decide


@F.arrow_udf(T.StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary"))
def _cut(text: pa.Array, cuts: pa.Array, rows: pa.Array) -> pa.Array:
    out = []
    for row in range(len(text)):
        data = np.frombuffer((text[row].as_py() or "").encode(), np.uint8)
        if cuts[row].is_valid:
            gone = passages.covered(len(data), *passages.cut_marks(cuts, row, rows[row].as_py()))
            out.append((len(data), int(gone.sum()), len(passages.true_ranges(gone)[0]), data[~gone].tobytes()))
        else:
            out.append((len(data), 0, 0, data.tobytes()))
    names, kinds = ["n_bytes", "n_removed", "n_spans", "kept"], [pa.int64()] * 3 + [pa.binary()]
    columns = zip(*out) if out else [[]] * 4
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


@F.arrow_udf(T.StringType())
def whole_characters(kept: pa.Array) -> pa.Array:
    """What was kept of a text as text again, without characters cut in two."""
    return pa.array((b.as_py().decode("utf-8", "ignore") for b in kept), pa.string())


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH, keep: tuple[str, ...] = ()) -> DataFrame:
    """Removes every byte covered by a ``length``-byte string that starts anywhere else,
    in any text; strings are judged on the input, and overlaps count.

    Returns doc_id, the columns named in ``keep``, n_bytes, n_removed, n_spans (maximal removed stretches) and kept
    (the remaining bytes, which may end inside a character), one row for each row of
    ``documents``. A null text counts as empty. Rows with a null id are neither cut nor
    compared. Rows may share an id: each is a text of its own, so a repeated row is cut
    where its text is long enough.
    """
    units = passages.Units(_bytes_as_units, length)
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("row"), *keep)
    judged = texts.where("doc_id IS NOT NULL")
    grams = (GRAM, (GRAM + length) // 2, length)
    anchors, keys = passages.shared_keys(judged, units, grams, new_run_dir(documents.sparkSession, "repeated-strings"))
    marked = judged.join(anchors, "doc_id")

    def content(batch: pa.RecordBatch, _: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        data = arrays.text_bytes(batch.column("text"))[0].tobytes()
        return [data[a:a + n + length - 1] for a, n in zip(starts.tolist(), sizes.tolist())]

    kinds = passages.shared_runs(marked, units, keys, content).where(F.col("anchor") != passages.REPEATED).groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.first("n").alias("n"), F.first("content").alias("content")
    )
    found = passages.compare_runs(kinds, _decide(length))
    runs = passages.shared_runs(marked, units, keys)
    if len(keys.crowded) == len(grams) - 1:
        whole_run = F.array(F.struct(F.lit(0).alias("start"), F.col("n").alias("end")))
        runs = runs.join(found, ["anchor", "digest"], "left").withColumn("ranges", F.when(F.col("anchor") == passages.REPEATED, whole_run).otherwise(F.col("ranges")))
    else:
        runs = runs.join(found, ["anchor", "digest"])
    cuts = passages.ranges_by_document(runs, length)
    # The same rows as above, so that their exchange by doc_id is used again.
    whole = texts.where("doc_id IS NULL").withColumn("cuts", F.lit(None).cast(cuts.schema["cuts"].dataType))
    cut = judged.join(cuts, "doc_id", "left").unionByName(whole)
    return cut.select("doc_id", *keep, _cut("text", "cuts", "row").alias("c")).select("doc_id", *keep, "c.*")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the byte strings that occur more than once."""
    cut = remove_repeated_strings(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
