"""Removing word passages that already stood earlier, by level-wise doubling.

Windows of 5 words are counted first. Only those that occur more than once are extended
to 10 words and counted again, and what is still repeated is extended to 20. Most text
drops out at the first level, so few long windows are ever compared. Around 10 words that
very many texts share, windows are compared by the longer runs of words they have in
common. Where very many texts share those too, Spark itself finds the first place of every
window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.llm import arrays, passages
from adpulse.session import new_run_dir
from adpulse.sources.tables import materialise

LEVELS = (5, 10, 20)
IN_WORD = arrays.separated_by(arrays.WHITE_SPACE)


def _words_as_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, word_offsets = arrays.word_spans(data, offsets, IN_WORD)
    return arrays.span_hash(arrays.prefix_hash(arrays.byte_values()[data]), starts, ends), word_offsets


def _decide(table: pa.Table) -> list[np.ndarray]:
    """Windows of each run's first copy that stand earlier in another run."""
    hashes = [np.frombuffer(c, np.uint64) for c in table.column("content").to_pylist()]
    sizes = np.array([len(h) for h in hashes])
    home = table.column("home").combine_chunks()
    document = np.repeat(home.field("doc_id").to_numpy(zero_copy_only=False), sizes)
    first = np.cumsum(sizes) - sizes
    row = np.repeat(home.field("row").to_numpy(zero_copy_only=False), sizes)
    place = np.repeat(home.field("start").to_numpy(zero_copy_only=False) - first, sizes) + np.arange(sizes.sum())
    joined = np.concatenate(hashes)
    order = np.lexsort((place, row, document, joined))
    earlier = np.zeros(len(joined), bool)
    earlier[order[1:]] = joined[order[1:]] == joined[order[:-1]]
    return np.split(earlier, first[1:])


def _later_windows(kinds: DataFrame) -> DataFrame:
    """The same as ``_decide`` finds, as anchor, digest and ranges, with every window of the
    distinct runs as a row of its own, so that no task needs a whole family."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = np.frombuffer(batch.column("content")[row].as_py(), np.int64)
                same = pa.array(np.full(len(found), row))
                own = [batch.column(c).take(same) for c in ("anchor", "digest", "doc_id", "row")]
                nth = np.arange(len(found), dtype=np.int32)
                yield pa.record_batch([*own, pa.array(nth + np.int32(batch.column("start")[row].as_py())), pa.array(nth), pa.array(found)], ["anchor", "digest", "doc_id", "row", "start", "nth", "window"])

    rows = kinds.select("anchor", "digest", "home.*", "content")
    kind = rows.schema["doc_id"].dataType.simpleString()
    places = rows.mapInArrow(windows, f"anchor long, digest long, doc_id {kind}, row long, start int, nth int, window long")
    # Each window's first place says in which run it stands; all others are later ones.
    first = places.groupBy("window").agg(F.min(F.struct("doc_id", "row", "start", "anchor", "digest", "nth")).alias("at"))
    firsts = first.groupBy("at.anchor", "at.digest").agg(F.collect_list("at.nth").alias("firsts"))
    every = F.sequence(F.lit(0), (F.octet_length("content") / 8).cast("int") - 1)
    later = F.array_except(every, F.coalesce("firsts", F.array().cast("array<int>")))
    ranges = F.transform(later, lambda i: F.struct(i.alias("start"), (i + 1).alias("end")))
    return kinds.join(firsts, ["anchor", "digest"], "left").select("anchor", "digest", ranges.alias("ranges"))


@F.arrow_udf(T.StructType().add("n_words", "long").add("n_removed", "long").add("kept", "string"))
def _cut(text: pa.Array, cuts: pa.Array, rows: pa.Array) -> pa.Array:
    n_words, n_removed, kept = [], [], []
    for row in range(len(text)):
        words = (text[row].as_py() or "").encode().split()
        n_words.append(len(words))
        gone = passages.covered(len(words), *passages.cut_marks(cuts, row, rows[row].as_py())) if cuts[row].is_valid else np.zeros(0, bool)
        n_removed.append(int(gone.sum()))
        kept.append(b" ".join(w for w, g in zip(words, gone) if not g) if len(gone) else b" ".join(words))
    columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept"])


def remove_earlier_passages(documents: DataFrame, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """Removes every word covered by a window of ``levels[-1]`` words that also starts
    earlier: in a document with a smaller id, or before in the same one. Windows are
    judged on the input. Words end at ASCII white space and are compared unchanged.

    Each level is twice the one before. Returns doc_id, n_words, n_removed and kept (the
    remaining words, joined by single spaces), one row for each row of ``documents``. A
    null text has no words. ``doc_id`` is a number; rows with a null id are neither cut
    nor compared. Rows that share an id but not the text are different documents, in an
    arbitrary but fixed order; repeated rows are one document and get the same result.
    """
    units = passages.Units(_words_as_units, levels[-1])
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("row"))
    judged = texts.where("doc_id IS NOT NULL")
    marked, shorter, folder = judged, None, new_run_dir(documents.sparkSession, "earlier-passages")
    for level in levels[:-1]:
        anchors, counted = passages.shared_anchors(marked, units, level, folder, shorter)
        marked, shorter = judged.join(anchors, "doc_id"), level
    keys, place = passages.Keys((shorter,)), F.struct("doc_id", "row", "start")
    common = passages.crowded_anchors(counted)
    if len(common):
        # Nearly a whole window: few different windows have such words in common.
        keys = passages.Keys((shorter, units.length - max(1, units.length // 10)), (common,), counted=1)

    def content(_: pa.RecordBatch, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        windows = arrays.window_hash(hashes, units.length)
        return [windows[a:a + n].tobytes() for a, n in zip(starts.tolist(), sizes.tolist())]

    kinds = passages.shared_runs(marked, units, keys, content).groupBy("anchor", "digest").agg(
        F.min(place).alias("home"), F.first("content").alias("content")
    )
    crowded = []
    if len(common):
        kinds = materialise(kinds, folder)
        crowded = passages.crowded_anchors(kinds.groupBy("anchor").count())
    if len(crowded):
        chosen = F.col("anchor").isin(crowded.view(np.int64).tolist())
        found = passages.compare_runs(kinds.where(~chosen), _decide).union(_later_windows(kinds.where(chosen)))
    else:
        found = passages.compare_runs(kinds, _decide)
    homes = kinds.select("anchor", "digest", "home")
    runs = passages.shared_runs(marked, units, keys).join(homes, ["anchor", "digest"]).join(found, ["anchor", "digest"], "left")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n").alias("end")))
    later = runs.select("doc_id", "row", "start", F.when(place == F.col("home"), F.col("ranges")).otherwise(whole).alias("ranges"))
    cuts = passages.ranges_by_document(later, units.length)
    # The same rows as above, so that their exchange by doc_id is used again.
    unjudged = texts.where("doc_id IS NULL").withColumn("cuts", F.lit(None).cast(cuts.schema["cuts"].dataType))
    cut = judged.join(cuts, "doc_id", "left").unionByName(unjudged)
    return cut.select("doc_id", _cut("text", "cuts", "row").alias("c")).select("doc_id", "c.*")


def documents_without_earlier_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 20-word passages that already stood earlier."""
    cut = remove_earlier_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
