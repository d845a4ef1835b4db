"""Finding the passages that may occur more than once, without comparing all of them.

A window is ``length`` consecutive units (words or bytes) of one text. Of the shorter
runs of ``gram`` units inside a window, the one with the least hash is its anchor. Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so only a few
anchors per text have to be counted to rule out nearly everything that occurs once.
What is left travels as runs: neighbouring windows with the same anchor. Where a common
line gives very many windows the same anchor, they can be keyed by longer anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm import arrays
from adpulse.sources.tables import materialise


# Runs that are compared at a time.
GROUP_ROWS = 2048
# An anchor that occurs at more places is crowded.
MOST_PLACES = 8192
# The anchor of runs whose windows are all known to be repeated.
REPEATED = 1


@dataclass(frozen=True)
class Units:
    """How a batch of texts is cut into units: hashes of the units, and the n + 1
    offsets of the texts among them."""

    split: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    length: int


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def window_anchors(hashes: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of every window, whether the window lies within one text, and the
    hashes of all grams."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, np.uint64)
    grams = arrays.window_hash(hashes, gram)
    return _slide(grams, length - gram + 1, np.minimum), arrays.within(offsets, length, len(hashes)), grams


def _among(anchors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which anchors are among the chosen ones; neighbours are mostly equal."""
    borders = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    return np.repeat(np.isin(anchors[borders], chosen), np.diff(np.append(borders, len(anchors))))


def _known(anchors: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Which anchors are among those that the rows bring along."""
    return _among(anchors, batch.column("anchors").flatten().to_numpy(zero_copy_only=False).view(np.uint64))


def _anchor_places(least: np.ndarray, grams: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Where the anchors of all windows with one stand; the others have 0 in ``least``."""
    edge = np.zeros(length - gram, np.uint64)
    return np.flatnonzero(_slide(np.concatenate((edge, least, edge)), length - gram + 1, np.maximum) == grams)


@dataclass(frozen=True)
class Keys:
    """Windows are keyed by their anchor of the first length in ``grams``; those whose
    anchor is crowded by that of the next length, and so on. Equal windows have equal keys.
    Keys of the first ``counted`` lengths (None: of all) matter only where documents bring
    them along as shared."""

    grams: tuple[int, ...]
    crowded: tuple[np.ndarray, ...] = ()
    counted: int | None = None

    def levels(self, hashes: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length the keys of its windows, 0 for all others, all grams, and where
        in ``hashes`` they start. Longer anchors are only looked for where a window needs one."""
        at, left = np.arange(len(hashes)), None
        for level, gram in enumerate(self.grams[:len(self.crowded) + 1]):
            least, inside, grams = window_anchors(hashes, offsets, length, gram)
            left = inside if left is None else left
            if not left.any():
                return
            more = left & _among(least, self.crowded[level]) if level < len(self.crowded) else np.zeros(len(left), bool)
            yield gram, np.where(left & ~more, least, 0), grams, at
            if not more.any():
                return
            starts, ends = true_ranges(more)
            near = covered(len(hashes), starts, ends + length - 1)
            hashes, at = hashes[near], at[near]
            left, offsets = more[near[:len(more)]][:len(hashes) - length + 1], np.array([0, len(hashes)])


def _alive(batch: pa.RecordBatch, units: Units, gram: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Unit hashes, text offsets and the windows whose shorter anchor is shared."""
    hashes, offsets = units.split(*arrays.text_bytes(batch.column("text")))
    if gram is None or len(hashes) < units.length:
        return hashes, offsets, None
    return hashes, offsets, _known(window_anchors(hashes, offsets, units.length, gram)[0], batch)


def shared_anchors(documents: DataFrame, units: Units, gram: int, folder: str, shorter: int | None = None) -> tuple[DataFrame, DataFrame]:
    """doc_id and anchors: those of its anchors that occur at more than one place in
    all of ``documents``; and those anchors with their counts. With ``shorter``, documents bring the anchors of that length,
    and only windows that have one of them are looked at.

    The repeated anchors are written under ``folder``. Read back, they are dealt out anew
    for the join, so that adaptive execution can split an anchor that a large part of all
    documents have.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            hashes, offsets, alive = _alive(batch, units, shorter)
            least, inside, grams = window_anchors(hashes, offsets, units.length, gram)
            if not len(least):
                continue
            least = np.where(inside if alive is None else inside & alive, least, 0)
            chosen = _anchor_places(least, grams, units.length, gram)
            text = np.searchsorted(offsets, chosen, side="right") - 1
            yield pa.record_batch([pa.array(grams[chosen].view(np.int64)), batch.column("doc_id").take(pa.array(text))], ["anchor", "doc_id"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    places = documents.mapInArrow(anchors, f"anchor long, doc_id {kind}")
    repeated = materialise(places.groupBy("anchor").count().where("count > 1"), folder)
    # A text's anchors are at most as many as its units.
    return places.join(repeated.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), repeated


def crowded_anchors(counted: DataFrame) -> np.ndarray:
    """The anchors with more than MOST_PLACES places: one number for so many at most."""
    rows = counted.where(F.col("count") > MOST_PLACES).select("anchor").collect()
    return np.array([r["anchor"] for r in rows], np.int64).view(np.uint64)


def shared_keys(documents: DataFrame, units: Units, grams: tuple[int, ...], folder: str) -> tuple[DataFrame, Keys]:
    """doc_id and anchors: those of its keys that occur at more than one place in all of
    ``documents``; and how the windows are keyed. The last of ``grams`` is the length of
    a window, so what is still crowded there is repeated and needs no comparison."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def places(keys: Keys, wanted: int) -> DataFrame:
        def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slices(batches):
                hashes, offsets = units.split(*arrays.text_bytes(batch.column("text")))
                for gram, least, all_grams, at in keys.levels(hashes, offsets, units.length):
                    if gram == wanted:
                        chosen = _anchor_places(least, all_grams, units.length, gram)
                        text = np.searchsorted(offsets, at[chosen], side="right") - 1
                        yield pa.record_batch([pa.array(all_grams[chosen].view(np.int64)), batch.column("doc_id").take(pa.array(text))], ["anchor", "doc_id"])

        return documents.mapInArrow(anchors, f"anchor long, doc_id {kind}")

    keys, levels = Keys(grams), []
    for gram in grams:
        # Written once, so that the texts are not hashed again to find each one's shared keys.
        found = materialise(places(keys, gram), folder)
        counted = materialise(found.groupBy("anchor").count().where("count > 1"), folder)
        crowded = crowded_anchors(counted) if gram < units.length else []
        if not len(crowded):
            levels.append((found, counted))
            break
        keys = Keys(grams, (*keys.crowded, crowded))
        # As few as the numbers in ``crowded``.
        common = F.broadcast(counted.where(F.col("count") > MOST_PLACES))
        levels.append((found.join(common, "anchor", "left_anti"), counted))
    found, repeated = (reduce(DataFrame.union, tables) for tables in zip(*levels))
    return found.join(repeated.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), keys


def shared_runs(documents: DataFrame, units: Units, keys: Keys, content: Callable[..., list[bytes]] | None = None) -> DataFrame:
    """Runs of windows with a shared key: anchor, digest (equal for equal runs), doc_id,
    row, start and n (first window and number of windows), content.

    ``documents`` bring their shared anchors, and in ``row`` a number that tells texts
    with the same id apart. ``content`` gets the batch, the unit
    hashes and the runs' starts and sizes, and says what is needed to compare runs;
    without it that column is null. Where whole windows are the keys, the anchor is
    REPEATED.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            hashes, offsets = units.split(*arrays.text_bytes(batch.column("text")))
            least = np.zeros(max(0, len(hashes) - units.length + 1), np.uint64)
            for gram, own, _, at in keys.levels(hashes, offsets, units.length):
                if gram in keys.grams[:keys.counted]:
                    own = np.where((own > 0) & _known(own, batch), own, 0)
                keyed = np.flatnonzero(own)
                least[at[keyed]] = own[keyed] if gram < units.length else REPEATED
            if not least.any():
                continue
            first = np.r_[True, least[1:] != least[:-1]]
            first[offsets[offsets < len(least)]] = True
            borders = np.flatnonzero(first)
            sizes = np.diff(np.append(borders, len(least)))
            starts, sizes = borders[least[borders] > 0], sizes[least[borders] > 0]
            text = pa.array(np.searchsorted(offsets, starts, side="right") - 1)
            digest = arrays.span_hash(arrays.prefix_hash(hashes), starts, starts + sizes + units.length - 1)
            yield pa.record_batch(
                [
                    pa.array(least[starts].view(np.int64)),
                    pa.array(digest.view(np.int64)),
                    batch.column("doc_id").take(text),
                    batch.column("row").take(text),
                    pa.array((starts - offsets[text.to_numpy()]).astype(np.int32)),
                    pa.array(sizes.astype(np.int32)),
                    pa.array(content(batch, hashes, starts, sizes), pa.binary()) if content else pa.nulls(len(starts), pa.binary()),
                ],
                ["anchor", "digest", "doc_id", "row", "start", "n", "content"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(runs, f"anchor long, digest long, doc_id {kind}, row long, start int, n int, content binary")


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted batches regrouped into tables of about ``GROUP_ROWS`` rows, so that no
    value of ``key`` is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        borders = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if len(borders):
            near = borders[np.searchsorted(borders, np.arange(GROUP_ROWS, borders[-1], GROUP_ROWS))]
            start = 0
            for cut in np.unique(np.append(near, borders[-1])).tolist():
                yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
                held, start = [], cut
            batch = batch.slice(start)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
    arrays.return_memory()


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` units lie in any of the ranges."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def true_ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal stretches of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def compare_runs(kinds: DataFrame, decide: Callable[[pa.Table], list[np.ndarray]]) -> DataFrame:
    """anchor, digest and ranges (start, end) of the windows that ``decide`` picks in
    each distinct run. It gets whole families: all runs of an anchor together."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            picked = [[{"start": int(a), "end": int(b)} for a, b in zip(*true_ranges(flags))] for flags in decide(table)]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [table.column("anchor"), table.column("digest"), pa.chunked_array([pa.array(picked, kind)])]
            yield from pa.table(columns, ["anchor", "digest", "ranges"]).combine_chunks().to_batches()

    families = kinds.repartition("anchor").sortWithinPartitions("anchor")
    return families.mapInArrow(ranges, "anchor long, digest long, ranges array<struct<start: int, end: int>>").where("size(ranges) > 0")


def ranges_by_document(runs: DataFrame, length: int) -> DataFrame:
    """doc_id and cuts: the units that the picked windows of each text cover, with the
    text's ``row``. ``runs`` has doc_id, row, start and ranges."""
    cut = F.struct((F.col("start") + F.col("r.start")).alias("start"), (F.col("start") + F.col("r.end") + length - 1).alias("end"), "row")
    return (
        runs.select("doc_id", "row", "start", F.explode("ranges").alias("r"))
        .select("doc_id", cut.alias("cut"))
        .groupBy("doc_id")
        .agg(F.collect_list("cut").alias("cuts"))
    )


def cut_marks(cuts: pa.Array, place: int, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the cuts at one place that belong to the text ``row``; others
    belong to texts with the same id."""
    own = cuts.slice(place, 1).flatten()
    start, end, rows = (own.field(f).to_numpy(zero_copy_only=False) for f in ("start", "end", "row"))
    return start[rows == row], end[rows == row]
