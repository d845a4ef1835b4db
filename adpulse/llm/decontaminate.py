"""Finding benchmark items inside training documents.

Each document is read through windows as long as the items. A window's SimHash is
looked up in a multi-index: the fingerprint is cut into blocks, and two fingerprints
within the search radius must be close in at least one block. Whatever the index returns
is compared exactly, on the bags of five-word shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import arrays

SHINGLE = 5
SIMILAR = 0.8
# Bits of 64 in which fingerprints may differ. Of pairs with a similarity of 0.8, whose
# fingerprints differ in 10 bits on average, fewer than one in 10,000 differ in more.
RADIUS = 23
BLOCKS = 8
# Items are searched for in lots of about this many bytes, each sent to the executors.
LOT_BYTES = 4_000_000
FILTER_BITS = 20
# Windows of a text whose fingerprints are made at a time, and pairs of a window and an
# item that are looked at together. They bound the memory for texts and items of any length.
TILE, PAIRS = 1 << 16, 1 << 22
IN_WORD = arrays.letters_and_digits()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the texts' word offsets. Words are letters and digits,
    A-Z as a-z."""
    starts, ends, word_offsets = arrays.word_spans(data, offsets, IN_WORD)
    return arrays.span_hash(arrays.prefix_hash(arrays.byte_values(fold_case=True)[data]), starts, ends), word_offsets


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Prefix sums of the bits of all hashes, so any window's bit counts are one
    subtraction away."""
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    return np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))


def simhash(ones: np.ndarray, total: int) -> np.ndarray:
    """Fingerprints as 8 bytes each: the bits that most of ``total`` shingles have."""
    return np.packbits(2 * ones > total, axis=-1)


def windows_over(places: np.ndarray, width: int, total: int) -> np.ndarray:
    """Starts of all windows of ``width`` among ``total`` shingles that cover a place."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, np.maximum(places - width + 1, 0), 1)
    np.add.at(change, places + 1, -1)
    return np.flatnonzero(np.cumsum(change)[:max(0, total - width + 1)])


class ItemIndex:
    """The items with the same shingle size, ready to be searched for."""

    def __init__(self, shingle: int, items: list[tuple[object, np.ndarray]]):
        self.shingle = shingle
        self.ids = [i for i, _ in items]
        self.sizes = np.array([len(words) for _, words in items])
        grams = [arrays.window_hash(words, shingle) for _, words in items]
        self.bags = [Counter(g.tolist()) for g in grams]
        self.prints = np.stack([simhash(bit_sums(g)[-1], len(g)) for g in grams])
        self.shingles = np.concatenate(grams)
        self.owners = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        order = np.argsort(self.shingles, kind="stable")
        self.shingles, self.owners = self.shingles[order], self.owners[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.shingles >> np.uint64(64 - FILTER_BITS)] = True
        # near[block][value]: the items whose own block is within the block's share of
        # the radius. By the pigeonhole principle no fingerprint within it is missed.
        distance = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None, None] ^ self.prints)
        near = (distance <= RADIUS // BLOCKS).transpose(2, 0, 1)
        self.of_size = {size: np.flatnonzero(self.sizes == size) for size in np.unique(self.sizes).tolist()}
        self.near = {size: near[:, :, own] for size, own in self.of_size.items()}

    def items_in(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and items of all shingles that some item has."""
        places = np.flatnonzero(self.maybe[grams >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.shingles, grams[places], side) for side in ("left", "right"))
        count = high - low
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(places, count), self.owners[np.repeat(low, count) + nth]

    def within_radius(self, size: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints and items of ``size`` words that differ in ``RADIUS`` bits at most."""
        own, near = self.of_size[size], self.near[size]
        found = []
        step = max(1, PAIRS // len(own))
        for low in range(0, len(prints), step):
            some = prints[low:low + step]
            close = np.zeros((len(some), len(own)), bool)
            for block in range(BLOCKS):
                close |= near[block][some[:, block]]
            window, item = np.nonzero(close)
            hit = np.bitwise_count(some[window] ^ self.prints[own[item]]).sum(axis=1) <= RADIUS
            found.append((window[hit] + low, own[item[hit]]))
        return tuple(np.concatenate(part) for part in zip(*found))

    def search(self, grams: np.ndarray, places: np.ndarray, items: np.ndarray, similar: float) -> Iterator[tuple[int, int, float]]:
        """Best window of every item found in one text: item, first word, similarity.
        Windows without any shingle of an item of their size can't be similar to one."""
        starts = {}
        for size in np.unique(self.sizes[items]).tolist():
            starts[size] = windows_over(places[self.sizes[items] == size], size - self.shingle + 1, len(grams))
        best: dict[int, tuple[float, int]] = {}
        for tile in range(0, len(grams), TILE):
            here = {size: s[slice(*np.searchsorted(s, (tile, tile + TILE)))] for size, s in starts.items()}
            here = {size: s for size, s in here.items() if len(s)}
            if not here:
                continue
            sums = bit_sums(grams[tile:tile + TILE + max(here)])
            for size, own in here.items():
                width = size - self.shingle + 1
                prints = simhash(sums[own - tile + width] - sums[own - tile], width)
                for w, i in zip(*(found.tolist() for found in self.within_radius(size, prints))):
                    start = int(own[w])
                    common = (Counter(grams[start:start + width].tolist()) & self.bags[i]).total()
                    best[i] = max(best.get(i, (0.0, 0)), (common / (2 * width - common), -start))
        for i, (similarity, start) in best.items():
            if similarity >= similar:
                yield i, -start, similarity


def build_indexes(items: list[tuple[object, str | None]]) -> list[ItemIndex]:
    """One index for items of five words and more, and one for each shorter size."""
    by_shingle: dict[int, list] = {}
    for item, text in items:
        words, _ = word_hashes(*arrays.text_bytes(pa.array([text], pa.large_string())))
        if len(words):
            by_shingle.setdefault(min(SHINGLE, len(words)), []).append((item, words))
    return [ItemIndex(shingle, own) for shingle, own in sorted(by_shingle.items())]


def find_items(spark: SparkSession, documents: DataFrame, items: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """doc_id, item_id, start, n_words and similarity of every item found in a document:
    its most similar window (the first of equals), if that reaches ``similar``.

    ``items`` has item_id and text. Items and texts without words match nothing; an item
    of fewer than five words must occur as it is. Case and punctuation don't count.
    Repeated rows are found each by itself.
    """
    items = items.select("item_id", "text").where("text <> ''")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lots = 1 + size // LOT_BYTES
    kinds = [f.dataType.simpleString() for f in (documents.schema["doc_id"], items.schema["item_id"])]
    schema = "doc_id {}, item_id {}, start long, n_words long, similarity double".format(*kinds)
    texts, found = documents.select("doc_id", "text"), None
    for lot in range(lots):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(lots)) == lot).collect()
        indexes = spark.sparkContext.broadcast(build_indexes([tuple(r) for r in own]))

        def search(batches: Iterator[pa.RecordBatch], indexes=indexes) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slices(batches):
                words, offsets = word_hashes(*arrays.text_bytes(batch.column("text")))
                rows = []
                for index in indexes.value:
                    grams = arrays.window_hash(words, index.shingle)
                    places, items = index.items_in(grams)
                    inside = arrays.within(offsets, index.shingle, len(words))[places]
                    places, items = places[inside], items[inside]
                    text = np.searchsorted(offsets, places, side="right") - 1
                    for row in np.unique(text).tolist():
                        first, last = offsets[row], offsets[row + 1] - index.shingle + 1
                        here = text == row
                        for i, start, similarity in index.search(grams[first:last], places[here] - first, items[here], similar):
                            rows.append((row, index.ids[i], start, int(index.sizes[i]), similarity))
                if rows:
                    row, *columns = zip(*rows)
                    yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), *map(pa.array, columns)], ["doc_id", "item_id", "start", "n_words", "similarity"])

        part = texts.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_items(spark, spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
