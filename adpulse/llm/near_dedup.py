"""Near-duplicate documents by BagMinHash.

A document is a bag of five-word shingles. Every unit of a shingle's count is a Poisson
process of hashed points in time, and each point falls to one of the signature's parts;
a part keeps its earliest point. Two bags agree in a part with the probability of their
weighted Jaccard similarity. The counts are cut into intervals 0-1, 1-2, 2-4, 4-8, ...
with one process each, so a shingle that occurs a million times costs twenty processes.

Documents that agree in a whole band of parts meet in a bucket. There they are compared
with the bucket's best connected document first, on all shingles, and the links found are
joined into groups. Documents that met the same one and are still in different groups are
then compared with each other, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import arrays
from adpulse.llm.links import connected
from adpulse.session import new_run_dir
from adpulse.sources.tables import materialise

SHINGLE = 5
SIMILAR = 0.8
# At 0.8, all but one in 3,000 pairs share a band; at 0.9, all but one in 10 million.
BANDS, ROWS = 20, 5
# Documents and shingles on each side of a block, about.
BLOCK, BLOCK_SHINGLES = 256, 1 << 18
IN_WORD = arrays.letters_and_digits()
GOLDEN = 0x9E3779B97F4A7C15


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the texts that they are from. Words are letters and
    digits, A-Z as a-z. A text of one to four words is one shingle."""
    starts, ends, word_offsets = arrays.word_spans(data, offsets, IN_WORD)
    words = arrays.span_hash(arrays.prefix_hash(arrays.byte_values(fold_case=True)[data]), starts, ends)
    sizes = np.diff(word_offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.flatnonzero(arrays.within(word_offsets, SHINGLE, len(words)))
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    brief = arrays.span_hash(arrays.prefix_hash(words), word_offsets[short], word_offsets[short + 1])
    return np.concatenate((arrays.window_hash(words, SHINGLE)[inside], brief)), np.concatenate((text[inside], short))


def bags(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in order of text and hash: text, hash, count."""
    hashes, text = shingles(data, offsets)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][:len(hashes)])
    return text[first], hashes[first], np.diff(np.append(first, len(hashes)))


def signatures(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n_texts: int) -> np.ndarray:
    """Earliest point of each part, for every text; infinite for a text without words."""
    parts = BANDS * ROWS
    out = np.full((n_texts, parts), np.inf)
    process = [(text, hashes, counts, 0, 1)]
    low = 1
    while (more := counts > low).any():
        process.append((text[more], arrays.mix(hashes[more] + np.uint64(low)), counts[more], low, low))
        low *= 2
    owner = np.concatenate([p[0] for p in process])
    state = np.concatenate([p[1] for p in process])
    room = np.concatenate([(p[2] - p[3]) / p[4] for p in process])  # share of the interval that the count fills
    width = np.concatenate([np.full(len(p[0]), float(p[4])) for p in process])
    time = np.zeros(len(owner))
    while len(owner):
        state = arrays.mix(state + np.uint64(GOLDEN))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / width
        mark = arrays.mix(state ^ np.uint64(GOLDEN))
        counted = (mark >> np.uint64(32)) / 2.0 ** 32 < room
        part = (mark % np.uint64(parts)).astype(np.int64)
        np.minimum.at(out.reshape(-1), (owner * parts + part)[counted], time[counted])
        alive = time < out.max(axis=1)[owner]
        owner, state, room, width, time = owner[alive], state[alive], room[alive], width[alive], time[alive]
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each text's whole bag, its size, and the hashes of its signature's bands."""
    for batch in arrays.slices(batches):
        text, hashes, counts = bags(*arrays.text_bytes(batch.column("text")))
        present = np.unique(text)
        if not len(present):
            continue
        text = np.searchsorted(present, text)
        start = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        content = np.add.reduceat(arrays.mix(hashes + counts.astype(np.uint64)), start)
        size = np.add.reduceat(counts, start)
        points = signatures(text, hashes, counts, len(present)).view(np.uint64).reshape(-1, BANDS, ROWS)
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), points.shape[:2])
        for row in range(ROWS):
            band = arrays.mix(band + points[:, :, row])
        bands = pa.ListArray.from_arrays(np.arange(0, band.size + 1, BANDS, dtype=np.int32), pa.array(band.reshape(-1).view(np.int64)))
        yield pa.record_batch([batch.column("doc_id").take(pa.array(present)), pa.array(content.view(np.int64)), pa.array(size), bands], ["doc_id", "content", "size", "bands"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted Jaccard similarity of the two texts in each row."""
    for batch in arrays.slices(batches):
        n = batch.num_rows
        both = pa.concat_arrays([batch.column("text").cast(pa.large_string()), batch.column("leader_text").cast(pa.large_string())])
        text, hashes, counts = bags(*arrays.text_bytes(both))
        pair = text % n
        order = np.lexsort((hashes, pair))
        pair, hashes, counts = pair[order], hashes[order], counts[order]
        met = np.flatnonzero((pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1]))
        common = np.bincount(pair[met], np.minimum(counts[met], counts[met + 1]), n)
        similarity = common / np.maximum(1, np.bincount(pair, counts, n) - common)
        yield pa.record_batch([batch.column("doc_id"), batch.column("leader"), pa.array(similarity)], ["doc_id", "leader", "similarity"])


def _block_links(similar: float) -> Callable[[pa.Table], pa.Table]:
    def links(table: pa.Table) -> pa.Table:
        """Links between the groups of one block, as few as join them."""
        parts, before = [], 0
        for batch in arrays.slices(table.select(["text"]).combine_chunks().to_batches()):
            text, hashes, counts = bags(*arrays.text_bytes(batch.column("text")))
            parts.append((text + before, hashes, counts))
            before += batch.num_rows
        text, hashes, counts = (np.concatenate(p) for p in zip(*parts))
        kinds, shingle = np.unique(hashes, return_inverse=True)
        starts = np.searchsorted(text, np.arange(before + 1))
        size = np.bincount(text, counts, before)
        group = np.unique(table.column("group_id").to_numpy(), return_inverse=True)[1]
        own, found = np.zeros(len(kinds), counts.dtype), []
        for row in np.flatnonzero(table.column("asks").to_numpy()).tolist():
            mine = slice(starts[row], starts[row + 1])
            own[shingle[mine]] = counts[mine]
            common = np.bincount(text, np.minimum(own[shingle], counts), before)
            own[shingle[mine]] = 0
            near = np.flatnonzero((common >= similar * (size + size[row] - common)) & (group != group[row]))
            joined, first = np.unique(group[near], return_index=True)
            found += [(row, other) for other in near[first].tolist()]
            group[np.isin(group, joined)] = group[row]
        ids = table.column("doc_id")
        one, two = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table([ids.take(pa.array(one)), ids.take(pa.array(two))], ["a", "b"])

    return links


def links_among_followers(pairs: DataFrame, groups: DataFrame, known: DataFrame, similar: float) -> DataFrame:
    """a and b: further links between documents that have a leader in common.

    Two documents of one bucket always have. Those outside the leader's largest group ask
    all others. Both sides are dealt out to blocks, so no task holds a large family.
    """
    met = pairs.join(groups.toDF("doc_id", "group_id"), "doc_id", "left").withColumn("group_id", F.coalesce("group_id", "doc_id"))
    parts = met.groupBy("leader", "group_id").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    families = parts.groupBy("leader").agg(F.max(F.struct("n", "size", "group_id")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK, size / BLOCK_SHINGLES)).cast("int")
    families = families.where("n > main.n").select(
        "leader", F.col("main.group_id").alias("main"), blocks(F.col("n"), F.col("size")).alias("all"), blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("asking")
    )
    place = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    cell = lambda row, column, asks: F.struct(row.alias("row"), column.alias("column"), F.lit(asks).alias("asks"))
    asked = F.transform(F.sequence(F.lit(0), F.col("asking") - 1), lambda i: cell(i, place("all"), False))
    asking = F.transform(F.sequence(F.lit(0), F.col("all") - 1), lambda i: cell(place("asking"), i, True))
    cells = F.when(F.col("group_id") == F.col("main"), asked).otherwise(F.concat(asked, asking))
    dealt = met.join(families, "leader").select("leader", "doc_id", "group_id", F.explode(cells).alias("cell")).select("leader", "doc_id", "group_id", "cell.*")
    kind = known.schema["doc_id"].dataType.simpleString()
    return dealt.join(known, "doc_id").groupBy("leader", "row", "column").applyInArrow(_block_links(similar), f"a {kind}, b {kind}")


def candidate_pairs(signed: DataFrame, folder: str) -> DataFrame:
    """doc_id, size and leader: each document with the best connected one of its buckets,
    that is the one that meets most others over all bands."""
    buckets = signed.select("doc_id", "size", F.explode("bands").alias("band"))
    sizes = buckets.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    met = materialise(buckets.join(sizes, "band"), folder)
    reach = met.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    ranked = met.join(reach, "doc_id").select("band", "doc_id", "reach")
    leaders = ranked.groupBy("band").agg(F.min(F.struct((-F.col("reach")).alias("r"), "doc_id")).alias("best"))
    led = met.join(leaders, "band").select("doc_id", "size", F.col("best.doc_id").alias("leader"))
    return led.where("doc_id <> leader").distinct()


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """doc_id and group_id of every row: documents linked by a shingle similarity of
    ``similar`` or more, directly or through others, have the same group_id, which is the
    least doc_id among them. All others have their own id.

    Null, empty and wordless texts are in no group with others, nor are rows with a null
    id. Exact copies are one text throughout. ``doc_id`` is a number; of rows that share
    one, all get the least group_id that one of them has.
    """
    folder = new_run_dir(spark, "near-duplicates")
    texts = documents.select("doc_id", "text")
    known = texts.where("doc_id IS NOT NULL")
    kind = documents.schema["doc_id"].dataType.simpleString()
    signed = materialise(known.mapInArrow(_sign, f"doc_id {kind}, content long, size long, bands array<long>"), folder)
    distinct = signed.groupBy("content").agg(F.min("doc_id").alias("first"))
    copies = signed.select("doc_id", "content").join(distinct, "content").where("doc_id <> first").select("doc_id", F.col("first").alias("leader"))
    pairs = candidate_pairs(signed.join(distinct, (signed["content"] == distinct["content"]) & (signed["doc_id"] == distinct["first"]), "left_semi"), folder)
    pairs = materialise(pairs, folder)
    leading = known.select(F.col("doc_id").alias("leader"), F.col("text").alias("leader_text"))
    compared = known.join(pairs, "doc_id").join(leading, "leader").select("doc_id", "leader", "text", "leader_text")
    compared = compared.mapInArrow(_compare, f"doc_id {kind}, leader {kind}, similarity double")
    links = compared.where(F.col("similarity") >= similar).select("doc_id", "leader").union(copies)
    groups = connected(materialise(links.toDF("a", "b"), folder), folder)
    more = materialise(links_among_followers(pairs, groups, known, similar), folder)
    if not more.isEmpty():
        groups = connected(groups.toDF("a", "b").union(more), folder)
    return texts.select("doc_id").join(groups.toDF("doc_id", "group_id"), "doc_id", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark, spark.read.parquet(f"{root}/documents.parquet"))
