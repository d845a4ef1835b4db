"""Exact search for the largest inner products.

Vectors are dealt into blocks and tried from the longest to the shortest. Both sides are
turned so that the first few components carry most of every product (the singular vectors
of the whole table). What the rest can add is at most the product of the two remaining
lengths, so most candidates are ruled out by a few components, and as soon as even the
whole lengths can't reach a query's best scores, so are all shorter ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm import vectors

NEAREST = 20
SCALE = 64
QUERY_EVERY = 20
# Turned components that are multiplied before the bound is checked.
LEADING = 16
# The most vectors that one task compares with the queries at a time.
BLOCK_ROWS = 1 << 17
# Longest vectors that give every query a first idea of its scores.
FIRST_TRIED = 1024
CANDIDATES, QUERIES = 0, 1


def singular_vectors(rows: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all rows, by falling weight, as columns."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in vectors.slices(batches):
            part = vectors.matrix(batch.column("vector"), width)
            total += part.T @ part
        yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["place", "product"])

    gram = np.zeros(width * width)
    for place, total in rows.select("vector").mapInArrow(products, "place long, product double").groupBy("place").agg(F.sum("product")).collect():
        gram[place] = total
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


@dataclass
class Block:
    """Vectors by falling length, their turned form and the lengths that are left after
    the leading components."""

    ids: np.ndarray
    whole: np.ndarray
    turned: np.ndarray
    length: np.ndarray
    rest: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, whole: np.ndarray, turn: np.ndarray) -> Block:
        length = np.sqrt((whole * whole).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        whole, turned = whole[order], whole[order] @ turn
        rest = np.sqrt((turned[:, LEADING:] ** 2).sum(axis=1))
        return Block(ids[order], whole, turned[:, :LEADING], length[order], rest)

    def part(self, start: int, stop: int) -> Block:
        return Block(*(getattr(self, f)[start:stop] for f in ("ids", "whole", "turned", "length", "rest")))


def exact_products(queries: np.ndarray, tried: np.ndarray, q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The products of the pairs (q, c); all at once where many of them are wanted."""
    rows = np.unique(q)
    if len(q) * 16 > len(rows) * len(tried):
        return (queries[rows] @ tried.T)[np.searchsorted(rows, q), c]
    lots = range(0, len(q), 1 << 16)
    return np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", queries[q[i:i + (1 << 16)]], tried[c[i:i + (1 << 16)]]) for i in lots)])


def best_of(block: Block, queries: Block, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, candidate id and score of each query's ``k`` best in the block, those
    below ``floor`` left out. Ties go to the smaller id; a query never finds its own id."""
    row, ids, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    floor = floor.copy()
    for start in range(0, len(block.ids), vectors.SLICE_ROWS):
        tried = block.part(start, start + vectors.SLICE_ROWS)
        # Rounding errors stay far below a half, and scores are whole numbers.
        open_ = np.flatnonzero(queries.length * tried.length[0] + 0.5 >= floor)
        if not len(open_):
            break
        most = queries.turned[open_] @ tried.turned.T + queries.rest[open_, None] * tried.rest + 0.5
        q, c = np.nonzero(most >= floor[open_, None])
        q = open_[q]
        exact = exact_products(queries.whole, tried.whole, q, c)
        good = (exact >= floor[q]) & (queries.ids[q] != tried.ids[c])
        row, ids, score = np.append(row, q[good]), np.append(ids, tried.ids[c[good]]), np.append(score, exact[good])
        order = np.lexsort((ids, -score, row))
        row, ids, score = row[order], ids[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        floor[row[rank == k - 1]] = score[rank == k - 1]
        row, ids, score = row[rank < k], ids[rank < k], score[rank < k]
    return row, ids, score


def largest_products(rows: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """For every query its ``k`` largest inner products with other rows: query_id, rank
    (from 1), vec_id, score. Fewer rows give fewer results, and ties go to the smaller id.

    Both tables have vec_id and vector (whole numbers, no nulls); a shorter vector counts
    as ending in zeros. Rows without an id take no part. Where ids repeat, every row is
    found on its own, a query finds no row of its own id, and of queries with the same id
    the one with the greatest vector is asked.
    """
    spark = rows.sparkSession
    rows = rows.where("vec_id IS NOT NULL").select("vec_id", "vector")
    queries = queries.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    n, width = rows.agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(LEADING + 1))).first()
    turn = singular_vectors(rows, width or LEADING + 1)
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x)
    longest = rows.orderBy(square.desc(), "vec_id").limit(FIRST_TRIED).toArrow().combine_chunks()
    block_of = lambda t: Block.of(t.column("vec_id").to_numpy(zero_copy_only=False), vectors.matrix(t.column("vector"), turn.shape[0]), turn)
    seeds = block_of(longest.to_batches()[0]) if longest.num_rows else None

    def first_floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The queries with the least score that can still be among their best."""
        for batch in vectors.slices(batches):
            if not batch.num_rows:
                continue
            asked = block_of(batch)
            floor = np.full(len(asked.ids), -np.inf)
            if seeds:
                row, _, score = best_of(seeds, asked, floor, k)
                last = np.arange(len(row)) - np.searchsorted(row, row) == k - 1
                floor[row[last]] = score[last]
            found = dict(zip(asked.ids.tolist(), floor.tolist()))
            floors = pa.array([found[i] for i in batch.column("vec_id").to_pylist()], pa.float64())
            yield pa.record_batch([batch.column("vec_id"), batch.column("vector"), floors], ["vec_id", "vector", "floor"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Holds one block of candidates at a time and streams the queries past it."""
        held, block, current = [], None, None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "side")])
            borders = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(borders, borders[1:]):
                if start == stop:
                    continue
                part, (number, side) = batch.slice(start, stop - start), keys[start]
                if number != current:
                    held, block, current = [], None, number
                if side == CANDIDATES:
                    held.append((part.column("vec_id").to_numpy(zero_copy_only=False), vectors.matrix(part.column("vector"), turn.shape[0])))
                    continue
                if held:
                    block, held = Block.of(*map(np.concatenate, zip(*held)), turn), []
                if block is None:
                    continue
                for lot in range(0, part.num_rows, 256):
                    some = part.slice(lot, 256)
                    asked, given = block_of(some), dict(zip(some.column("vec_id").to_pylist(), some.column("floor").to_pylist()))
                    row, ids, score = best_of(block, asked, np.array([given[i] for i in asked.ids.tolist()]), k)
                    columns = [pa.array(asked.ids[row]), pa.array(ids), pa.array(score.astype(np.int64))]
                    yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    at_once = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(-(-n // BLOCK_ROWS), min(at_once, -(-n // vectors.SLICE_ROWS)), 1)
    dealt = rows.select((F.monotonically_increasing_id() % blocks).alias("block"), F.lit(CANDIDATES).alias("side"), "vec_id", "vector", F.lit(0.0).alias("floor"))
    kind = rows.schema["vector"].dataType.simpleString()
    asked = queries.mapInArrow(first_floor, f"vec_id long, vector {kind}, floor double")
    asked = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(QUERIES).alias("side"), "vec_id", "vector", "floor")
    pairs = dealt.union(asked).repartitionById(blocks, F.col("block").cast("int")).sortWithinPartitions("block", "side").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    rows = vectors.whole_numbers(spark.read.parquet(f"{root}/embeddings.parquet"), SCALE)
    return largest_products(rows, rows.where(F.col("vec_id") % QUERY_EVERY == 0))
