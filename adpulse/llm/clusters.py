"""Exact k-means on whole-number vectors, skipping most distances by bounds.

Every vector remembers when its distances were last computed, the one to its own
centroid and the next best. All centroids of all rounds are kept, so each later round can
loosen both by how far the centroids have moved in total since then: the norm of one
displacement, which is never more than the sum of the steps. Only vectors whose loosened
bounds overlap are compared with all centroids again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import vectors
from adpulse.session import new_run_dir
from adpulse.sources.tables import materialise

CLUSTERS = 40
ROUNDS = 5
SCALE = 256
COMPONENTS = 64
BOUNDS = "cluster int, seen int, own long, second long"


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest of several), the squared distance to
    it, and that to the next best one."""
    squares = (points * points).sum(axis=1)[:, None] - 2 * (points @ centroids.T) + (centroids * centroids).sum(axis=1)
    best = squares.argmin(axis=1)
    rows = np.arange(len(points))
    own = squares[rows, best]
    squares[rows, best] = np.inf
    return best, own, squares.min(axis=1) if len(centroids) > 1 else own


def displacements(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For every earlier round and centroid, how far that centroid has moved since, and
    how far the farthest of the others has."""
    moved = np.sqrt(((np.stack(history) - history[-1]) ** 2).sum(axis=2))
    others = np.zeros_like(moved)
    for j in range(moved.shape[1]):
        others[:, j] = np.delete(moved, j, axis=1).max(axis=1, initial=0)
    return moved, others


def assign(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``state`` (vec_id, vector and BOUNDS) with every vector assigned to the nearest of
    the newest centroids, and its exact squared ``distance`` to it."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved, others = displacements(history)
        centroids, now = history[-1], len(history) - 1
        for batch in vectors.slices(batches):
            points = vectors.matrix(batch.column("vector"), centroids.shape[1])
            cluster, seen, own, second = (batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "seen", "own", "second"))
            distance = ((points - centroids[cluster]) ** 2).sum(axis=1)
            # The own centroid is measured anew; the others are bounded from below.
            sure = np.sqrt(distance) * (1 + 1e-9) + 1e-6 < np.sqrt(second) - others[seen, cluster]
            sure |= (np.sqrt(own) + moved[seen, cluster]) * (1 + 1e-9) + 1e-6 < np.sqrt(second) - others[seen, cluster]
            again = np.flatnonzero(~sure)
            if len(again):
                cluster[again], own[again], second[again] = nearest(points[again], centroids)
                seen[again], distance[again] = now, own[again]
            columns = [batch.column("vec_id"), batch.column("vector"), *map(pa.array, (cluster, seen, own, second)), pa.array(distance.astype(np.int64))]
            yield pa.record_batch(columns, ["vec_id", "vector", "cluster", "seen", "own", "second", "distance"])

    kind = state.schema["vec_id"].dataType.simpleString()
    return state.mapInArrow(step, f"vec_id {kind}, vector array<int>, {BOUNDS}, distance long")


def moved_centroids(assigned: DataFrame, before: np.ndarray) -> np.ndarray:
    """The componentwise mean of each cluster, rounded down; an empty cluster keeps its
    centroid. One row for each cluster reaches the driver."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(before.shape[1])]
    after = before.copy()
    for row in assigned.groupBy("cluster").agg(F.count("*"), *sums).collect():
        after[row[0]] = [s // row[1] for s in row[2:]]
    return after


def cluster_vectors(rows: DataFrame, order: Column, k: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Clusters ``rows`` (vec_id; vector: whole numbers, all of one length, no nulls).

    The first ``k`` vectors by ``order`` are the first centroids; fewer vectors make fewer
    clusters. Returns vec_id, cluster and distance (squared), one row for each of ``rows``,
    repeated rows included, and the centroids that they were last assigned to. Ties go to
    the smaller cluster number.
    """
    folder = new_run_dir(rows.sparkSession, "clusters")
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    bounds = [F.lit(0).alias("cluster"), F.lit(0).alias("seen"), F.lit(0).cast("long").alias("own"), F.lit(0).cast("long").alias("second")]
    state = rows.select("vec_id", F.col("vector").cast("array<int>").alias("vector"), *bounds)
    if not first:
        return state.select("vec_id", "cluster", F.col("own").alias("distance")), np.zeros((0, 0))
    history = [np.array([r["vector"] for r in first], np.float64)]
    for _ in range(rounds):
        state = materialise(assign(state, history), folder)
        history.append(moved_centroids(state, history[-1]))
    last = materialise(assign(state, history).select("vec_id", "cluster", "distance"), folder)
    return last, history[-1]


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding with its cluster, its squared distance and the inertia."""
    rows = vectors.whole_numbers(spark.read.parquet(f"{root}/embeddings.parquet"), SCALE).where(F.size("vector") == COMPONENTS)
    found, centroids = cluster_vectors(rows, F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256))
    text = [(i, ",".join(str(int(x)) for x in c)) for i, c in enumerate(centroids)]
    names = spark.createDataFrame(text, "cluster int, components string").select("cluster", F.sha2("components", 256).alias("centroid_sha256"))
    # As many rows as clusters.
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(names, "cluster")
    total = found.agg(F.sum("distance").alias("inertia")).first()["inertia"]
    return found.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"
    )
