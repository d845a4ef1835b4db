"""Clustering and inner-product search against plain loops over all vectors."""

import hashlib
import math
import random

import pytest

from adpulse.llm import clusters, inner_products, vectors


def made_up_embeddings():
    """Clumps, one vector many times, and rows that can't be used or are of another length."""
    rnd = random.Random(4)
    centres = [[rnd.gauss(0, 1) for _ in range(64)] for _ in range(9)]
    rows = [[x + rnd.gauss(0, 0.3) for x in rnd.choice(centres)] for _ in range(500)]
    rows += [rows[0]] * 90 + [[0.0] * 64] * 3 + [[3 * x for x in rows[1]]]
    rows += [None, [None] * 64, [math.nan] * 64, [1.0] * 63 + [math.inf]]
    return list(enumerate(rows))


def usable(rows, scale):
    fine = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    return {i: [math.floor(scale * x) for x in v] for i, v in fine}


@pytest.fixture(scope="module")
def embeddings(spark):
    rows = [(i, v, 0, 1) for i, v in made_up_embeddings()]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int, score int").repartition(3)


def plain_clusters(points, k, rounds, order):
    centroids = [points[i] for i in sorted(points, key=order)[:k]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(rounds + 1):
        found = {i: min((square(v, c), j) for j, c in enumerate(centroids)) for i, v in points.items()}
        if step < rounds:
            for j in range(len(centroids)):
                own = [points[i] for i, (_, c) in found.items() if c == j]
                centroids[j] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[j]
    return {i: (c, d) for i, (d, c) in found.items()}, centroids


def test_clusters(embeddings):
    rows = vectors.whole_numbers(embeddings, 256)
    found, centroids = clusters.cluster_vectors(rows, rows["vec_id"] % 97, k=12, rounds=4)
    points = usable(made_up_embeddings(), 256)
    want, last = plain_clusters(points, 12, 4, lambda i: (i % 97, points[i]))
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == want
    assert centroids.tolist() == last


def test_cluster_report(spark, embeddings, tmp_path):
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    points = usable(made_up_embeddings(), 256)
    name = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want, last = plain_clusters(points, 40, 5, lambda i: name(f"2:{i}"))
    sums = {c: sum(d for own, d in want.values() if own == c) for c, _ in want.values()}
    total = sum(sums.values())
    full = {(i, c, d, sums[c], total, name(",".join(map(str, last[c])))) for i, (c, d) in want.items()}
    assert {tuple(r) for r in clusters.vector_clusters(spark, str(tmp_path)).collect()} == full


def test_fewer_vectors_than_clusters(embeddings):
    rows = vectors.whole_numbers(embeddings, 256)
    few, centroids = clusters.cluster_vectors(rows.where("vec_id < 3"), rows["vec_id"])
    assert sorted((r["cluster"], r["distance"]) for r in few.collect()) == [(0, 0), (1, 0), (2, 0)] and len(centroids) == 3
    assert clusters.cluster_vectors(rows.limit(0), rows["vec_id"])[0].count() == 0


def plain_search(points, k, every):
    out = set()
    for q in (i for i in points if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(points[q], v)), i) for i, v in points.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("slice_rows", [4096, 64])
def test_largest_products(spark, embeddings, tmp_path, monkeypatch, slice_rows):
    monkeypatch.setattr(vectors, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(inner_products, "FIRST_TRIED", 50)
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = inner_products.nearest_embeddings(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == plain_search(usable(made_up_embeddings(), 64), 20, 20)


def test_few_rows_and_repeated_ids(spark):
    rows = spark.createDataFrame([(0, [1, 2]), (0, [1, 3]), (1, [5]), (1, [5]), (None, [9, 9]), (2, [-1, -1, 7])], "vec_id long, vector array<long>")
    found = inner_products.largest_products(rows, rows.where("vec_id = 0"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 5), (0, 2, 1, 5), (0, 3, 2, -4)]
    assert inner_products.largest_products(rows.limit(0), rows).count() == 0
    assert inner_products.largest_products(rows, rows.limit(0)).count() == 0


def test_too_large_components_are_an_error(spark):
    rows = spark.createDataFrame([(0, [1 << 40])], "vec_id long, vector array<long>")
    with pytest.raises(Exception, match="too large for exact products"):
        inner_products.largest_products(rows, rows).collect()
