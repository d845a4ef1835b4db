"""Near-duplicate groups against all pairs compared by brute force."""

import os
import random
import re
from collections import Counter

import numpy as np

from adpulse.llm.links import connected
from adpulse.llm.near_dedup import near_duplicate_groups, signatures


def bag(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1 if words else 0)))


def brute_groups(texts):
    bags = {d: bag(t) for d, t in texts}
    group = {d: d for d, _ in texts}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    holders = {}
    for d, b in sorted(bags.items()):
        shared = Counter()
        for s, n in b.items():
            for other in holders.get(s, ()):
                shared[other] += min(n, bags[other][s])
            holders.setdefault(s, []).append(d)
        for other, n in shared.items():
            if n >= 0.8 * (b.total() + bags[other].total() - n):
                a, c = sorted((top(d), top(other)))
                group[c] = a
    return {d: top(d) for d in group}


def test_stored_documents(spark, tiny):
    documents = spark.read.parquet(os.path.join(os.path.dirname(tiny), "sf0.01", "documents.parquet"))
    want = brute_groups([(r["doc_id"], r["text"]) for r in documents.collect()])
    got = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(spark, documents).collect()}
    assert len(set(want.values())) < len(want) - 50
    assert got == want


def test_odd_rows(spark):
    long = " ".join(str(i) for i in range(300))
    rows = [(1, "a b"), (2, "A, b!"), (3, ""), (4, None), (5, ""), (6, " . "), (7, long), (8, long + " end"), (None, long), (9, "x " * 5000), (10, "x " * 4500)]
    documents = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, leader int")
    got = sorted(tuple(r) for r in near_duplicate_groups(spark, documents).collect() if r["doc_id"])
    assert got == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (8, 7), (9, 9), (10, 9)]
    assert near_duplicate_groups(spark, documents.limit(0)).count() == 0


def test_pairs_inside_a_templated_family(spark, monkeypatch):
    """Made-up pages of one template that resemble each other at just under 0.8, in pairs
    that resemble each other a little more."""
    rnd = random.Random(6)
    words = lambda n: [f"w{rnd.randrange(10**9)}" for _ in range(n)]
    template, texts = words(352), []
    for _ in range(60):
        shared = words(6)
        texts += [" ".join(template + shared + words(40)) for _ in range(2)]
    rows = list(enumerate(texts))
    want = brute_groups(rows)
    assert len(set(want.values())) == 60
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (256, 16):
        monkeypatch.setattr("adpulse.llm.near_dedup.BLOCK", block)
        assert {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(spark, documents).collect()} == want


def test_signature_estimates_weighted_similarity():
    random = np.random.default_rng(2)
    keys = random.integers(1, 1 << 63, 200, dtype=np.uint64)
    one, two = random.integers(1, 40, 200), random.integers(1, 40, 200)
    true = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    agree = []
    for salt in range(60):
        both = signatures(np.repeat([0, 1], 200), np.tile(keys + np.uint64(salt), 2), np.concatenate((one, two)), 2)
        agree.append((both[0] == both[1]).mean())
    assert abs(np.mean(agree) - true) < 0.02


def test_chains_and_stars_connect(spark, tmp_path):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    links = [*zip(ids[:120], ids[1:120]), *((ids[120], x) for x in ids[121:])]
    got = dict(map(tuple, connected(spark.createDataFrame(links, "a long, b long"), str(tmp_path)).collect()))
    assert got == {i: min(part) for part in (ids[:120], ids[120:]) for i in part}
