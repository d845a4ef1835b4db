"""Benchmark items found in documents, against every window compared by brute force."""

import os
import re
from collections import Counter

from adpulse.llm.decontaminate import find_items


def words(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))


def brute(documents, items):
    found, bags = {}, {}
    for i, text in items:
        w = words(text)
        k = min(5, len(w))
        bags[i] = len(w), k, Counter(tuple(w[a:a + k]) for a in range(len(w) - k + 1)) if w else Counter()
    shingles = {s for _, _, b in bags.values() for s in b}
    for d, text in documents:
        w = words(text)
        here = {tuple(w[a:a + k]) for k in range(1, 6) for a in range(len(w) - k + 1)} & shingles
        for i, (n, k, bag) in bags.items():
            if not here & bag.keys():
                continue
            for a in range(len(w) - n + 1):
                own = Counter(tuple(w[b:b + k]) for b in range(a, a + n - k + 1))
                common = (own & bag).total()
                similarity = common / (own.total() + bag.total() - common)
                if similarity >= 0.8 and similarity > found.get((d, i), (0, 0))[1]:
                    found[d, i] = a, similarity
    return found


def check(spark, documents, items):
    got = {(r["doc_id"], r["item_id"]): (r["start"], r["similarity"]) for r in find_items(spark, documents, items).collect()}
    want = brute([(r["doc_id"], r["text"]) for r in documents.collect()], [(r["item_id"], r["text"]) for r in items.collect()])
    assert got == want
    return got


def test_stored_documents(spark, tiny):
    folder = os.path.join(os.path.dirname(tiny), "sf0.01")
    assert len(check(spark, spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))) > 10


def test_odd_rows(spark):
    item = " ".join(f"w{i}" for i in range(60))
    edited = item.replace("w30", "other").replace("w3 ", "W3, ")
    items = [(1, item), (2, "two words"), (3, ""), (4, None), (5, "..."), (6, "a a a a a a a a"), (7, item)]
    documents = [(1, f"start {item} end"), (2, edited), (3, "say Two, words!"), (4, None), (5, ""), (6, "a " * 50), (None, item), (8, "w1 w2 w3 w4 w5 w6")]
    documents = spark.createDataFrame([(d, t, 0) for d, t in documents], "doc_id long, text string, start int")
    items = spark.createDataFrame(items, "item_id long, text string")
    got = check(spark, documents, items)
    assert {(1, 1), (1, 7), (2, 1), (3, 2), (6, 6), (None, 1)} <= got.keys()
    assert find_items(spark, documents.limit(0), items).count() == 0
    assert find_items(spark, documents, items.limit(0)).count() == 0


def test_item_far_inside_a_long_text(spark):
    item = " ".join(f"w{i}" for i in range(60))
    texts = [" ".join(f"filler{i}" for i in range(before)) + f" {item} end" for before in (65_500, 65_536, 140_000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, " ".join(f"filler{i}" for i in range(131_050, 131_100)))], "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"], r["start"], r["similarity"]) for r in find_items(spark, documents, items).collect())
    assert got == [(0, 1, 65_500, 1.0), (1, 1, 65_536, 1.0), (2, 1, 140_000, 1.0), (2, 2, 131_050, 1.0)]
