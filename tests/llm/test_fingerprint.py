"""Fingerprints: span equality, common starts and likeness against direct comparison."""

import os

import numpy as np
import pyarrow as pa

from adpulse.llm import arrays, fingerprint


def test_spans_are_equal_where_the_text_is():
    data = np.frombuffer(b"abcabcabd" * 3, np.uint8)
    for base in fingerprint.BASES:
        prefix = fingerprint.prefix_array(data, base)
        pairs = [(a, b, n) for a in range(20) for b in range(20) for n in range(1, 7)]
        a, b, n = map(np.array, zip(*pairs))
        same = fingerprint.spans(prefix, base, a, a + n) == fingerprint.spans(prefix, base, b, b + n)
        assert same.tolist() == [bytes(data[i:i + k]) == bytes(data[j:j + k]) for i, j, k in pairs]


def test_common_start_of_pairs():
    one = ["", "same", "same text", "über alles", "x" * 5000, "a"]
    two = ["abc", "same", "same thing", "über", "x" * 4999 + "y", "b"]
    pack = lambda texts: arrays.text_bytes(pa.array(texts, pa.large_string()))
    want = [len(os.path.commonprefix((a.encode(), b.encode()))) for a, b in zip(one, two)]
    assert fingerprint.common_start(*pack(one), *pack(two)).tolist() == want


def test_long_unrelated_texts_agree_in_no_group():
    data = np.random.default_rng(8).integers(97, 123, 2 << 20).astype(np.uint8)
    one, two = fingerprint.fingerprints(data, np.array([0, 1 << 20, 2 << 20]))[:, 2:]
    assert (one == two).sum() <= 1


def test_likeness(spark):
    rnd = np.random.default_rng(1)
    text = lambda: " ".join(map(str, rnd.integers(0, 10**6, 900)))
    a, b = text(), text()
    rows = [("equal", a, a), ("apart", a, b), ("half", a, a[:len(a) // 2] + b[len(b) // 2:]), ("empty", "", None), ("one empty", a, ""), ("short", "ab", "ab"), ("short apart", "ab", "ac")]
    pairs = spark.createDataFrame(rows, "name string, a string, b string")
    near = fingerprint.likeness(fingerprint.fingerprint("a"), fingerprint.fingerprint("b"))
    got = {r["name"]: r["near"] for r in pairs.select("name", near.alias("near")).collect()}
    assert got["equal"] == got["empty"] == got["short"] == 1
    assert got["apart"] < 0.05 and got["one empty"] == got["short apart"] == 0 and 0.3 < got["half"] < 0.7
    assert pairs.limit(0).select(near).count() == 0
