"""Removal of repeated passages against brute force over every window."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import passages, suffix_dedup, word_dedup
from adpulse.llm.suffix_dedup import remove_repeated_strings
from adpulse.llm.word_dedup import remove_earlier_passages


def brute_bytes(texts, length):
    data = {d: (t or "").encode() for d, t in texts}
    seen = {}
    for d, b in data.items():
        for i in range(len(b) - length + 1):
            seen.setdefault(b[i:i + length], []).append((d, i))
    gone = {(d, i + k) for places in seen.values() if len(places) > 1 for d, i in places for k in range(length)}
    out = {}
    for d, b in data.items():
        flags = [(d, i) in gone for i in range(len(b))]
        spans = sum(f and not (i and flags[i - 1]) for i, f in enumerate(flags))
        out[d] = (len(b), sum(flags), spans, bytes(x for x, f in zip(b, flags) if not f))
    return out


def brute_words(texts, length):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in sorted(texts)}
    seen, out = set(), {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - length + 1):
            window = tuple(w[i:i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def made_up_texts():
    """Random words with copies, near copies, shared passages and odd rows."""
    rnd = random.Random(3)
    words = lambda n: [rnd.choice("alpha beta gamma delta epsé zeta eta theta x yy".split()) + str(rnd.randrange(9)) for _ in range(n)]
    passage, base = words(60), words(150)
    texts = [" ".join(words(rnd.randrange(1, 90))) for _ in range(20)]
    texts += [" ".join(words(30) + passage[rnd.randrange(20):] + words(9)) for _ in range(8)]
    for _ in range(8):
        copy = list(base)
        copy[rnd.randrange(150)] = "changed"
        texts.append("\n".join(copy))
    texts += [" ".join(base)] * 3 + ["a" * 700, "ab" * 300, "w " * 90, "q r s " * 50, "", None, " \t ", "ü" * 150, "\x1cx y " * 30]
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(d, t, 1, 2) for d, t in made_up_texts()], "doc_id long, text string, anchor int, cuts int").repartition(3)


def test_bytes(documents):
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeated_strings(documents).collect()}
    want = brute_bytes(made_up_texts(), 200)
    assert sum(w[1] for w in want.values()) > 5000
    assert got == want


def test_a_common_line_does_not_fill_one_task(spark, monkeypatch):
    """Made-up texts with a line in common amid different text, and some longer repeats."""
    rnd = random.Random(5)
    noise = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    line, twice = noise(150), noise(90)
    texts = [noise(250) + line + noise(250) for _ in range(80)] + [noise(99) + line + twice + noise(150) for _ in range(30)]
    rows = list(enumerate(texts)) + [(d + 200, t) for d, t in made_up_texts()]
    largest, compare = spark.sparkContext.accumulator(0), suffix_dedup._decide

    def watched(length):
        def decide(table):
            anchors = table.column("anchor").to_pylist()
            largest.add(sum(anchors.count(a) > 20 for a in set(anchors)))
            return compare(length)(table)

        return decide

    monkeypatch.setattr(suffix_dedup, "_decide", watched)
    monkeypatch.setattr(passages, "MOST_PLACES", 20)
    cut = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in cut.collect()}
    assert got == brute_bytes(rows, 200)
    assert largest.value == 0


def test_words(documents):
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_earlier_passages(documents).collect()}
    want = brute_words(made_up_texts(), 20)
    assert sum(w[1] for w in want.values()) > 500
    assert got == want


def test_empty_table(documents):
    assert remove_repeated_strings(documents.limit(0)).count() == 0
    assert remove_earlier_passages(documents.limit(0)).count() == 0


def test_common_words_do_not_fill_one_task(spark, monkeypatch):
    """Made-up texts with 15 words in common amid different words, and some longer repeats."""
    rnd = random.Random(7)
    words = lambda n: " ".join(str(rnd.randrange(10 ** 6)) for _ in range(n))
    line, twice = words(15), words(9)
    texts = [f"{words(30)} {line} {words(30)}" for _ in range(60)] + [f"{words(9)} {line} {twice} {words(20)}" for _ in range(20)]
    rows = list(enumerate(texts)) + [(d + 200, t) for d, t in made_up_texts()]
    largest, compare = spark.sparkContext.accumulator(0), word_dedup._decide

    def watched(table):
        anchors = table.column("anchor").to_pylist()
        largest.add(sum(anchors.count(a) > 20 for a in set(anchors)))
        return compare(table)

    monkeypatch.setattr(word_dedup, "_decide", watched)
    monkeypatch.setattr(passages, "MOST_PLACES", 20)
    cut = remove_earlier_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in cut.collect()} == brute_words(rows, 20)
    assert largest.value == 0


def test_different_text_around_common_words_is_not_dealt_out(spark, monkeypatch):
    """Made-up texts with 16 words in common: of the windows around them, none is a row of its own."""
    rnd = random.Random(11)
    words = lambda n: " ".join(str(rnd.randrange(10 ** 6)) for _ in range(n))
    line = words(16)
    rows = [(d, f"{words(30)} {line} {words(30)}") for d in range(60)]
    rows += [(d + 100, t) for d, t in rows[:5]] + [(200, f"{words(5)} {rows[7][1]} {words(5)}")]
    dealt, later = [], word_dedup._later_windows

    def watched(kinds):
        dealt.append(kinds.agg(F.sum(F.octet_length("content") / 8)).first()[0])
        return later(kinds)

    monkeypatch.setattr(word_dedup, "_later_windows", watched)
    monkeypatch.setattr(passages, "MOST_PLACES", 5)
    cut = remove_earlier_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in cut.collect()} == brute_words(rows, 20)
    assert not any(dealt)


def test_ids_that_repeat(spark):
    """Rows that share an id keep their own cuts, whatever the length of their texts."""
    texts = [t for _, t in made_up_texts()]
    rows = spark.createDataFrame([(i // 3, t) for i, t in enumerate(texts)] + [(0, texts[0])] * 2, "doc_id long, text string")
    rows = rows.withColumn("row", F.xxhash64("text")).collect()
    frame = spark.createDataFrame([(r["doc_id"], r["text"]) for r in rows], "doc_id long, text string").repartition(3)

    want = brute_bytes([(i, r["text"]) for i, r in enumerate(rows)], 200)
    got = [(r["doc_id"], bytes(r["kept"])) for r in remove_repeated_strings(frame).collect()]
    assert sorted(got) == sorted((rows[i]["doc_id"], w[3]) for i, w in want.items())

    # Repeated rows are one document for the passages.
    documents = sorted({(r["doc_id"], r["row"], r["text"]) for r in rows}, key=lambda r: r[:2])
    place = {d[:2]: i for i, d in enumerate(documents)}
    want = brute_words([(i, d[2]) for i, d in enumerate(documents)], 20)
    got = [(r["doc_id"], r["kept"]) for r in remove_earlier_passages(frame).collect()]
    assert sorted(got) == sorted((r["doc_id"], want[place[r["doc_id"], r["row"]]][2]) for r in rows)


def test_longer_keys_are_only_looked_for_where_a_window_needs_one(monkeypatch):
    """Made-up numbers for the units of 30 texts; two stretches are in many of them."""
    rnd = np.random.default_rng(2)
    noise = lambda n: rnd.integers(1, 1 << 63, n, dtype=np.uint64)
    line, longer = noise(9), noise(16)
    texts = [np.concatenate((noise(rnd.integers(0, 300)), (line, longer, noise(3))[i % 3], noise(rnd.integers(0, 90)))) for i in range(30)]
    hashes, offsets = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    length, grams = 20, (4, 12, 20)
    every = [passages.window_anchors(hashes, offsets, length, gram) for gram in grams]

    want, crowded, left = [], [], every[0][1]
    for least, _, _ in every:
        values, counts = np.unique(least[left], return_counts=True)
        more = left & np.isin(least, values[counts > 20]) & (len(want) < 2)
        want.append(np.where(left & ~more, least, 0))
        crowded.append(values[counts > 20])
        left = more

    looked_at, anchors = [], passages.window_anchors
    monkeypatch.setattr(passages, "window_anchors", lambda h, *rest: looked_at.append(len(h)) or anchors(h, *rest))
    got = list(passages.Keys(grams, tuple(crowded[:2])).levels(hashes, offsets, length))
    for (gram, least, all_grams, at), keys, (_, _, whole) in zip(got, want, every, strict=True):
        placed = np.zeros(len(keys), np.uint64)
        placed[at[:len(least)]] = least
        assert (placed == keys).all() and keys.any()
        chosen = passages._anchor_places(least, all_grams, length, gram)
        assert at[chosen].tolist() == passages._anchor_places(keys, whole, length, gram).tolist()
    assert looked_at[0] == len(hashes) and looked_at[1] < len(hashes) / 2


def test_only_strings_whose_ends_occur_again_are_sorted(monkeypatch):
    """Made-up text: a passage that stands in two pieces amid bytes that occur once."""
    rnd = random.Random(13)
    noise = lambda n: bytes(rnd.randrange(97, 123) for _ in range(n))
    passage = noise(260)
    pieces = [noise(500) + passage + noise(500), noise(70) + passage + noise(900), noise(1200)]
    handed, ordered = [], suffix_dedup.sorted_suffixes
    monkeypatch.setattr(suffix_dedup, "sorted_suffixes", lambda text, wanted, depth: handed.append(int(wanted.sum())) or ordered(text, wanted, depth))
    found = suffix_dedup.repeated_starts(pieces, [len(p) - 199 for p in pieces], 200)
    assert [np.flatnonzero(f).tolist() for f in found] == [list(range(500, 561)), list(range(70, 131)), []]
    assert 122 <= handed[0] < 1000
