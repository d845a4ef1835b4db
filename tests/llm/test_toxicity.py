"""Toxicity scores: gradients by hand, accuracy on unseen texts and odd rows."""

import random

import numpy as np

from adpulse.llm import toxicity


def test_gradients_match_finite_differences():
    rnd = np.random.default_rng(5)
    h = toxicity.HIDDEN
    shape = lambda *n: rnd.standard_normal(n) * 0.5
    net = {"w": shape(2, 2, 3 * h), "b": shape(2, 3 * h), "u": shape(2, h, 3 * h), "v": shape(2 * h), "o": shape(2 * h), "c": shape()}
    rows, window, target = shape(30, 2), rnd.integers(0, 30, (6, 9)), np.array([0, 1, 1, 0, 1, 0])

    def loss():
        p = toxicity.forward(net, rows, window)[0]
        return -np.mean(np.where(target, np.log(p), np.log(1 - p)))

    for name, gradient in toxicity.gradients(net, rows, window, target).items():
        at = tuple(rnd.integers(0, n) for n in np.shape(net[name]))
        value, change = net[name], np.zeros_like(net[name])
        change[at] = 1e-3
        net[name] = value + change
        up = loss()
        net[name] = value - change
        down = loss()
        net[name] = value
        assert abs((up - down) / 2e-3 - np.asarray(gradient)[at]) < 1e-4, name


def made_up_documents(n):
    """Random words; the toxic ones hide a single word that starts with "grub"."""
    rnd, rows = random.Random(4), []
    word = lambda: "".join(rnd.choice(["ba", "ko", "lu", "ri", "te", "na"]) for _ in range(rnd.randrange(1, 4)))
    for i in range(n):
        words = [word() for _ in range(rnd.randrange(5, 300))]
        if i % 3 == 0:
            words[rnd.randrange(len(words))] = "Grub" + word()
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_unseen_texts_and_odd_rows(spark):
    rows = made_up_documents(900)
    documents = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, ""), (1002, "!?"), (1000, "baba")], "doc_id long, text string")
    labels = spark.createDataFrame([(d, t) for d, _, t in rows[:600]] + [(1000, None), (None, 1), (5000, 1)], "doc_id long, toxic int")
    score = toxicity.toxicity_scorer(spark, documents, labels)
    got = [(r["doc_id"], r["score"]) for r in documents.select("doc_id", score("text").alias("score")).collect()]
    unseen = [(s >= toxicity.TOXIC_FROM) == (d % 3 == 0) for d, s in got if 600 <= d < 900]
    assert np.mean(unseen) > 0.95
    assert all(0 <= s <= 1 for _, s in got) and sorted(s for d, s in got if d >= 1000)[:3] == [0, 0, 0]
    without = toxicity.toxicity_scorer(spark, documents, labels.limit(0))
    assert documents.select(without("text").alias("s")).agg({"s": "max"}).first()[0] == 0
