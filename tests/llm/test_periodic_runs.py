"""Periodic runs against a plain search over every period."""

import random
import re

import pytest

from adpulse.llm.periodic_runs import collapse_runs, z_function


def plain_runs(words):
    """All runs, each with its smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i + period - start
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, period, length) for (start, length), period in found.items())


def plain_collapse(words, runs):
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    """Random words over small and large vocabularies around repeated pieces."""
    rnd = random.Random(8)
    words = lambda n, kinds: [str(rnd.randrange(kinds)) for _ in range(n)]
    texts = [" ".join(words(rnd.randrange(1, 200), rnd.choice((2, 3, 900)))) for _ in range(40)]
    for _ in range(160):
        parts = []
        for _ in range(rnd.randrange(1, 5)):
            piece = words(int(2 ** rnd.uniform(0, 7)), rnd.choice((2, 3, 900)))
            length = int(len(piece) * rnd.uniform(1, 7)) + rnd.randrange(30)
            parts += words(rnd.randrange(20), 900) + (piece * (length // len(piece) + 1))[:length]
        texts.append(" ".join(parts))
    texts += ["x " * 700, "x " * 300 + "y " + "x " * 600, "a\x1cb\tc\n" * 40, "x " * 23, "x " * 24, "", None, " \n", "ü é " * 30]
    texts += ["a b " * 600 + "c " + "a b " * 600]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    # A repeated id with other text, a repeated row, and ids that are missing.
    return [*made_up_texts(), (3, "u v w " * 20), (4, "k " * 50), (4, "k " * 50), (None, "r s " * 30), (None, "t " * 40)]


def test_runs_and_what_is_left(spark, rows):
    frame = spark.createDataFrame([(d, t, 0, "y") for d, t in rows], "doc_id long, text string, content int, runs string")
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(frame.repartition(3)).collect()]
    want = []
    for d, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = plain_runs(words)
        want.append((d, runs, plain_collapse(words, runs)))
    assert sum(len(r) for _, r, _ in want) > 200
    order = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted(got, key=order) == sorted(want, key=order)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_z_function():
    assert z_function([1, 1, 2, 1, 1, 1]) == [6, 1, 0, 2, 2, 1]
