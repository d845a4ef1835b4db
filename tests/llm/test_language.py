"""Language identification: held-out accuracy, exact code lengths and odd rows."""

import math
import os

import numpy as np
import pyarrow as pa

from adpulse.llm import arrays
from adpulse.llm.language import code_lengths, document_languages, fit, predict_language


def test_held_out_documents(spark, tiny):
    folder = os.path.join(os.path.dirname(tiny), "sf0.01")
    true = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held_out = [r for r in document_languages(spark, folder).collect() if r["held_out"]]
    assert len(held_out) > 150
    assert np.mean([r["lang_pred"] == true[r["doc_id"]] for r in held_out]) > 0.97


def plain_code_length(learned, text):
    """Bits of ``text`` by counting every context anew for each byte."""
    fold = lambda t: b"    " + bytes(b + 32 if 65 <= b <= 90 else b for b in t.encode())
    seen = [(t[i - 4:i], t[i]) for t in map(fold, learned) for i in range(4, len(t))]
    text, bits = fold(text), 0.0
    for i in range(4, len(text)):
        for order in (4, 3, 2, 1):
            after = [b for context, b in seen if context[4 - order:] == text[i - order:i]]
            kinds = len(set(after))
            if text[i] in after:
                bits += math.log2((len(after) + kinds) / after.count(text[i]))
                break
            if after:
                bits += math.log2((len(after) + kinds) / kinds)
        else:
            bits += math.log2((len(seen) + 256) / (1 + sum(b == text[i] for _, b in seen)))
    return bits


def test_code_lengths_against_plain_counting():
    learned = {"x": ["abab", "The cat sat", ""], "y": ["это кот", "кот это"], "z": ["ток отэ"]}
    texts = ["ab", "", "abz", "the CAT sat on это", "кот", "ток", "\x00", "aaaaaaaa"]
    bits = code_lengths(fit(learned), *arrays.text_bytes(pa.array(texts, pa.large_string())))
    want = [[plain_code_length(learned[language], text) for language in "xyz"] for text in texts]
    assert np.allclose(bits, want, rtol=1e-5)


def test_code_length_by_hand():
    model = fit({"x": ["abab"]})
    bits = code_lengths(model, *arrays.text_bytes(pa.array(["ab", "", "abz"], pa.large_string())))[:, 0]
    # "a" after spaces and "b" after "   a" were each seen once among one kind.
    assert bits[0] == 2 and bits[1] == 0
    # "z" escapes "  ab", " ab", "ab" (each 1 of 2) and "b" (1 of 2), then is new among 4 + 256.
    assert math.isclose(bits[2], 2 + 4 + math.log2(260), rel_tol=1e-5)


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "123 !?", None), (4, "the the", "en"), (5, "le la les", "fr"), (5, "THE the", "en")]
    documents = spark.createDataFrame([(*r, 0.0) for r in rows], "doc_id long, text string, lang string, score double")
    got = sorted((r["doc_id"], r["lang_pred"], r["score"] > 0) for r in predict_language(spark, documents, documents).collect())
    assert got == [(1, "und", False), (2, "und", False), (3, "und", False), (4, "en", True), (5, "en", True), (5, "fr", True)]
    assert {r["lang_pred"] for r in predict_language(spark, documents, documents.limit(0)).collect()} == {"und"}
    assert predict_language(spark, documents.limit(0), documents).count() == 0
