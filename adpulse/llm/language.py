"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts: how often each byte followed the four, three,
two, one or no bytes before it. An unseen byte escapes to the shorter context. The
statistics are frozen after training, so a text's exact code length in every language is
a sum of stored costs, and the language that codes the text shortest is the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import arrays
from adpulse.llm.samples import sample_per_class

# Training documents per language; more of them are sampled down to about this many.
MAX_TRAINING_DOCUMENTS = 2_000
# Bytes before a byte that its cost can depend on: two characters of most scripts.
ORDER = 4
FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.int64)


def contexts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte, the number made of the ``ORDER`` bytes before it and itself. A text
    starts as if after spaces; A-Z count as a-z."""
    folded = FOLD[data]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys = folded.copy()
    for back in range(1, ORDER + 1):
        keys |= np.where(place < back, 32, np.roll(folded, back)) << (8 * back)
    return keys


def _rows(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``wanted`` numbers stand in the sorted ``known`` ones; its length if nowhere."""
    at = np.searchsorted(known, wanted)
    found = known[np.minimum(at, len(known) - 1)] == wanted if len(known) else np.zeros(len(wanted), bool)
    return np.where(found, at, len(known))


def _costs(model: dict, keys: np.ndarray) -> np.ndarray:
    """Bits of each key's last byte after the bytes before it, in every language."""
    bits = model["single"][keys & 0xFF]
    for order, level in enumerate(model["levels"], 1):
        keys_here = keys & ((1 << 8 * (order + 1)) - 1)
        bits += level["escapes"][_rows(level["contexts"], keys_here >> 8)]
        row = _rows(level["keys"], keys_here)
        seen = row < len(level["keys"])
        bits[seen] = level["bits"][row[seen]]
    return bits


def _count(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How often each byte followed each context of ``ORDER`` bytes."""
    column = pa.record_batch([pa.array(texts, pa.large_string())], ["text"])
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in arrays.slices([column]):
        more, times = np.unique(contexts(*arrays.text_bytes(batch.column("text"))), return_counts=True)
        keys, where = np.unique(np.concatenate((keys, more)), return_inverse=True)
        counts = np.bincount(where, np.concatenate((counts, times))).astype(np.int64)
    return keys, counts


def fit(texts_by_language: dict[str, list[str]]) -> dict:
    """Frozen context trees. For each length of context, all strings seen in any language
    have their bits in every language, and all contexts their bits to escape."""
    languages = sorted(texts_by_language)
    counted = [_count(texts_by_language[language]) for language in languages]
    single = np.array([np.bincount(k & 0xFF, n, 256) for k, n in counted]).reshape(-1, 256).T
    model = {"languages": languages, "single": np.log2((single.sum(axis=0) + 256) / (single + 1)).astype(np.float32), "levels": []}
    for order in range(1, ORDER + 1):
        own = []
        for keys, counts in counted:
            keys, where = np.unique(keys & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            own.append((keys, np.bincount(where, counts, len(keys))))
        known = np.unique(np.concatenate([np.zeros(0, np.int64), *(k for k, _ in own)]))
        before, context = np.unique(known >> 8, return_inverse=True)
        # The last row stands for contexts that no language has: they cost nothing to leave.
        escapes = np.zeros((len(before) + 1, len(languages)), np.float32)
        bits = _costs(model, known)
        for at, (keys, counts) in enumerate(own):
            where = np.searchsorted(before, keys >> 8)
            total, distinct = np.bincount(where, counts, len(before)), np.bincount(where, minlength=len(before))
            escapes[:-1, at] = np.log2(np.maximum(total + distinct, 1) / np.maximum(distinct, 1))
            bits[:, at] += escapes[context, at]
            bits[np.searchsorted(known, keys), at] = np.log2((total + distinct)[where] / counts)
        model["levels"].append({"keys": known, "bits": bits, "contexts": before, "escapes": escapes})
    return model


def code_lengths(model: dict, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits that each text takes in each language."""
    kinds, where = np.unique(contexts(data, offsets), return_inverse=True)
    bits = _costs(model, kinds)[where]
    out = np.zeros((len(offsets) - 1, bits.shape[1]))
    full = np.diff(offsets) > 0
    if full.any():
        out[full] = np.add.reduceat(bits, offsets[:-1][full], axis=0, dtype=np.float64)
    return out


def predict_language(spark: SparkSession, documents: DataFrame, training: DataFrame, most: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """Adds lang_pred and score to ``documents`` (doc_id, text), one row for each row.

    ``training`` has doc_id, text and lang; about ``most`` documents of each language
    are used. The score is the language's share of the probability under equal priors.
    A text that is null or has no letter is ``und`` with score 0; so is every text if
    there is nothing to learn from. Equally short languages: the first by name.
    """
    texts: dict[str, list[str]] = {}
    for row in sample_per_class(training.where("text <> ''"), "doc_id", "lang", most):
        texts.setdefault(row["lang"], []).append(row["text"])
    model = spark.sparkContext.broadcast(fit(texts))
    languages = sorted(texts)

    @F.arrow_udf("struct<lang: string, score: double>")
    def best(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for batch in arrays.slices([pa.record_batch([column], ["text"])]):
            lengths = code_lengths(model.value, *arrays.text_bytes(batch.column("text")))
            shortest = lengths.min(axis=1, keepdims=True)
            names += [languages[i] for i in lengths.argmin(axis=1)]
            scores += (1 / np.exp2(shortest - lengths).sum(axis=1)).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    named = documents.select("doc_id", "text")
    if not languages:
        return named.select("*", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return named.withColumns({"best": best("text"), "readable": has_letter}).select(
        "doc_id",
        "text",
        F.when(F.col("readable"), F.col("best.lang")).otherwise("und").alias("lang_pred"),
        F.when(F.col("readable"), F.col("best.score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document. A fifth of the documents, chosen by the
    checksum of their id, is never learned from."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = predict_language(spark, documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
