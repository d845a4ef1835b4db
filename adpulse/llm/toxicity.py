"""Toxicity scores from a small bidirectional gated recurrent network.

Every word enters as a few numbers: how much the word itself, and the most telling of
its character sequences, speak for a toxic text. The network reads overlapping windows
of words in both directions, pools them by attention and gives each window a
probability; a text scores as its worst window. Everything is trained with numpy on a
bounded sample of labelled texts and applied to whole texts on the executors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import arrays
from adpulse.llm.samples import sample_per_class

# Labelled texts per class to learn from; more of them are sampled down to about this.
MAX_TRAINING_DOCUMENTS = 3_000
WINDOW, STRIDE = 40, 20
HIDDEN = 8
GRAM = 5
SLOT_BITS = 20
TOXIC_FROM = 0.7

SPACED = np.where(arrays.letters_and_digits(), np.arange(256), 32).astype(np.uint8)
SPACED[65:91] += 32
SPACE = np.array([32], np.uint8)


def word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of all words and of all character sequences, where each word's
    sequences start, and the texts' word offsets. Case and punctuation don't count, and
    a sequence may start with the space before its word."""
    starts, ends, word_offsets = arrays.word_spans(data, offsets, arrays.letters_and_digits())
    prefix = arrays.prefix_hash(arrays.byte_values()[np.concatenate((SPACE, SPACED[data], np.repeat(SPACE, GRAM)))])
    down = arrays.powers(len(prefix))[1]
    slot = lambda hashes: (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
    words = slot((prefix[ends + 1] - prefix[starts + 1]) * down[starts + 1])
    grams = slot((prefix[GRAM:-1] - prefix[:-GRAM - 1]) * down[:-GRAM - 1])
    return words, grams, starts, word_offsets


def word_inputs(tables: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of evidence per word, then a row of zeros; and the texts' word offsets."""
    words, grams, starts, word_offsets = word_slots(data, offsets)
    out = np.zeros((len(starts) + 1, 2), np.float32)
    if len(starts):
        out[:-1, 0] = tables[0][words]
        out[:-1, 1] = np.maximum.reduceat(tables[1][grams], starts)
    return out, word_offsets


def windows(word_offsets: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of every window (``n_words`` where the text has ended) and the text
    that each belongs to. A text without words has none."""
    sizes = np.diff(word_offsets)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    words = (word_offsets[text] + nth * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(words < word_offsets[text + 1][:, None], words, n_words), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(inputs: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """Runs one direction over (steps, windows, 3 * HIDDEN) projected inputs."""
    h, states, kept = np.zeros((inputs.shape[1], HIDDEN), np.float32), [], []
    for x in inputs:
        gates = _sigmoid(x[:, :2 * HIDDEN] + h @ u[:, :2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        c = np.tanh(x[:, 2 * HIDDEN:] + (r * h) @ u[:, 2 * HIDDEN:])
        kept.append((h, z, r, c))
        h = h + z * (c - h)
        states.append(h)
    return np.stack(states), kept


def _read_back(d_states: np.ndarray, kept: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of ``u``."""
    d_inputs, d_u, d_h = [], np.zeros_like(u), 0
    for d_state, (h, z, r, c) in zip(d_states[::-1], kept[::-1]):
        d = d_state + d_h
        d_c = d * z * (1 - c * c)
        d_rh = d_c @ u[:, 2 * HIDDEN:].T
        d_gates = np.hstack((d * (c - h) * z * (1 - z), d_rh * h * r * (1 - r)))
        d_u += np.hstack((h.T @ d_gates, (r * h).T @ d_c))
        d_h = d * (1 - z) + d_rh * r + d_gates @ u[:, :2 * HIDDEN].T
        d_inputs.append(np.hstack((d_gates, d_c)))
    return np.stack(d_inputs[::-1]), d_u


def forward(net: dict, rows: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Probability of each window. ``rows`` has the inputs of the words."""
    parts = []
    for way in (0, 1):
        projected = rows @ net["w"][way] + net["b"][way]
        order = window.T[::-1] if way else window.T
        states, kept = _read(projected[order], net["u"][way])
        parts.append((states[::-1] if way else states, kept))
    states = np.concatenate((parts[0][0], parts[1][0]), axis=2)
    attention = states @ net["v"]
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sn,snh->nh", attention, states)
    return _sigmoid(pooled @ net["o"] + net["c"]), (states, attention, pooled, parts)


def gradients(net: dict, rows: np.ndarray, window: np.ndarray, target: np.ndarray) -> dict:
    """Of the mean cross-entropy."""
    p, (states, attention, pooled, parts) = forward(net, rows, window)
    d_out = ((p - target) / len(target)).astype(np.float32)
    d_pooled = d_out[:, None] * net["o"]
    d_attention = (states * d_pooled).sum(axis=2)
    d_score = attention * (d_attention - (attention * d_attention).sum(axis=0))
    d_states = attention[:, :, None] * d_pooled + d_score[:, :, None] * net["v"]
    out = {"o": pooled.T @ d_out, "c": d_out.sum(), "v": np.einsum("sn,snh->h", d_score, states), "w": [], "b": [], "u": []}
    for way in (0, 1):
        own = d_states[:, :, way * HIDDEN:(way + 1) * HIDDEN]
        d_inputs, d_u = _read_back(own[::-1] if way else own, parts[way][1], net["u"][way])
        x = rows[window.T[::-1] if way else window.T]
        out["w"].append(np.einsum("sni,snk->ik", x, d_inputs))
        out["b"].append(d_inputs.sum(axis=(0, 1)))
        out["u"].append(d_u)
    return out | {k: np.stack(out[k]) for k in ("w", "b", "u")}


def evidence_tables(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """For each word and character sequence the log of how much more often toxic texts
    have it. A few texts' worth of doubt keeps what is rare near zero."""
    found = np.zeros((2, 2, 1 << SLOT_BITS), np.float32)
    for text, label in zip(texts, toxic):
        data, offsets = arrays.text_bytes(pa.array([text], pa.large_string()))
        for i, slots in enumerate(word_slots(data, offsets)[:2]):
            found[int(label), i, np.unique(slots)] += 1
    n = np.maximum(1, [np.sum(toxic == 0), np.sum(toxic == 1)])
    doubt = 3 / n.min()
    return np.log((found[1] / n[1] + doubt) / (found[0] / n[0] + doubt)).astype(np.float32)


def training_windows(tables: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of all windows (window, word, input) and the text that each is from."""
    inputs, owners, before = [np.zeros((0, WINDOW, len(tables)), np.float32)], [np.zeros(0, np.int64)], 0
    for batch in arrays.slices([pa.record_batch([pa.array(texts, pa.large_string())], ["text"])]):
        rows, word_offsets = word_inputs(tables, *arrays.text_bytes(batch.column("text")))
        window, text = windows(word_offsets, len(rows) - 1)
        inputs.append(rows[window])
        owners.append(text + before)
        before += batch.num_rows
    return np.concatenate(inputs), np.concatenate(owners)


def fit(texts: list[str], labels: list[int], steps: int = 600, seed: int = 1) -> dict:
    """Trains on whole texts. The evidence comes from one half of them and the network
    from the other. A toxic text teaches by its most suspect window, a clean one by its
    most suspect window and a random one."""
    toxic, random = np.array(labels), np.random.default_rng(seed)
    half = random.random(len(texts)) < 0.5
    tables = evidence_tables([t for t, h in zip(texts, half) if h], toxic[half])
    rest = [t for t, h in zip(texts, half) if not h]
    inputs, text = training_windows(tables, rest)
    shape = lambda *n: (random.standard_normal(n) / np.sqrt(n[-2] if len(n) > 1 else n[0])).astype(np.float32)
    net = {"w": shape(2, inputs.shape[2], 3 * HIDDEN), "b": np.zeros((2, 3 * HIDDEN), np.float32), "u": shape(2, HIDDEN, 3 * HIDDEN), "v": shape(2 * HIDDEN), "o": shape(2 * HIDDEN), "c": np.zeros((), np.float32)}
    if len(inputs) and 0 < toxic[~half].sum() < len(rest):
        suspicion = np.maximum(inputs, 0).sum(axis=2).max(axis=1)
        order = np.lexsort((-suspicion, text))
        worst = order[np.r_[True, np.diff(text[order]) > 0]]
        target = toxic[~half][text]
        others = random.permutation(np.setdiff1d(np.flatnonzero(target == 0), worst))[:len(worst)]
        chosen = np.concatenate((worst, others))
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.items()}
        for step in range(1, steps + 1):
            part = random.choice(chosen, 64)
            words = inputs[part].reshape(-1, inputs.shape[2])
            for k, g in gradients(net, words, np.arange(len(words)).reshape(-1, WINDOW), target[part]).items():
                m = moments[k]
                m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
                net[k] = (net[k] - 0.01 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return net | {"tables": tables}


def score_texts(model: dict, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The highest window probability of each text; 0 for a text without words."""
    rows, word_offsets = word_inputs(model["tables"], data, offsets)
    window, text = windows(word_offsets, len(rows) - 1)
    out = np.zeros(len(offsets) - 1)
    if len(text):
        scores, _ = forward(model, rows, window)
        at = np.flatnonzero(np.r_[True, np.diff(text) > 0])
        out[text[at]] = np.maximum.reduceat(scores, at)
    return out


def toxicity_scorer(spark: SparkSession, documents: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCUMENTS):
    """Learns from the labelled documents and returns a function that turns a text
    column into a score from 0 to 1.

    ``labels`` has doc_id and toxic (1, 0 or null); about ``most`` documents of each
    class are used. A null, empty or wordless text scores 0. Without labelled texts of
    both classes every text scores 0.
    """
    chosen = sample_per_class(labels.where(F.col("toxic").isin(0, 1)), "doc_id", "toxic", most)
    keys = spark.createDataFrame([(r["doc_id"], int(r["toxic"])) for r in chosen], "doc_id long, toxic int").dropDuplicates(["doc_id"])
    # At most 4 * most ids, so the broadcast stays under a megabyte or two.
    rows = documents.select("doc_id", "text").join(F.broadcast(keys), "doc_id").where("text <> ''").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    if len({r["toxic"] for r in rows}) < 2:
        return lambda text: F.lit(0.0)
    model = spark.sparkContext.broadcast(fit([r["text"] for r in rows], [r["toxic"] for r in rows]))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = arrays.slices([pa.record_batch([column], ["text"])])
        return pa.array(np.concatenate([np.zeros(0), *(score_texts(model.value, *arrays.text_bytes(b.column("text"))) for b in parts)]))

    return score


def learned_from(doc_id: Column | str) -> Column:
    """Labels are learned from two thirds of the documents, chosen by a checksum of the
    id; the others measure how well that worked."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 != 1


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and whether it counts as toxic."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(learned_from("doc_id"))
    score = toxicity_scorer(spark, documents, labels)
    scored = documents.select("doc_id", (~learned_from("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
