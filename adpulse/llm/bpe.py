"""Byte-level BPE encoding and decoding by prefix-sharing traversal.

Whatever BPE does to a word, the tokens of its prefix up to a token border are those
of the prefix alone. So the last token of every prefix says everything: the word's
tokens follow by stepping back from its end. A batch's distinct words, sorted, are a
trie in depth-first order; the states of a shared prefix are worked out once and kept
on a stack while the words below it are visited.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import arrays

# How byte-level tokenizers of this family split a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Encoded words, and checked token pairs, that a worker keeps between batches.
MAX_KEPT = 800_000
TEXTS_AT_ONCE = 512


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: printable ones
    stand for themselves, the rest for the characters from U+0100 on, in order."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """One vocabulary, ready to encode and decode."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        alphabet = byte_alphabet()
        spell = lambda token: bytes(alphabet[c] for c in token)
        self.ids = {spell(t): i for t, i in spec["model"]["vocab"].items() if all(c in alphabet for c in t)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text in self.special:
            self.ids.pop(text.encode(), None)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(spell(a), spell(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.spelling = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in self.ids.items():
            self.spelling[i] = token
        for text, i in self.special.items():
            self.spelling[i] = text.encode()
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.packed = {token: i.to_bytes(4, "little") for token, i in self.ids.items()}
        self.forget()

    def forget(self) -> None:
        """Drops what was learned from texts."""
        self.known: dict[str, bytes] = {text: i.to_bytes(4, "little") for text, i in self.special.items()}
        self.fits: dict[tuple[bytes, bytes], bool] = {}

    def merge(self, parts: list[bytes]) -> list[bytes]:
        """BPE as defined: join the pair of lowest rank until none is left."""
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, len(self.ranks)) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.ranks):
                break
            at = ranks.index(best)
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2:]]
        return parts

    def stand_side_by_side(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` is a token and BPE leaves the border before it as it is."""
        if len(self.fits) > MAX_KEPT:
            self.fits.clear()
        parts = [left, right] if left else [right]
        fits = right in self.packed and self.merge([bytes([b]) for b in left + right]) == parts
        self.fits[left, right] = fits
        return fits

    def learn(self, words: list[str]) -> None:
        """Encodes new words, in the depth-first order of their trie."""
        packed = self.packed
        before, last = b"", [b""]
        for word, text in sorted((w.encode(), w) for w in words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # Exactly one token fits; short ones are the likeliest.
                for start in range(end - 1, -1, -1):
                    token = word[start:end]
                    known = self.fits.get((last[start], token))
                    if known or known is None and self.stand_side_by_side(last[start], token):
                        last.append(token)
                        break
            tokens, end = [], len(word)
            while end:
                tokens.append(packed[last[end]])
                end -= len(last[end])
            self.known[text] = b"".join(tokens[::-1])
            before = word

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as packed little-endian 32-bit numbers."""
        if len(self.known) > MAX_KEPT:
            self.forget()
        split = []
        for text in texts:
            if text and any(s in text for s in self.special):
                pieces = self.splitter.split(text)
                words = [w for i, piece in enumerate(pieces) for w in ([piece] if i % 2 else WORDS.findall(piece))]
            else:
                words = WORDS.findall(text or "")
            split.append(words)
        self.learn([w for w in set().union(*split) if w not in self.known])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")


class Tokenizer:
    """Encodes and decodes columns with one vocabulary file, which the driver reads
    and sends to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            definition = spark.sparkContext.broadcast(file.read())

        # One function does both, so a task needs one Python worker; what the codec
        # has learned goes with the task.
        @F.arrow_udf("struct<token_ids: binary, decoded: string>")
        def codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(definition.value)
            for texts in batches:
                packed = []
                for at in range(0, len(texts), TEXTS_AT_ONCE):
                    packed += codec.encode(texts[at:at + TEXTS_AT_ONCE].to_pylist())
                columns = [pa.array(packed, pa.binary()), pa.array(map(codec.decode, packed), pa.string())]
                yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])
            del codec
            arrays.return_memory()

        self._codes = codes

    def codes(self, text: Column | str) -> Column:
        """token_ids and decoded of whole texts: the ids packed as little-endian unsigned
        32-bit numbers, and the text that they decode to, special tokens included. A
        null or empty text has no ids. A special token's string becomes that token."""
        return self._codes(text)


def encoded_documents(spark: SparkSession, documents: DataFrame, path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns named in ``keep``, token_ids (packed), n_tokens and decoded, for
    every row of ``documents``. Rows with the same id each keep their own result."""
    encoded = documents.select("doc_id", *keep, Tokenizer(spark, path).codes("text").alias("codes")).select("doc_id", *keep, "codes.*")
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    encoded = encoded_documents(spark, documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
