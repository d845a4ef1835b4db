"""Encoding and decoding against the tokenizers library."""

import os

import numpy as np
from tokenizers import Tokenizer

from adpulse.llm.bpe import encoded_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "", None, " ", "   two  spaces ", "don't we'll I'VE", "tabs\t\tand\r\n\n lines \n", "x" * 3000, "ab" * 900, "naïve über 北京 مرحبا 🤯👩‍👩‍👧", "a<|endoftext|>b <|endoftext|><|endoftext|>",
    "<|endoftext|", "\x1c\x1d \x85\xa0 　x", "１２３ ²³ Ⅷ 12345", "é ​ ﻿", "\x00\x01", "'s's 'S", "\n" * 200, " " * 300 + "end",
]


def test_same_ids_and_text(spark, odd):
    library = Tokenizer.from_file(VOCABULARY)
    library.no_padding()
    library.no_truncation()
    made = spark.createDataFrame(list(enumerate(TEXTS, 10**9)), "doc_id long, text string")
    documents = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").union(made)
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    rows = encoded_documents(spark, documents, VOCABULARY).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == want
        assert r["decoded"] == library.decode(want, skip_special_tokens=False)
    assert encoded_documents(spark, documents.limit(0), VOCABULARY).count() == 0
