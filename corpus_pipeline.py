"""Cleans a corpus of documents for language-model training, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, long repeated
strings are cut out, documents that contain a benchmark item go, and what is left is
turned into tokens. Each stage is written as Parquet and read again by the next, so a
lost executor costs one stage at most.

Null and empty texts are neither toxic nor repeated and pass every stage, with no tokens
at the end. Of repeated rows with one id all stay or all go. Rows without an id are scored,
searched and turned into tokens, but not compared with others. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.bpe import encoded_documents
from adpulse.llm.decontaminate import find_items
from adpulse.llm.near_dedup import near_duplicate_groups
from adpulse.llm.suffix_dedup import remove_repeated_strings, whole_characters
from adpulse.llm.toxicity import TOXIC_FROM, learned_from, toxicity_scorer
from adpulse.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(learned_from("doc_id"))
    score = toxicity_scorer(spark, docs, labels)
    return docs.withColumn("toxicity", score("text")).where(F.col("toxicity") < TOXIC_FROM).drop("toxicity")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, the one with the least id."""
    groups = near_duplicate_groups(spark, docs)
    return docs.join(groups.where("doc_id <> group_id"), "doc_id", "left_anti")


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the 200-byte strings that occur more than once."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = remove_repeated_strings(docs, keep=others).withColumn("text", whole_characters("kept"))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_items(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (packed 32-bit numbers) and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encoded_documents(spark, docs, path, keep=("lang", "source")).withColumnRenamed("decoded", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_strings", cut_repeated_strings),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's rows."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
