"""The cleaning pipeline, stage by stage, on a small corpus."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    out = corpus_pipeline.run(spark, odd)
    rows = out.select("doc_id", "n_tokens", "text").collect()
    kept = {r["doc_id"] for r in rows}
    assert len(rows) == len(kept) and kept <= before and len(kept) > 0.7 * len(before)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "repeated_strings", "benchmark_leaks", "tokens"]
    assert corpus_pipeline.cut_repeated_strings(spark, docs, odd).columns == columns


def test_empty_and_repeated_rows(spark, odd, tmp_path):
    """Made-up documents with repeated ids and rows, and missing texts and ids."""
    passage = " ".join(f"w{i}" for i in range(90))
    rows = [(1, f"one {passage} end"), (1, "another text under the same id"), (2, f"{passage} two three four " + "five " * 60), (3, None), (4, ""), (4, ""), (None, "no id at all")]
    schema = spark.read.parquet(f"{odd}/documents.parquet").schema
    for name, kept in (("some", rows), ("none", [])):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in kept], schema).write.parquet(f"{folder}/documents.parquet")
        for table in ("labels", "benchmark"):
            spark.read.parquet(f"{odd}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
        out = corpus_pipeline.run(spark, folder).collect()
        assert sorted(str(r["doc_id"]) for r in out) == sorted(str(i) for i, _ in kept)
        assert all((r["n_tokens"] == 0) == (not r["text"]) for r in out)
