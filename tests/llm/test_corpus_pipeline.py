"""The stages of the corpus pipeline on stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "test")
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert before * 0.5 < docs.count() < before
    assert docs.where(F.col("text").rlike(r"[a-z0-9.]+@[a-z0-9]+\.[a-z]+")).count() == 0


def test_different_texts_under_one_id_are_judged_each(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    rows = [(1, first), (2, first), (2, second), (2, third), (2, third), (2, ""), (3, third), (None, first), (None, "d e f"), (4, "g h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.remove_near_copies(spark, docs.selectExpr("*", "1 as _id", "2 as id", "3 as words"), "")
    kept = kept.select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, first), (2, second), (2, third), (2, ""), (None, "d e f"), (4, "g h")], key=str
    )
