"""The stages from raw documents to training sequences, each on what the one before it kept. All texts are made up for the tests."""

import random

import corpus_pipeline


def _stages(spark, docs, folder):
    """What each stage returns, written and read again as ``run`` does."""
    out = {}
    for place, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, None).write.parquet(f"{folder}/{place}")
        out[name] = docs = spark.read.parquet(f"{folder}/{place}")
    return out


def test_no_documents_give_no_sequences(spark, documents, tmp_path):
    assert all(df.count() == 0 for df in _stages(spark, documents("x").where("false"), tmp_path).values())
