"""Toxicity scores on held-out documents, and defined results for odd rows."""

import numpy as np
from pyspark.sql import functions as F

from roadgauge.llm.toxicity import HASH_BITS, _STEP, fit_toxicity, ngram_hashes, score_toxicity


def test_held_out_documents(spark, data_dir):
    folder = data_dir / "sf0.1"
    rows = spark.read.parquet(str(folder / "documents.parquet")).join(spark.read.parquet(str(folder / "labels.parquet")), "doc_id")
    model = fit_toxicity(rows.where("doc_id % 4 > 0"))
    told = score_toxicity(rows.where("doc_id % 4 = 0"), model).groupBy("toxic").agg(F.avg("predicted").alias("p"), F.count("*").alias("n"))
    share = {r.toxic: r.p for r in told.collect()}
    assert share[1] > 0.75 and share[0] < 0.02


def test_odd_rows_and_missing_labels(spark, odd_docs):
    labelled = odd_docs.withColumn("toxic", (F.col("doc_id") == 5).cast("int"))
    out = score_toxicity(odd_docs, fit_toxicity(labelled)).collect()
    assert len(out) == 8 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in out)
    only_clean = fit_toxicity(labelled.where("toxic = 0"))
    assert all(r.score < 0.001 for r in score_toxicity(odd_docs, only_clean).collect())
    nothing = fit_toxicity(labelled.limit(0))
    assert {r.score for r in score_toxicity(odd_docs, nothing).collect()} == {0.5}


def test_long_texts_hold_the_same_ngrams():
    text = "".join(np.random.default_rng(2).choice(list("abcdefgh "), _STEP + 50_000).tolist())
    half = _STEP // 2
    whole, parts = ngram_hashes(text), (ngram_hashes(text[:half + 60_000]), ngram_hashes(text[half:]))
    assert whole.max() < 1 << HASH_BITS and len(np.setdiff1d(whole, np.union1d(*parts))) < 10
