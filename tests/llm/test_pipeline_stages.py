"""Stages of the corpus pipeline, each by itself and in a row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from corpus_pipeline import without_near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_of_each_document_stays(spark):
    rows = [(1, "one text here"), (1, "one text here"), (None, "no id at all"), (None, "no id at all"), (2, "another one"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in without_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 4 and set(kept) == set(rows)


def test_documents_without_a_language_go(spark):
    rows = [(i, "the cat and the dog sat there" if i % 2 else "der Hund und die Katze sind hier", "en" if i % 2 else "de", "s", 0) for i in range(20)]
    docs = spark.createDataFrame([*rows, (90, "the dog was there", None, "s", 0), (91, "123 456", None, "s", 0), (92, None, "en", "s", 0)], SCHEMA)
    kept = {r.doc_id: r.lang for r in pipeline.known_language(spark, docs, "").collect()}
    assert kept == {i: "en" if i % 2 else "de" for i in range(20)} | {90: "en"}


def test_texts_that_are_all_repetition_go(spark):
    passage = "first line\nsecond line\nthird line"
    docs = spark.createDataFrame([(1, passage, "en", "s", 0), (2, passage, "en", "s", 0), (3, passage + "\nown", "en", "s", 0)], SCHEMA)
    kept = pipeline.without_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {1: (passage, len(passage)), 3: ("own", 3)}


def test_personal_data_goes_and_the_length_is_right(spark):
    docs = spark.createDataFrame([(1, "Write to jo@example.com.", "en", "s", 0)], SCHEMA)  # made up for the test
    row = pipeline.without_personal_data(spark, docs, "").first()
    assert "jo@example.com" not in row.text and row.text.startswith("Write to ") and row.n_chars == len(row.text)


@pytest.mark.parametrize("n", [0, 60])
def test_all_stages_in_a_row(spark, tmp_path, n):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "the", "and"], 80 + i)), "en", "s", 0) for i in range(n)]
    copies = [(100 + r[0], *r[1:]) for r in rows[:5]]
    spark.createDataFrame(rows + copies, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = pipeline.run(spark, str(tmp_path))
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.n == r.end <= 1024 for r in fill) and packed.select("doc_id").distinct().count() == n
