"""Toxic texts, found by a linear classifier over character n-grams.

Each n-gram that a text holds counts once, scaled by its naive Bayes
log-count ratio: how much likelier a toxic text holds it than another one.
The ratios come from all labelled texts; a logistic regression over the
scaled n-grams, fitted on a bounded sample of them, then sets the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge._shipping import ship_by_value
from roadgauge.llm.common import fold, stored, table

#: Letters in an n-gram, spaces at the edges of words included.
SHORTEST, LONGEST = 3, 5
#: N-grams are counted by a hash of so many bits.
HASH_BITS = 22
#: Characters whose n-grams are hashed at once.
_STEP = 1 << 20


def ngram_hashes(text: str | None) -> np.ndarray:
    """The hash of each n-gram of a text in lower case, white space as one space; in no order, repeats possible."""
    words = " ".join((text or "").lower().split())
    if not words:
        return np.empty(0, np.int64)
    letters = np.frombuffer(f" {words} ".encode("utf-32-le"), "<u4")
    parts = []
    for at in range(0, len(letters), _STEP):
        part = letters[at:at + _STEP + LONGEST - 1].astype(np.uint64)
        found, code = [], part
        for n in range(2, LONGEST + 1):
            code = code[:-1] * np.uint64(0x9E3779B97F4A7C15) + part[n - 1:]
            if n >= SHORTEST:
                found.append((code ^ code >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - HASH_BITS))
        parts.append(np.concatenate(found).astype(np.int64))
    return parts[0] if len(parts) == 1 else np.unique(np.concatenate([np.unique(p) for p in parts]))


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes in use, what each adds to the log odds when a text holds it, and the log odds of a text with none."""

    hashes: np.ndarray
    weights: np.ndarray
    base: float


def _ratios(labelled: DataFrame, features: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that tell toxic texts best, by the chi-squared statistic, and their log-count ratios over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts every text.
        held = np.zeros((2, (1 << HASH_BITS) + 1), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                held[toxic, ngram_hashes(text.as_py())] += 1  # once for a repeated hash
                held[toxic, -1] += 1
        some = np.flatnonzero(held.any(axis=0))
        for at in range(0, len(some), 1 << 16):
            part = some[at:at + (1 << 16)]
            yield pa.record_batch([pa.array(part), pa.array(held[1, part]), pa.array(held[0, part])], names=["hash", "toxic", "clean"])

    counts = stored(labelled.select("text", "toxic").mapInArrow(count, "hash long, toxic long, clean long")
                    .groupBy("hash").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "ngram-counts")
    every = F.col("hash") == 1 << HASH_BITS
    texts = counts.where(every).first()
    if not texts or not texts["toxic"] or not texts["clean"]:
        return np.empty(0, np.int64), np.empty(0)
    grams = counts.where(~every)
    sums = grams.agg(F.sum(F.col("toxic") + 1).alias("toxic"), F.sum(F.col("clean") + 1).alias("clean")).first()
    if sums["toxic"] is None:
        return np.empty(0, np.int64), np.empty(0)
    toxic, clean = F.col("toxic").cast("double"), F.col("clean").cast("double")
    held, n = toxic + clean, texts["toxic"] + texts["clean"]
    apart = toxic * texts["clean"] - clean * texts["toxic"]
    chi_squared = F.when(held < n, apart * apart / (held * (n - held))).otherwise(0)
    ratio = F.log((toxic + 1) / sums["toxic"]) - F.log((clean + 1) / sums["clean"])
    best = grams.select("hash", ratio.alias("ratio"), chi_squared.alias("apart")).orderBy(F.desc("apart"), "hash").limit(features)
    rows = sorted((r["hash"], r["ratio"]) for r in best.collect())
    return np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows])


def fit_toxicity(labelled: DataFrame, features: int = 1024, sample: int = 20_000, penalty: float = 0.001) -> ToxicityModel:
    """Learn from ``labelled`` (doc_id, text, toxic as 0 or 1); rows without a label teach nothing.

    N-grams are counted in all rows. The weights are fitted on at most
    ``sample`` rows of each label, chosen by a hash of doc_id, with
    ``features`` n-grams, so the fit's size is bounded however long the texts
    are. Where a label is missing altogether, nothing can be told apart: the
    model then gives every text the share of toxic rows.
    """
    ship_by_value()
    labelled = labelled.where("toxic IN (0, 1)").select("doc_id", "text", F.col("toxic").cast("int"))
    hashes, ratios = _ratios(labelled, features)
    by_label = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = by_label.get(1, 0), by_label.get(0, 0)
    if not len(hashes):
        return ToxicityModel(hashes, ratios, float(np.log((toxic + 1e-9) / (clean + 1e-9))))

    def scaled(text):
        own = np.intersect1d(ngram_hashes(text), hashes)
        at = np.searchsorted(hashes, own)
        return SparseVector(len(hashes), at, ratios[at])

    ids = labelled.select("doc_id", "toxic", F.xxhash64("doc_id").alias("order"))
    chosen = ids.where("toxic = 1").orderBy("order").limit(sample).union(ids.where("toxic = 0").orderBy("order").limit(sample))
    rows = labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    # Each label weighs as much as it does among all rows.
    weight = F.when(F.col("toxic") == 1, max(1.0, toxic / sample)).otherwise(max(1.0, clean / sample))
    points = stored(rows.select(F.udf(scaled, VectorUDT())("text").alias("features"), F.col("toxic").cast("double").alias("label"),
                                weight.alias("weight")), "toxicity-sample")
    # Standardizing would undo the ratios' scale.
    fitted = LogisticRegression(regParam=penalty, standardization=False, weightCol="weight").fit(points)
    return ToxicityModel(hashes, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with score, from 0 to 1 (likelier toxic), and predicted, 1 from a score of 0.5 on.

    A null or empty text holds no n-gram and gets the model's base score.
    """
    ship_by_value()

    def probability(texts: pd.Series) -> pd.Series:
        place = np.full(1 << HASH_BITS, -1, np.int32)
        place[model.hashes] = np.arange(len(model.hashes))
        odds = []
        for text in texts:
            at = place[ngram_hashes(text)]
            odds.append(model.base + model.weights[np.unique(at[at >= 0])].sum())
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -700, 700))), dtype="float64")

    probability.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    # Called non-deterministic, so that Spark doesn't run it again for each column that reads the score.
    score = F.pandas_udf(probability, "double").asNondeterministic()("text")
    return docs.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the labels of four fifths of the documents and score every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False))
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # There are more labels the more documents there are, so they are never sent whole to every task.
    model = fit_toxicity(docs.where(~held_out).join(labels.where(~held_out).hint("merge"), "doc_id"))
    return score_toxicity(docs.withColumn("held_out", held_out), model).select("doc_id", "held_out", "score", "predicted")
