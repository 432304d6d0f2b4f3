"""Scoring twelve-step sequences with a stored model bundle.

The bundle is three small tables: ``lstm_weights`` (layer, name, shape,
row-major data), ``feature_scaler`` (feature, position, mean, scale) and
``label_classes`` (label_index, label). Its size is fixed by the network
(31,205 numbers), not by the data, so it is checked, read once on the driver
and broadcast to the executors. Features are assembled and standardized with
Spark expressions; only the network itself runs in NumPy, one Arrow batch at
a time inside ``mapInArrow``, on the numbers as Arrow holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadgauge.constants import FEATURES
from roadgauge.functions.timeparse import utc_hour, weekday
from roadgauge.operators.lstm import LAYER_NAMES, expected_shapes, probabilities

from roadgauge._shipping import ship_by_value

ship_by_value()

# Bundle tensors hold at most this many numbers before loading is refused.
MAX_BUNDLE_NUMBERS = 5_000_000


class BundleError(ValueError):
    """The stored bundle does not fit the forecasting network."""


def validate_bundle(weights: DataFrame, scaler: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per expected tensor and a final 'bundle' row telling whether all of it fits."""
    spark = weights.sparkSession
    k = labels.count()
    expected = expected_shapes(len(FEATURES), k)
    exp_df = spark.createDataFrame(
        [(n, expected[n]) for n in LAYER_NAMES], "name string, expected_shape array<int>"
    )
    per_name = weights.groupBy("name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("shape").alias("shape"),
        F.first("data").alias("data"),
    )
    j = exp_df.join(per_name, "name", "left")
    found = F.coalesce(F.col("_rows") == 1, F.lit(False))
    n_numbers = F.aggregate("shape", F.lit(1).cast("long"), lambda acc, s: acc * s.cast("long"))
    finite = F.forall("data", lambda v: ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    ok = found & (F.col("shape") == F.col("expected_shape")) & (F.size("data") == n_numbers) & finite
    tensors = j.select(
        "name", "expected_shape", F.col("shape"), found.alias("found"), F.coalesce(ok, F.lit(False)).alias("ok")
    )
    feats = list(FEATURES)
    want = spark.createDataFrame([(f, i) for i, f in enumerate(feats)], "feature string, position int")
    scaler_ok = (
        scaler.groupBy().agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("scale") > 0).alias("pos"))
        .select(((F.col("n") == len(feats)) & (F.col("pos") == len(feats))).alias("a"))
    )
    match = scaler.join(want, ["feature", "position"], "inner").select(F.count(F.lit(1)).alias("m"))
    labels_ok = labels.groupBy().agg(
        F.count(F.lit(1)).alias("n"), F.min("label_index").alias("lo"), F.max("label_index").alias("hi"),
        F.count_distinct("label_index").alias("d"),
    ).select(((F.col("n") == 0) | ((F.col("lo") == 0) & (F.col("hi") == F.col("n") - 1) & (F.col("d") == F.col("n")))).alias("b"))
    all_ok = tensors.groupBy().agg(F.count_if("ok").alias("good"))
    bundle = (
        all_ok.select(
            F.lit("bundle").alias("name"),
            F.lit(None).cast("array<int>").alias("expected_shape"),
            F.lit(None).cast("array<int>").alias("shape"),
            F.lit(True).alias("found"),
            (
                (F.col("good") == len(LAYER_NAMES))
                & scaler_ok.select("a").scalar()
                & (match.select("m").scalar() == len(feats))
                & labels_ok.select("b").scalar()
                & F.lit(k > 0)
            ).alias("ok"),
        )
    )
    return tensors.unionByName(bundle)


def load_bundle(weights: DataFrame, scaler: DataFrame, labels: DataFrame) -> dict:
    """Checked bundle as NumPy arrays; refuses to load a bundle that does not fit."""
    report = validate_bundle(weights, scaler, labels)
    bad = report.where(~F.col("ok")).select("name").limit(20).collect()
    if bad:
        raise BundleError("model bundle does not fit the network: " + ", ".join(r["name"] for r in bad))
    total = weights.select(F.sum(F.size("data"))).first()[0]
    if total > MAX_BUNDLE_NUMBERS:
        raise BundleError(f"model bundle holds {total} numbers, over the {MAX_BUNDLE_NUMBERS} limit")
    params = {r["name"]: np.asarray(r["data"], dtype=np.float64).reshape(r["shape"]) for r in weights.collect()}
    sc = scaler.orderBy("position").collect()
    lab = labels.orderBy("label_index").collect()
    return {
        "params": params,
        "mean": [float(r["mean"]) for r in sc],
        "scale": [float(r["scale"]) for r in sc],
        "labels": [int(r["label"]) for r in lab],
    }


def standardized_steps(sequence: Column, mean: list[float], scale: list[float]) -> Column:
    """array<struct(ts, car, motorbike, bus, truck, ...)> → array<array<double>> of scaled features."""

    def step(r):
        raw = [r["car"], r["motorbike"], r["bus"], r["truck"], utc_hour(r["ts"]), weekday(r["ts"])]
        return F.array(*[(v.cast("double") - F.lit(m)) / F.lit(s) for v, m, s in zip(raw, mean, scale)])

    return F.transform(sequence, step)


def score_sequences(df: DataFrame, bundle: dict, x_col: str = "x", keep: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``probabilities`` and ``predicted_index`` for the feature matrices in ``x_col``."""
    spark: SparkSession = df.sparkSession
    shared = spark.sparkContext.broadcast(bundle["params"])
    cols = [*keep, x_col]
    in_schema = df.select(*cols).schema
    out_schema = T.StructType(
        [*[f for f in in_schema.fields if f.name != x_col],
         T.StructField("probabilities", T.ArrayType(T.DoubleType())),
         T.StructField("predicted_index", T.IntegerType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            p = probabilities(params, matrices(batch[x_col]))
            ends = pa.array(np.arange(0, p.size + 1, p.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in keep], pa.ListArray.from_arrays(ends, pa.array(p.ravel())), pa.array(p.argmax(axis=1).astype(np.int32))],
                names=out_schema.names)

    return df.select(*cols).mapInArrow(run, out_schema)


def matrices(x: pa.Array) -> np.ndarray:
    """A column of feature matrices, all of the same shape, as one array (rows, steps, features); a missing number is NaN."""
    return x.flatten().flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(x), len(x[0]), -1)


def label_of(index: Column, labels: list[int]) -> Column:
    """Label index → grade, from the bundle's dictionary."""
    return F.element_at(F.array(*[F.lit(v) for v in labels]), index + 1)


def log_loss(prob: Column, target: Column) -> Column:
    return -F.log(F.greatest(F.element_at(prob, target + 1), F.lit(1e-7)))


def ceil_share(n: Column, share: float = 0.2) -> Column:
    """ceil(share * n), computed exactly for the default 0.2."""
    if share == 0.2:
        return F.floor((n * 2 + 9) / 10)
    return F.ceil(n * F.lit(share))

