"""The stored bundle validates and scores; a short training run stays finite and writes a loadable bundle."""

import math

from pyspark.sql import functions as F

from roadgauge.operators.forecast import load_bundle
from roadgauge.plans import jobs


def test_stored_bundle_is_valid(spark, data_dir):
    rows = {r["name"]: r for r in jobs.validate_model_bundle(spark, str(data_dir / "sf0.001")).collect()}
    assert rows["bundle"]["ok"] and len(rows) == 11


def test_probabilities_sum_to_one(spark, data_dir):
    f = jobs.window_forecast_batch(spark, str(data_dir / "sf0.001"))
    r = f.select(F.aggregate("probabilities", F.lit(0.0), lambda a, x: a + x).alias("s")).agg(
        F.min("s"), F.max("s")).first()
    assert abs(r[0] - 1) < 1e-9 and abs(r[1] - 1) < 1e-9


def test_short_training_run(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    hist = jobs.train_forecaster(spark, folder, str(tmp_path / "bundle"), max_epochs=2)
    rows = hist.collect()
    assert len(rows) == 2 and all(math.isfinite(r["loss"]) and math.isfinite(r["val_loss"]) for r in rows)
    b = tmp_path / "bundle"
    bundle = load_bundle(spark.read.parquet(str(b / "lstm_weights")), spark.read.parquet(str(b / "feature_scaler")),
                         spark.read.parquet(str(b / "label_classes")))
    assert bundle["labels"] == sorted(bundle["labels"])
