"""Batch jobs over a folder of the stored tables.

Every job takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns a DataFrame; nothing is collected
except the fixed-size model bundle and fitted six-number scaler, which are
used as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.constants import FACTORY_DEFAULT_ID, LATE_SECONDS, WINDOW_SECONDS
from roadgauge.functions.congestion import computed_grade, congestion_score, vehicle_total
from roadgauge.functions.text import location_key
from roadgauge.functions.timeparse import local_date, utc_hour, weekday
from roadgauge.operators import broker, crawl, detector, drift, frames, profiles, promotion, registry, series, training, windows
from roadgauge.operators.forecast import label_of, load_bundle, log_loss, score_sequences, standardized_steps
from roadgauge.operators.forecast import validate_bundle as _validate_bundle
from roadgauge.sources import log as logsrc
from roadgauge.sources import messages as msg
from roadgauge.sources.tables import read_table, use_utc


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def _clean(spark, folder) -> DataFrame:
    return msg.clean_observations(_t(spark, folder, "messages"))


# ---- decoding the topic -------------------------------------------------

def decode_observation_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every broker record decoded into the canonical observation row with a validity flag."""
    return msg.decode_messages(_t(spark, folder, "messages"))


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Valid observations with broker resends removed."""
    return _clean(spark, folder)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot become valid observations, with the first reason."""
    return msg.quarantine_reasons(_t(spark, folder, "messages"))


def message_shape_mix(spark: SparkSession, folder: str) -> DataFrame:
    return broker.shape_mix(msg.decode_messages(_t(spark, folder, "messages")))


def dedupe_resent_messages(spark: SparkSession, folder: str) -> DataFrame:
    return broker.resent_records(_t(spark, folder, "messages"))


def message_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    return broker.lateness_profile(_clean(spark, folder), LATE_SECONDS)


def topic_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    return broker.partition_stats(_t(spark, folder, "messages"))


def broker_lag_monitor(spark: SparkSession, folder: str) -> DataFrame:
    return broker.lag_by_minute(msg.decode_messages(_t(spark, folder, "messages")), LATE_SECONDS)


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    return broker.heavy_keys(_t(spark, folder, "messages"), 0.01)


def audit_reported_grades(spark: SparkSession, folder: str) -> DataFrame:
    c = _clean(spark, folder)
    d = c.select(
        "topic", "partition", "offset", "camera_id", "ts", "total_vehicles",
        vehicle_total().alias("computed_total"), "traffic_status",
        congestion_score().alias("score"), computed_grade().alias("computed_grade"),
    )
    differs = (
        ~F.coalesce(F.col("total_vehicles") == F.col("computed_total"), F.lit(False))
        | ~F.coalesce(F.col("traffic_status") == F.col("computed_grade"), F.lit(False))
    )
    return d.where(differs)


def export_log_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    c = _clean(spark, folder)
    return c.select("topic", "partition", "offset", logsrc.log_line().alias("line"))


def encode_observation_messages(spark: SparkSession, folder: str) -> DataFrame:
    obs = ingest_frame_observations(spark, folder)
    return msg.encode_observations(obs, keep=("frame_id",))


# ---- profiles -----------------------------------------------------------

def hourly_congestion_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.hourly_profile(_clean(spark, folder))


def peak_hour_per_camera(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.peak_hours(profiles.hourly_profile(_clean(spark, folder)))


def daily_vehicle_totals(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.daily_totals(_clean(spark, folder))


def restated_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """How late records change each published daily vehicle total."""
    return profiles.restated_totals(_clean(spark, folder))


def rush_hour_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.rush_hour_split(_clean(spark, folder))


def vehicle_mix_share(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.vehicle_mix(_clean(spark, folder))


def approx_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.total_quantiles(_clean(spark, folder))


def approx_distinct_cameras_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.distinct_cameras_per_hour(_clean(spark, folder))


# ---- ordered series -----------------------------------------------------

def camera_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return series.sessions(_clean(spark, folder))


def grade_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return series.grade_transitions(_clean(spark, folder))


def congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return series.heavy_episodes(_clean(spark, folder))


# ---- windows ------------------------------------------------------------

def complete_window_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return windows.complete_windows(_clean(spark, folder))


def window_fill_report(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_fill(_clean(spark, folder))


def congestion_by_window(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_congestion(windows.complete_windows(_clean(spark, folder)))


def top_congested_windows(spark: SparkSession, folder: str) -> DataFrame:
    return windows.top_windows(windows.window_congestion(windows.complete_windows(_clean(spark, folder))))


def late_row_window_impact(spark: SparkSession, folder: str) -> DataFrame:
    c = _clean(spark, folder)
    late = (F.unix_micros("kafka_ts") - F.unix_micros("ts")) > F.lit(LATE_SECONDS * 1_000_000)
    per = windows.window_counts(c, {"n_all": F.lit(True), "n_on_time": ~late})
    return per.groupBy("camera_id").agg(
        F.count_if(F.col("n_all") == 12).alias("complete_all"),
        F.count_if(F.col("n_on_time") == 12).alias("complete_on_time"),
        F.count_if((F.col("n_all") == 12) != (F.col("n_on_time") == 12)).alias("changed"),
    )


# ---- registry -----------------------------------------------------------

def registry_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return registry.registry_quality(_t(spark, folder, "cameras"))


def enrich_with_registry(spark: SparkSession, folder: str) -> DataFrame:
    e = registry.enrich(_clean(spark, folder), _t(spark, folder, "cameras"))
    return e.select("topic", "partition", "offset", "camera_id", "ts", "registered", "district", "latitude",
                    "longitude", "registry_location", "location_matches")


def district_hourly_congestion(spark: SparkSession, folder: str) -> DataFrame:
    return registry.district_hourly(registry.enrich(_clean(spark, folder), _t(spark, folder, "cameras")))


def district_daily_heavy_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes at heavy congestion per district and local day."""
    return registry.district_heavy_minutes(_clean(spark, folder), _t(spark, folder, "cameras"))


def stand_in_cameras(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other camera for each camera that might fail, and how closely their traffic agrees."""
    return registry.stand_ins(_t(spark, folder, "cameras"), _clean(spark, folder))


def shared_key_locations(spark: SparkSession, folder: str) -> DataFrame:
    return registry.shared_key_series(_clean(spark, folder), FACTORY_DEFAULT_ID)


def log_topic_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    keys = ["location_key", "ts", "car", "motorbike", "bus", "truck"]
    log_rows = logsrc.read_log(_t(spark, folder, "log_lines")).select(
        location_key("location").alias("location_key"), "ts", "car", "motorbike", "bus", "truck"
    )
    topic_rows = _clean(spark, folder).where(F.col("location").isNotNull()).select(
        location_key("location").alias("location_key"), "ts", "car", "motorbike", "bus", "truck"
    )
    lc = log_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("nl"))
    tc = topic_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("nt"))
    j = lc.join(tc, keys, "full")
    nl = F.coalesce("nl", F.lit(0))
    nt = F.coalesce("nt", F.lit(0))
    out = j.groupBy("location_key").agg(
        F.sum(nl).alias("log_rows"), F.sum(nt).alias("topic_rows"), F.sum(F.least(nl, nt)).alias("matched")
    )
    return out.select(
        "location_key", "log_rows", "topic_rows", "matched",
        (F.col("log_rows") - F.col("matched")).alias("log_only"),
        (F.col("topic_rows") - F.col("matched")).alias("topic_only"),
    )


# ---- frames and pages ---------------------------------------------------

def extract_vehicle_boxes(spark: SparkSession, folder: str) -> DataFrame:
    return frames.vehicle_boxes(_t(spark, folder, "detections"))


def count_vehicles_per_frame(spark: SparkSession, folder: str) -> DataFrame:
    return frames.vehicle_counts(_t(spark, folder, "frames"), _t(spark, folder, "detections"))


def classify_frame_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return frames.frame_outcomes(_t(spark, folder, "frames"))


def frame_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    return frames.fetch_report(frames.frame_outcomes(_t(spark, folder, "frames")), _t(spark, folder, "cameras"))


def capture_interval_profile(spark: SparkSession, folder: str) -> DataFrame:
    return frames.capture_intervals(frames.frame_outcomes(_t(spark, folder, "frames")))


def capture_gaps_by_local_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Where in the day each camera's capture cadence breaks."""
    return frames.gaps_by_local_hour(frames.frame_outcomes(_t(spark, folder, "frames")))


def ingest_frame_observations(spark: SparkSession, folder: str) -> DataFrame:
    return frames.frame_observations(
        _t(spark, folder, "frames"), _t(spark, folder, "detections"), _t(spark, folder, "cameras")
    )


def fetch_camera_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Each camera's current image from the address on its latest page, with retries."""
    return crawl.downloaded(latest_image_urls(spark, folder), _t(spark, folder, "image_responses"))


def detect_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes of vehicles and other road users in the small grey camera images."""
    return detector.detect(_t(spark, folder, "camera_images"), _t(spark, folder, "detector_weights"))


def frozen_cameras(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches in which a camera sends the same image again and again."""
    return frames.frozen_stretches(_t(spark, folder, "camera_images"))


def ingest_topic_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return frames.topic_delivery(ingest_frame_observations(spark, folder), _clean(spark, folder))


def crawl_image_urls(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.image_urls(_t(spark, folder, "camera_pages"))


def crawl_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.failure_reasons(_t(spark, folder, "camera_pages"))


def latest_image_urls(spark: SparkSession, folder: str) -> DataFrame:
    pages = _t(spark, folder, "camera_pages")
    return crawl.latest_urls(crawl.image_urls(pages), pages)


# ---- the device log and training data ----------------------------------

def read_traffic_log(spark: SparkSession, folder: str) -> DataFrame:
    return logsrc.read_log(_t(spark, folder, "log_lines"))


def fit_feature_scaler(spark: SparkSession, folder: str) -> DataFrame:
    return training.fit_scaler(read_traffic_log(spark, folder))


def fit_label_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return training.fit_labels(read_traffic_log(spark, folder))


def build_training_samples(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_traffic_log(spark, folder)
    mean, scale, labels = training.fit_all(rows)
    s = training.raw_samples(rows, mean, scale)
    return training.with_label_index(s, labels).select(
        "file_name", "sample_no", "start_ts", "x", "label", "y", "split"
    )


def training_set_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = build_training_samples(spark, folder).select("split", F.size("x").alias("steps"),
                                                     F.size(F.col("x")[0]).alias("features"))
    both = s.withColumn("split", F.array(F.col("split"), F.lit("all")))
    exploded = both.select(F.explode("split").alias("split"), "steps", "features")
    agg = exploded.groupBy("split").agg(
        F.count(F.lit(1)).alias("samples"), F.max("steps").alias("steps"), F.max("features").alias("features")
    )
    names = spark.createDataFrame([("train",), ("validation",), ("all",)], "split string")
    return names.join(agg, "split", "left").select(
        "split", F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
        F.col("steps").cast("int"), F.col("features").cast("int"),
    )


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import Window

    s = build_training_samples(spark, folder)
    c = s.groupBy("split", "label").agg(F.count(F.lit(1)).alias("samples"))
    w = Window.partitionBy("split")
    best = F.max(F.struct(F.col("samples"), (-F.col("label")).alias("neg"))).over(w)
    return c.select(
        "split", "label", "samples", (F.col("samples") / F.sum("samples").over(w)).alias("share"),
        ((F.col("samples") == best["samples"]) & (-F.col("label") == best["neg"])).alias("is_majority"),
    )


def preview_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_traffic_log(spark, folder)
    top = rows.orderBy("ts", "file_name", "line_no").limit(5)
    from pyspark.sql import Window

    w = Window.orderBy("ts", "file_name", "line_no")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "file_name", "line_no", "ts", "car", "motorbike",
        "bus", "truck", utc_hour("ts").alias("hour"), weekday("ts").alias("dayofweek"), "traffic_status",
    )


# ---- the model bundle ---------------------------------------------------

def _bundle(spark, folder) -> dict:
    return load_bundle(
        _t(spark, folder, "lstm_weights"), _t(spark, folder, "feature_scaler"), _t(spark, folder, "label_classes")
    )


def validate_model_bundle(spark: SparkSession, folder: str) -> DataFrame:
    return _validate_bundle(
        _t(spark, folder, "lstm_weights"), _t(spark, folder, "feature_scaler"), _t(spark, folder, "label_classes")
    )


def _forecasts(sequences: DataFrame, bundle: dict) -> DataFrame:
    x = sequences.select("camera_id", "window_start", "window_end",
                         standardized_steps(F.col("sequence"), bundle["mean"], bundle["scale"]).alias("x"))
    scored = score_sequences(x, bundle, keep=("camera_id", "window_start", "window_end"))
    grade = label_of(F.col("predicted_index"), bundle["labels"])
    return scored.select(
        "camera_id", "window_start", "window_end", "probabilities", grade.alias("predicted_grade"),
        grade.cast("string").alias("predicted_status_label"),
    )


def window_forecast_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The next grade that the stored model expects after every complete window."""
    return _forecasts(windows.complete_windows(_clean(spark, folder)), _bundle(spark, folder))


def forecast_through_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts where single captures are missing: short gaps take the counts of the capture before."""
    filled, bundle = windows.gap_filled_windows(_clean(spark, folder)), _bundle(spark, folder)
    keys = ("camera_id", "window_start", "window_end", "filled_slots")
    x = filled.select(*keys, standardized_steps(F.col("sequence"), bundle["mean"], bundle["scale"]).alias("x"))
    return score_sequences(x, bundle, keep=keys).select(*keys, label_of(F.col("predicted_index"), bundle["labels"]).alias("predicted_grade"))


def feature_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's distance from the training log, to tell when to retrain."""
    return drift.drift_by_day(read_traffic_log(spark, folder), _clean(spark, folder))


def camera_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered camera's latest grade, silence and forecast.

    Only observations within a window's length of a camera's latest one are cut
    into windows, and only its last complete window is scored.
    """
    cameras, messages = _t(spark, folder, "cameras"), _t(spark, folder, "messages")
    clean = msg.clean_observations(messages).join(cameras.select("camera_id"), "camera_id", "left_semi")
    order = ("ts", "kafka_ts", "topic", "partition", "offset")
    latest = clean.groupBy("camera_id").agg(F.max(F.struct(*order, "car", "motorbike", "bus", "truck")).alias("r")).select("camera_id", "r.*")
    last = latest.select("camera_id", F.col("ts").alias("last_ts"))
    recent = clean.join(last, "camera_id").where(F.unix_micros("ts") > F.unix_micros("last_ts") - WINDOW_SECONDS * 1_000_000)
    current = windows.complete_windows(recent, keys=("camera_id", "last_ts")).where("window_end > last_ts")
    newest = current.groupBy("camera_id").agg(F.max(F.struct("window_start", "window_end", "sequence")).alias("w")).select("camera_id", "w.*")
    now_us = messages.agg(F.max(F.unix_micros("kafka_ts"))).first()[0]
    return registry.status_board(cameras, latest, _forecasts(newest, _bundle(spark, folder)), now_us).select(
        "camera_id", "district", "last_ts", "silent_s", "total_vehicles", "grade", "forecast_grade")


def backtest_window_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    fc = window_forecast_batch(spark, folder)
    # Windows end where a 15 s slot begins, and the next observation is in that slot or the one after.
    slot_us = 15_000_000
    first = _clean(spark, folder).groupBy("camera_id", F.floor(F.unix_micros("ts") / F.lit(slot_us)).alias("slot")).agg(
        F.min(F.struct("ts", "car", "motorbike", "bus", "truck")).alias("n"))
    end = F.floor(F.unix_micros("window_end") / F.lit(slot_us))
    # Forecasts are read once: read again, every window would be scored again.
    ahead = fc.select("camera_id", "window_start", "predicted_grade", F.explode(F.array(end, end + F.lit(1))).alias("slot"))
    found = ahead.join(first, ["camera_id", "slot"], "left").groupBy("camera_id", "window_start", "predicted_grade").agg(F.min("n").alias("n"))
    actual = F.when(F.col("n").isNotNull(), computed_grade(F.col("n.car"), F.col("n.motorbike"), F.col("n.bus"), F.col("n.truck")))
    return found.withColumn("actual_grade", actual).select(
        "camera_id", "window_start", "predicted_grade", "actual_grade",
        (F.col("predicted_grade") == F.col("actual_grade")).alias("correct"),
    )


def forecast_accuracy_by_day(spark: SparkSession, folder: str) -> DataFrame:
    b = backtest_window_forecasts(spark, folder).where(F.col("actual_grade").isNotNull())
    end = F.col("window_start") + F.expr("INTERVAL 180 SECONDS")
    d = b.select("camera_id", local_date(end).alias("local_date"), "correct",
                 F.abs(F.col("predicted_grade") - F.col("actual_grade")).alias("err"))
    return d.groupBy("camera_id", "local_date").agg(
        F.count(F.lit(1)).alias("windows"), F.count_if("correct").alias("correct"),
        (F.count_if("correct") / F.count(F.lit(1))).alias("accuracy"), F.avg("err").alias("mean_abs_error"),
    )


def evaluate_bundle_on_log(spark: SparkSession, folder: str) -> DataFrame:
    bundle = _bundle(spark, folder)
    rows = read_traffic_log(spark, folder)
    s = training.raw_samples(rows, bundle["mean"], bundle["scale"])
    s = training.with_label_index(s, bundle["labels"]).where(F.col("y").isNotNull())
    scored = score_sequences(s, bundle, keep=("split", "y"))
    d = scored.select("split", (F.col("predicted_index") == F.col("y")).alias("hit"),
                      log_loss(F.col("probabilities"), F.col("y")).alias("ll"))
    agg = d.groupBy("split").agg(
        F.count(F.lit(1)).alias("samples"), F.avg(F.col("hit").cast("double")).alias("accuracy"),
        F.avg("ll").alias("log_loss"),
    )
    names = spark.createDataFrame([("train",), ("validation",)], "split string")
    return names.join(agg, "split", "left").select(
        "split", F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"), "accuracy", "log_loss"
    )


# ---- training ---------------------------------------------------------------

def train_forecaster(spark: SparkSession, folder: str, bundle_folder: str, max_epochs: int = 100,
                     patience: int = 10) -> DataFrame:
    """Train the next-grade classifier across executors on the log's samples and write the bundle.

    Returns one row per epoch run with training and validation loss and accuracy.
    """
    return promotion.train_bundle(read_traffic_log(spark, folder), bundle_folder, max_epochs, patience)


def retrain_and_promote_forecaster(spark: SparkSession, folder: str, models: str, max_epochs: int = 100, patience: int = 10) -> DataFrame:
    """Retrain on the current log and put the better of the new and the stored bundle into use.

    The winner becomes the newest version in ``models``, from where
    ``promotion.current_bundle`` loads it.
    """
    stored = tuple(_t(spark, folder, name) for name in promotion.TABLES)
    return promotion.retrain(read_traffic_log(spark, folder), stored, models, max_epochs, patience)
