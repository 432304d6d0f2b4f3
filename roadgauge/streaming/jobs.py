"""Streaming jobs over a folder of stored broker records.

Each job reads ``records_folder`` as a file stream (the same columns a Kafka
source gives), keeps its checkpoint and output under ``work_folder``, runs
until the folder is drained (``availableNow``) and returns its final table.
Run again on the same ``work_folder`` and a job resumes from its
checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadgauge.functions.congestion import computed_grade, is_heavy
from roadgauge.operators import series
from roadgauge.operators.forecast import label_of, load_bundle, score_sequences, standardized_steps
from roadgauge.sources.log import log_line, write_log_folder
from roadgauge.sources.messages import clean_observations
from roadgauge.streaming import observations as so
from roadgauge.streaming.compaction import compact_archive
from roadgauge.streaming.ingest import arriving_frames, start_ingest
from roadgauge.streaming.sinks import make_folder
from roadgauge.streaming.windows import SEAL_TOPIC, seal_topic, sealed_windows, watermarked_windows, window_changes

PREDICTION_SCHEMA = "camera_id string, window_start timestamp, window_end timestamp, predicted_status_label string, prediction_time timestamp"


def _paths(work_folder: str, name: str) -> tuple[str, str]:
    return os.path.join(work_folder, name, "out"), os.path.join(work_folder, name, "checkpoint")


def archive_observation_stream(spark: SparkSession, records_folder: str, work_folder: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive every decoded record to a date-partitioned Parquet table."""
    out, ckpt = _paths(work_folder, "archive")
    q = so.start_archive(so.replayed_records(spark, records_folder, max_files_per_trigger), out, ckpt)
    q.awaitTermination()
    return spark.read.parquet(out)


def compact_observation_archive(spark: SparkSession, records_folder: str, work_folder: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive the topic in batches, then bring each day's many small files down to what its size calls for."""
    archive_observation_stream(spark, records_folder, work_folder, max_files_per_trigger)
    return compact_archive(spark, _paths(work_folder, "archive")[0])


def replay_records_from_files(spark: SparkSession, records_folder: str, work_folder: str) -> DataFrame:
    """Decode stored records replayed from files; the final table has each record once."""
    a = archive_observation_stream(spark, records_folder, work_folder)
    return a.select("topic", "partition", "offset", "camera_id", "ts", "car", "motorbike", "bus", "truck", "is_valid")


def _stop_after_a_batch(query: StreamingQuery) -> None:
    while query.isActive and not any(p.numInputRows for p in query.recentProgress):
        query.awaitTermination(1)
    query.stop()


def resume_after_restart(spark: SparkSession, records_folder: str, work_folder: str,
                         weights: DataFrame, scaler: DataFrame, labels: DataFrame,
                         max_files_per_trigger: int = 1) -> DataFrame:
    """Stop the archive and the forecasts midway, restart each from its checkpoint, count the archive's copies.

    Forecasts end in the same folder as those of ``forecast_congestion_stream``;
    a window that is forecast twice raises an error.
    """
    out, ckpt = _paths(work_folder, "archive")
    _stop_after_a_batch(so.start_archive(so.replayed_records(spark, records_folder, max_files_per_trigger), out, ckpt, available_now=False))
    archive_observation_stream(spark, records_folder, work_folder)
    bundle = load_bundle(weights, scaler, labels)
    predictions, ckpt = _paths(work_folder, "forecast")
    _stop_after_a_batch(start_forecasts(so.replayed_records(spark, records_folder, max_files_per_trigger), bundle, predictions, ckpt, available_now=False))
    found = forecast_congestion_stream(spark, records_folder, work_folder, weights, scaler, labels)
    twice = found.groupBy("camera_id", "window_start").count().where("count > 1").first()
    if twice:
        raise RuntimeError(f"forecast {twice['count']} times: {twice['camera_id']} at {twice['window_start']}")
    archived = spark.read.parquet(out).where(F.col("topic") != SEAL_TOPIC)
    return archived.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("archived_copies"))


def stream_window_sequences(spark: SparkSession, records_folder: str, work_folder: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The table of complete windows, kept right after every batch, however late records arrive."""
    out, ckpt = _paths(work_folder, "windows")
    changes = window_changes(so.replayed_records(spark, records_folder, max_files_per_trigger))
    changes.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: so.write_versions(batch, out, batch_id)
    ).option("checkpointLocation", ckpt).trigger(availableNow=True).start().awaitTermination()
    return so.latest_versions(spark, out, ["camera_id", "window_start"])


def _predictions(sequences: DataFrame, bundle: dict) -> DataFrame:
    """A forecast of each complete window's next grade, with the time at which it was made."""
    keys = ("camera_id", "window_start", "window_end")
    x = sequences.select(*keys, standardized_steps(F.col("sequence"), bundle["mean"], bundle["scale"]).alias("x"))
    return score_sequences(x, bundle, keep=keys).select(
        *keys, label_of(F.col("predicted_index"), bundle["labels"]).cast("string").alias("predicted_status_label"),
        F.current_timestamp().alias("prediction_time"))


def start_forecasts(records: DataFrame, bundle: dict, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Forecast each complete window once, as soon as the topic is sealed beyond its end."""
    w = _predictions(sealed_windows(records), bundle).writeStream.format("parquet").option("path", out)
    w = w.option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def forecast_congestion_stream(spark: SparkSession, records_folder: str, work_folder: str,
                               weights: DataFrame, scaler: DataFrame, labels: DataFrame,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Next-grade forecasts, each written once, when no record can change its window any more.

    Windows wait for a seal of the topic (``windows.seal_topic``); those beyond
    the last seal stay in the checkpoint for the next run.
    """
    bundle = load_bundle(weights, scaler, labels)
    out, ckpt = _paths(work_folder, "forecast")
    start_forecasts(so.replayed_records(spark, records_folder, max_files_per_trigger), bundle, out, ckpt).awaitTermination()
    return spark.read.schema(PREDICTION_SCHEMA).parquet(out)


def ingest_frame_observations(spark: SparkSession, frames_folder: str, work_folder: str, detections: DataFrame,
                              cameras: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish and log an observation of each good frame as frames arrive; the ingested observations by frame.

    Records go to ``ingest/topic`` in the work folder and CSV lines to ``ingest/log``.
    """
    base = os.path.join(work_folder, "ingest")
    start_ingest(arriving_frames(spark, frames_folder, max_files_per_trigger), detections, cameras, os.path.join(base, "topic"),
                 os.path.join(base, "log"), os.path.join(base, "table"), os.path.join(base, "checkpoint")).awaitTermination()
    return spark.read.parquet(os.path.join(base, "table")).drop("batch")


def frames_to_forecasts(spark: SparkSession, frames_folder: str, work_folder: str, detections: DataFrame, cameras: DataFrame,
                        weights: DataFrame, scaler: DataFrame, labels: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """From camera frames to forecasts: frames are published as records, which are read back and forecast."""
    ingest_frame_observations(spark, frames_folder, work_folder, detections, cameras, max_files_per_trigger)
    topic = os.path.join(work_folder, "ingest", "topic")
    seal_topic(spark, topic)
    bundle = load_bundle(weights, scaler, labels)
    out, ckpt = _paths(work_folder, "frame_forecasts")
    windows_of = sealed_windows(so.replayed_records(spark, topic))
    keys = ("camera_id", "window_start", "window_end")
    total = F.aggregate("sequence", F.lit(0).cast("long"), lambda n, r: n + r["car"] + r["motorbike"] + r["bus"] + r["truck"])
    x = windows_of.select(*keys, total.alias("total_vehicles"), standardized_steps(F.col("sequence"), bundle["mean"], bundle["scale"]).alias("x"))
    scored = score_sequences(x, bundle, keep=(*keys, "total_vehicles"))
    graded = scored.select(*keys, "total_vehicles", label_of(F.col("predicted_index"), bundle["labels"]).alias("predicted_grade"))
    (graded.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(graded.schema).parquet(out)


def stream_camera_sessions(spark: SparkSession, records_folder: str, work_folder: str) -> DataFrame:
    """Capture sessions per camera; a late record that bridges two sessions merges them."""
    base, ckpt = _paths(work_folder, "sessions")
    keys = ["camera_id", "session_no"]
    so.start_keyed_stream(so.replayed_records(spark, records_folder), base, ckpt, keys, {"camera_id": F.col("camera_id")},
                          series.sessions, held=lambda o: series.in_buckets(o.select("camera_id", "ts", "offset"))).awaitTermination()
    return so.latest_versions(spark, so.result_path(base), keys)


def stream_congestion_alerts(spark: SparkSession, records_folder: str, work_folder: str) -> DataFrame:
    """One alert per heavy-congestion episode, at its fourth observation."""
    base, ckpt = _paths(work_folder, "alerts")
    keys = ["camera_id", "episode_start"]

    def held(observations):
        return series.in_buckets(observations.select("camera_id", "ts", "offset", "car", "motorbike", "bus", "truck"))

    def recompute(observations):
        ep = series.heavy_episodes(observations, with_alert=True)
        return ep.select("camera_id", F.col("start_ts").alias("episode_start"), "alert_ts", "peak_grade")

    so.start_keyed_stream(so.replayed_records(spark, records_folder), base, ckpt, keys, {"camera_id": F.col("camera_id")},
                          recompute, held=held).awaitTermination()
    return so.latest_versions(spark, so.result_path(base), keys)


def stream_hourly_vehicle_counts(spark: SparkSession, records_folder: str, work_folder: str) -> DataFrame:
    """Running per-camera hourly totals, late records and resends handled."""
    base, ckpt = _paths(work_folder, "hourly")
    keys = ["camera_id", "window_start"]
    hour = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))

    def recompute(observations):
        return observations.groupBy("camera_id", hour.alias("window_start")).agg(
            F.count(F.lit(1)).alias("observations"),
            *[F.sum(F.col(n).cast("long")).alias(n) for n in ("car", "motorbike", "bus", "truck")],
            F.count_if(is_heavy(computed_grade())).alias("heavy"),
        ).withColumn("total", F.col("car") + F.col("motorbike") + F.col("bus") + F.col("truck"))

    so.start_keyed_stream(so.replayed_records(spark, records_folder), base, ckpt, keys,
                          {"camera_id": F.col("camera_id"), "window_start": hour}, recompute).awaitTermination()
    out = so.latest_versions(spark, so.result_path(base), keys)
    return out.select(*keys, "observations", "car", "motorbike", "bus", "truck", "total", "heavy")


def stream_dedup_observations(spark: SparkSession, records_folder: str, work_folder: str) -> DataFrame:
    """Resends dropped from the stream: one row per distinct (key, value), the earliest copy kept."""
    base, ckpt = _paths(work_folder, "dedup")
    keys = ["digest", "topic", "partition", "offset"]
    digest = F.xxhash64("key", "value")  # records that share it by chance are only looked at together

    def recompute(observations):
        return observations.select(digest.alias("digest"), *keys[1:], "camera_id", "ts", "car", "motorbike", "bus", "truck", "traffic_status")

    so.start_keyed_stream(so.replayed_records(spark, records_folder), base, ckpt, keys, {"digest": digest}, recompute).awaitTermination()
    return so.latest_versions(spark, so.result_path(base), keys).drop("digest")


def stream_log_export(spark: SparkSession, records_folder: str, work_folder: str) -> DataFrame:
    """Append each new clean observation to the CSV log folder, resends written once."""
    out, ckpt = _paths(work_folder, "csvlog")
    hist = os.path.join(work_folder, "csvlog", "history")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        so._write_batch(batch, hist, batch_id)
        earlier = batch.sparkSession.read.parquet(hist).where(F.col("batch_id") < batch_id).select("key", "value")
        fresh = batch.join(earlier, ["key", "value"], "left_anti")
        lines = clean_observations(fresh).select("topic", "partition", "offset", log_line().alias("line"))
        target = os.path.join(out, f"batch={batch_id}")
        lines.write.mode("overwrite").parquet(os.path.join(work_folder, "csvlog", "lines", f"batch={batch_id}"))
        write_log_folder(lines.select("line"), target)

    (so.replayed_records(spark, records_folder).writeStream.foreachBatch(per_batch)
     .option("checkpointLocation", ckpt).trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(os.path.join(work_folder, "csvlog", "lines"))


def watermarked_window_forecasts(spark: SparkSession, records_folder: str, work_folder: str,
                                 weights: DataFrame, scaler: DataFrame, labels: DataFrame,
                                 watermark: str = "60 seconds") -> DataFrame:
    """Append-mode forecasts: a window is scored once the watermark closes it; later rows are dropped."""
    bundle = load_bundle(weights, scaler, labels)
    out, ckpt = _paths(work_folder, "watermarked")
    scored = _predictions(watermarked_windows(so.replayed_records(spark, records_folder), watermark), bundle)
    (scored.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(out)


def forecast_update_mode(spark: SparkSession, records_folder: str, work_folder: str,
                         weights: DataFrame, scaler: DataFrame, labels: DataFrame) -> DataFrame:
    """Update-mode forecasts: every micro-batch re-emits the windows it changed that hold twelve rows."""
    bundle = load_bundle(weights, scaler, labels)
    out, ckpt = _paths(work_folder, "update")
    changes = window_changes(so.replayed_records(spark, records_folder, max_files_per_trigger=1), resends=True)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        scored = _predictions(batch.where("NOT _deleted"), bundle)
        so._write_batch(scored, out, batch_id)

    (changes.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", ckpt)
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(out)


def consume_and_fan_out(spark: SparkSession, records_folder: str, work_folder: str,
                        weights: DataFrame, scaler: DataFrame, labels: DataFrame,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive and forecast side by side while the topic is read once, until either stops.

    The archive stream reads the topic and keeps each record's raw bytes; the
    forecast stream reads the archive. When the archive has reached the end of
    the topic, the forecasts catch up with it and stop. When either fails, the
    other is stopped and the failure raised.
    """
    bundle = load_bundle(weights, scaler, labels)
    archive_out, archive_ckpt = _paths(work_folder, "fanout_archive")
    out, ckpt = _paths(work_folder, "fanout_forecast")
    make_folder(spark, archive_out)
    archive = so.start_archive(so.replayed_records(spark, records_folder, max_files_per_trigger), archive_out, archive_ckpt,
                               name="archive", keep=("key", "value"))
    forecast = start_forecasts(so.replayed_records(spark, archive_out), bundle, out, ckpt, available_now=False)
    try:
        while archive.isActive and forecast.isActive:
            archive.awaitTermination(1)
        if archive.exception() is None and forecast.isActive:
            forecast.processAllAvailable()
    finally:
        archive.stop()
        forecast.stop()
    for query in (archive, forecast):
        if query.exception() is not None:
            raise query.exception()
    return spark.read.schema(PREDICTION_SCHEMA).parquet(out)
