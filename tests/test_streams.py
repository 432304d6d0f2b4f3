"""Streams over several micro-batches, with late records, resends, seals, failures and restarts."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadgauge.functions.congestion import computed_grade
from roadgauge.operators import series
from roadgauge.operators.frames import frame_observations
from roadgauge.operators.windows import complete_windows
from roadgauge.sources.messages import RECORD_SCHEMA, clean_observations, decode_records
from roadgauge.sources.tables import read_table
from roadgauge.streaming import jobs

START = datetime(2026, 3, 2, 7, 58)
KEYS = ["camera_id", "window_start"]


def record(offset, camera, step, car=1, late=0):
    """A made-up broker record of an observation `step` captures after the start."""
    ts = START + timedelta(seconds=15 * step)
    value = json.dumps({"time": ts.isoformat(), "car": car, "motorbike": 0, "bus": 0, "truck": 0, "total": car, "status": 1})
    return ("t", 0, offset, ts + timedelta(seconds=late), camera.encode(), value.encode())


#: Four batches: a gap that a late record fills, one late record too many, a resend, a broken record, a key that 20 devices share.
BATCHES = [
    [record(i, "a", i) for i in range(16) if i != 5] + [record(100 + i, "b", i) for i in range(14)],
    [record(20, "a", 5, late=900), record(21, "a", 3), ("t", 0, 22, START, b"a", b"{broken"), ("t", 0, 23, START, None, b"{}")],
    [record(30, "b", 2, car=7, late=500)] + [record(1000 + 20 * i + k, "shared", i, car=k) for i in range(13) for k in range(20)],
    [record(40 + i, "a", 16 + i) for i in range(3)] + [record(50, "a", 240 + 9)],
]


def put(spark, folder, *batches):
    for rows in batches:
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()))


def test_window_table_is_right_after_every_batch(spark, tmp_path):
    folder, work = str(tmp_path / "records"), str(tmp_path / "work")
    for batch in BATCHES:
        put(spark, folder, batch)
        table = jobs.stream_window_sequences(spark, folder, work)
        expected = complete_windows(clean_observations(spark.read.parquet(folder)))
        assert rows(table, *KEYS, "window_end", "sequence") == rows(expected, *KEYS, "window_end", "sequence")
    assert table.count() > 0


def test_keyed_results_are_right_after_every_batch(spark, tmp_path):
    folder, work = str(tmp_path / "records"), str(tmp_path / "work")
    # A made-up jam, which an observation of a free road splits when it comes late.
    jam = [[record(200 + i, "jam", i, car=90) for i in (0, 1, 2, 4, 5)], [record(210, "jam", 3, car=0, late=900)]]
    for batch, more in zip(BATCHES, jam):
        put(spark, folder, batch + more)
        clean = clean_observations(spark.read.parquet(folder))
        alerts = series.heavy_episodes(clean, with_alert=True).select("camera_id", "start_ts", "alert_ts", "peak_grade")
        assert rows(jobs.stream_congestion_alerts(spark, folder, work)) == rows(alerts)
        assert alerts.count() == (more is jam[0])
        hourly = clean.groupBy("camera_id", F.date_trunc("hour", "ts").alias("h")).agg(
            F.count("*"), F.sum("car"), F.count_if(computed_grade() >= 4))
        assert rows(jobs.stream_hourly_vehicle_counts(spark, folder, work), *KEYS, "observations", "car", "heavy") == rows(hourly)


def test_update_and_watermark_forecasts_count_resends(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.001")
    bundle = [read_table(spark, source, t) for t in ("lstm_weights", "feature_scaler", "label_classes")]
    folder = str(tmp_path / "records")
    put(spark, folder, *BATCHES)

    def complete(batches):
        valid = decode_records(spark.createDataFrame([r for b in batches for r in b], RECORD_SCHEMA)).where("is_valid")
        return set(rows(complete_windows(valid), *KEYS))

    after = [complete(BATCHES[:i + 1]) for i in range(4)]
    told = jobs.forecast_update_mode(spark, folder, str(tmp_path / "update"), *bundle)
    want = [(i, *w) for i, found in enumerate(after) for w in found - (after[i - 1] if i else set())]
    assert rows(told, "batch_id", *KEYS) == sorted(want) != []
    # All records come in one batch, so none is late; the last windows stay open.
    last = START + timedelta(seconds=15 * 249 - 60)
    closed = jobs.watermarked_window_forecasts(spark, folder, str(tmp_path / "watermark"), *bundle)
    assert rows(closed, *KEYS) == sorted(w for w in after[-1] if w[1] + timedelta(seconds=180) <= last) != []
