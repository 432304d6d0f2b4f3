"""Gap-filled windows, frozen images, drift and window counts against plain loops."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadgauge.functions.congestion import computed_grade
from roadgauge.operators.windows import assign_windows, gap_filled_windows, window_counts
from roadgauge.plans import jobs
from roadgauge.sources.tables import read_table

NAMES = ("car", "motorbike", "bus", "truck")


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return jobs.clean_observations(spark, str(data_dir / "sf0.001")).persist()


def test_gaps_take_the_counts_before_them(clean):
    latest = {}
    for r in clean.select("camera_id", F.unix_micros("ts").alias("us"), "kafka_ts", "topic", "partition", "offset", *NAMES).collect():
        key = (r.camera_id, r.us // 15_000_000)
        latest[key] = max(latest.get(key, (-1,)), tuple(r[1:]))
    want = {}
    for camera, last in latest:
        steps = [next((k for k in range(s, s - 5, -1) if (camera, k) in latest), None) for s in range(last - 11, last + 1)]
        if None not in steps:
            want[camera, last - 11] = (sum(k != s for k, s in zip(steps, range(last - 11, last + 1))), [latest[camera, k][-4:] for k in steps])
    found = gap_filled_windows(clean).withColumn("first", (F.unix_micros("window_start") / 15_000_000).cast("long")).collect()
    assert {(r.camera_id, r["first"]): (r.filled_slots, [tuple(s[n] for n in NAMES) for s in r.sequence]) for r in found} == want
    assert len(found) == len(want) and any(n for n, _ in want.values())


def test_window_counts_equal_spread_windows(clean):
    spread = assign_windows(clean.select("camera_id", "ts", "car")).groupBy("camera_id", "window_start").agg(
        F.count("*").alias("n"), F.count_if(F.col("car") > 2).alias("busy"))
    counted = window_counts(clean, {"n": F.lit(True), "busy": F.col("car") > 2})
    assert Counter(map(tuple, counted.collect())) == Counter(map(tuple, spread.drop("window_start").collect()))


def test_frozen_images(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    series = defaultdict(dict)
    for r in read_table(spark, folder, "camera_images").collect():
        if r.image and len(r.image) == 15374 and r.image.startswith(b"P5\n"):
            series[r.camera_id][r.captured_at, r.image_id] = bytes(r.image)
    want = set()
    for camera, images in series.items():
        run = []
        for key in [*sorted(images), None]:
            if run and key and images[key] == images[run[-1]]:
                run.append(key)
                continue
            if len(run) > 1:
                want.add((camera, run[0][1], run[0][0], run[-1][0], len(run)))
            run = [key]
    assert set(map(tuple, jobs.frozen_cameras(spark, folder).collect())) == want != set()


def test_drift_is_the_greatest_distance_of_distributions(spark, data_dir, clean):
    folder = str(data_dir / "sf0.001")
    log = jobs.read_traffic_log(spark, folder).select(*NAMES).toPandas()
    rows = clean.select(F.to_date(F.timestamp_micros(F.unix_micros("ts"))).alias("day"), *NAMES).toPandas()
    found = {(r.day, r.feature): (r.observations, r.distance) for r in jobs.feature_drift_by_day(spark, folder).collect()}
    assert len(found) == 4 * rows["day"].nunique()
    for (day, feature), (n, distance) in found.items():
        own = rows.loc[rows["day"] == day, feature].to_numpy()
        at = np.union1d(own, log[feature])
        shares = [np.searchsorted(np.sort(x), at, "right") / len(x) for x in (own, log[feature].to_numpy())]
        assert n == len(own) and distance == pytest.approx(np.abs(shares[0] - shares[1]).max())


def test_backtest_scores_each_window_once(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    backtest = jobs.backtest_window_forecasts(spark, folder)
    assert backtest._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    seen = defaultdict(list)
    for r in jobs.clean_observations(spark, folder).select("camera_id", F.unix_micros("ts").alias("us"), *NAMES, computed_grade().alias("grade")).collect():
        seen[r.camera_id].append(tuple(r[1:]))
    for r in backtest.select("camera_id", F.unix_micros("window_start").alias("us"), "actual_grade").collect():
        end = r.us + 180_000_000
        after = min((o for o in seen[r.camera_id] if end <= o[0] < end + 30_000_000), default=None)
        assert r.actual_grade == (after and after[-1])
