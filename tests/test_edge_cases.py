"""Hand-built rows: decoding, the grade rule, windows, and series stitched across time buckets."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadgauge.functions.congestion import computed_grade, congestion_score
from roadgauge.operators import series, windows
from roadgauge.sources.log import read_log
from roadgauge.sources.messages import RECORD_SCHEMA, clean_observations, decode_messages, quarantine_reasons

T0 = datetime(2026, 3, 2, 0, 0, tzinfo=timezone.utc)
CAM = "63a0000000000000000000aa"


def _records(spark, values):
    rows = [("t", 0, i, T0 + timedelta(seconds=i), CAM.encode() if k else None, v.encode() if v is not None else None)
            for i, (k, v) in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_decoding_both_shapes_and_bad_records(spark):
    # Made-up device payloads, several deliberately malformed.
    values = [
        (True, '{"timestamp_utc": "2026-03-02T00:00:05", "location": "A", "total_vehicles": 3, '
               '"vehicle_details": {"car": 1, "motorbike": 1, "bus": 1, "truck": 0}, "traffic_status": 1}'),
        (True, '{"time": "2026-03-02T07:00:05.5+07:00", "car": 2, "motorbike": 0, "bus": 0, "truck": 0, '
               '"total": 2, "status": 1}'),
        (True, '{"time": "2026-03-02T00:00:05", "car": "7", "motorbike": 0, "bus": 0, "truck": 0}'),
        (True, '{"time": "n/a", "car": 1, "motorbike": 0, "bus": 0, "truck": 0}'),
        (True, '{"timestamp_utc": "2026-03-02T00:00'),
        (True, '{"heartbeat": "2026-03-02T00:00:05"}'),
        (False, '{"time": "2026-03-02T00:00:05", "car": 1, "motorbike": 0, "bus": 0, "truck": 0}'),
        (True, None),
    ]
    d = {r["offset"]: r for r in decode_messages(_records(spark, values)).collect()}
    assert d[0]["shape"] == "nested" and d[0]["is_valid"] and d[0]["location"] == "A"
    assert d[1]["shape"] == "flat" and d[1]["is_valid"]
    assert d[1]["ts"].astimezone(timezone.utc) == datetime(2026, 3, 2, 0, 0, 5, 500000, tzinfo=timezone.utc)
    assert d[2]["car"] is None and not d[2]["is_valid"]
    reasons = {r["offset"]: r["reason"] for r in quarantine_reasons(_records(spark, values)).collect()}
    assert reasons == {2: "bad_counts", 3: "bad_time", 4: "bad_json", 5: "unknown_shape", 6: "no_key",
                       7: "no_value"}


def test_resends_keep_the_earliest_copy(spark):
    v = '{"time": "2026-03-02T00:00:05", "car": 1, "motorbike": 0, "bus": 0, "truck": 0}'
    rows = clean_observations(_records(spark, [(True, v), (True, v), (True, v)])).collect()
    assert [r["offset"] for r in rows] == [0]


@pytest.mark.parametrize("counts,score,grade", [
    ((0, 10, 0, 0), 4.0, 1), ((5, 0, 0, 0), 5.0, 2), ((0, 0, 2, 0), 5.0, 2), ((9, 2, 0, 0), 9.8, 2),
    ((10, 0, 0, 0), 10.0, 3), ((0, 0, 0, 8), 20.0, 5), ((19, 2, 0, 0), 19.8, 4),
])
def test_grade_rule_is_exact(spark, counts, score, grade):
    df = spark.createDataFrame([counts], "car int, motorbike int, bus int, truck int")
    r = df.select(congestion_score().alias("s"), computed_grade().alias("g")).first()
    assert r["s"] == score and r["g"] == grade


def _obs(spark, times, cam=CAM):
    rows = [(cam, T0 + timedelta(seconds=float(s)), i, 1, 1, 1, 1, 3) for i, s in enumerate(times)]
    return spark.createDataFrame(
        rows, "camera_id string, ts timestamp, offset long, car int, motorbike int, bus int, truck int, "
              "traffic_status int")


@pytest.mark.parametrize("n,complete", [(11, False), (12, True), (13, False)])
def test_window_needs_exactly_twelve_rows(spark, n, complete):
    # n rows inside [0 s, 180 s); the window starting at 0 holds all of them.
    times = np.linspace(0, 179, n)
    w = windows.complete_windows(_obs(spark, times))
    starts = {r["window_start"].astimezone(timezone.utc) for r in w.collect()}
    assert (T0 in starts) == complete


def _brute_sessions(times, gap=60):
    times = sorted(times)
    out, start, prev, n = [], times[0], times[0], 1
    for t in times[1:]:
        if t - prev > gap:
            out.append((start, prev, n))
            start, n = t, 0
        n += 1
        prev = t
    out.append((start, prev, n))
    return out


def test_sessions_stitch_across_hour_buckets(spark):
    rng = np.random.default_rng(7)
    gaps = rng.choice([15.0, 16.5, 45.0, 61.0, 400.0, 3600.0], size=600, p=[.6, .15, .1, .05, .05, .05])
    times = np.round(np.cumsum(gaps), 3)
    got = series.sessions(_obs(spark, times), bucket_seconds=3600).orderBy("session_no").collect()
    want = _brute_sessions(list(times))
    assert [r["session_no"] for r in got] == list(range(1, len(want) + 1))
    for r, (s, e, n) in zip(got, want):
        assert r["observations"] == n
        assert abs((r["start_ts"].astimezone(timezone.utc) - T0).total_seconds() - s) < 1e-3
        assert abs((r["end_ts"].astimezone(timezone.utc) - T0).total_seconds() - e) < 1e-3


def test_episodes_do_not_depend_on_bucket_size(spark):
    rng = np.random.default_rng(11)
    times = np.cumsum(rng.choice([15.0, 70.0], size=400, p=[.9, .1]))
    rows = [(CAM, T0 + timedelta(seconds=float(s)), i, int(rng.integers(0, 25)), 0, 0, 0, 1)
            for i, s in enumerate(times)]
    df = spark.createDataFrame(rows, "camera_id string, ts timestamp, offset long, car int, motorbike int, "
                                     "bus int, truck int, traffic_status int")
    a = sorted(tuple(r) for r in series.heavy_episodes(df, bucket_seconds=300).collect())
    b = sorted(tuple(r) for r in series.heavy_episodes(df, bucket_seconds=10**9).collect())
    assert a == b and len(a) > 0


def test_log_lines_quoted_fields_and_bad_lines(spark):
    # Made-up device log lines, some deliberately broken.
    header = "bus,car,location,motorbike,timestamp_utc,total_vehicles,traffic_status,truck"
    lines = [
        (1, header),
        (2, '0,1,"Junction, North ""A""",2,2026-03-02T00:00:05.123456,3,1,0'),
        (3, '0,1,Plain,2,2026-03-02T00:00:20,3,1,0'),
        (4, '0,1,Plain,2,2026-03-02T00:00'),
        (5, '   '),
        (6, '0,,Plain,2,2026-03-02T00:00:35,3,1,0'),
        (7, '0,1,Plain,2,2026-03-02T00:00:20,3,1,0'),
    ]
    df = spark.createDataFrame([("f.csv", n, l) for n, l in lines + lines[1:2]],
                               "file_name string, line_no long, line string")
    got = {r["line_no"]: r for r in read_log(df).collect()}
    assert sorted(got) == [2, 3, 7]
    assert got[2]["location"] == 'Junction, North "A"'
    assert got[2]["total_vehicles"] == 3


def test_series_of_a_table_in_buckets_leave_its_rows_in_place(spark):
    obs = _obs(spark, np.arange(0, 9000, 15.0))
    placed = series.in_buckets(obs).persist()
    placed.count()
    for operator in (series.sessions, series.heavy_episodes):
        found, plain = operator(placed), operator(obs)
        shuffles = [d._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQUIREMENTS") for d in (found, plain)]
        assert shuffles[0] < shuffles[1] and set(found.collect()) == set(plain.collect())
    placed.unpersist()
