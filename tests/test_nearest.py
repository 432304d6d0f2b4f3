"""Nearest cameras against comparing all of them."""

import math
import random

import pytest
from pyspark.sql import functions as F

from roadgauge.operators.nearest import nearest_others
from roadgauge.operators.registry import stand_ins


def km(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def test_equals_brute_force(spark):
    pick = random.Random(4)
    places = [(10.7 + pick.gauss(0, 0.05), 106.7 + pick.gauss(0, 0.05)) for _ in range(150)]
    places += [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(20)]
    places += [(90.0, 0.0), (90.0, 50.0), (0.0, 179.9999), (0.0, -179.9999), (0.0, 180.0), *[(10.0, 20.0)] * 30, *[places[0]] * 2]
    rows = [(f"c{i:04}", *p) for i, p in enumerate(places)]
    odd = [("x1", None, 1.0), ("x2", 95.0, 1.0), ("x3", 1.0, None), ("x4", 1.0, -181.0)]
    found = nearest_others(spark.createDataFrame(rows + odd, "id string, latitude double, longitude double"), "id").collect()
    assert len(found) == len(rows)
    at = {r[0]: r[1:] for r in rows}
    for r in found:
        best = min((km(at[r.id], p), other) for other, *p in rows if other != r.id)
        assert r.distance_km == pytest.approx(best[0], abs=1e-6) and km(at[r.id], at[r.other]) == pytest.approx(best[0], abs=1e-6)
        assert r.distance_km > 0 or r.other == best[1]


@pytest.mark.parametrize("n", [0, 1])
def test_nobody_else(spark, n):
    points = spark.createDataFrame([("a", 1.0, 1.0)] * n, "id string, latitude double, longitude double")
    assert nearest_others(points, "id").count() == 0


def test_how_closely_stand_ins_agree(spark):
    cameras = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 0.1), ("c", 0.0, 0.3)], "camera_id string, latitude double, longitude double")
    counts = [("a", h, n) for h, n in enumerate((1, 2, 4))] + [("b", h, n) for h, n in enumerate((3, 5, 9))] + [("c", h, 5) for h in range(3)]
    seen = spark.createDataFrame(counts, "camera_id string, hour int, car int").select(
        "camera_id", F.timestamp_seconds(F.col("hour") * 3600).alias("ts"), "car", *[F.lit(0).alias(c) for c in ("motorbike", "bus", "truck")])
    told = {r.camera_id: (r.stand_in_id, r.shared_hours, r.correlation) for r in stand_ins(cameras, seen).collect()}
    assert told["a"] == ("b", 3, pytest.approx(1.0)) and told["b"][0] == "a" and told["c"] == ("b", 3, None)
    alone = {r.camera_id: (r.shared_hours, r.correlation) for r in stand_ins(cameras, seen.limit(0)).collect()}
    assert alone == {c: (0, None) for c in "abc"}
