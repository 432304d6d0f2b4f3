"""The camera registry: quality flags and joins onto observations.

The registry has one row per camera and grows with the fleet, so it is
joined with a hash shuffle by default; Spark's adaptive execution turns the
join into a broadcast at run time whenever the registry's measured size is
under the broadcast threshold, which is the size check that makes a
broadcast safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.constants import FACTORY_DEFAULT_ID, SESSION_GAP_SECONDS, SLIDE_SECONDS
from roadgauge.functions.congestion import computed_grade, congestion_score, is_heavy, vehicle_total
from roadgauge.functions.timeparse import local_date, local_hour
from roadgauge.operators.nearest import nearest_others
from roadgauge.operators.series import previous_row, with_bucket
from roadgauge.sources.tables import checkpointed


def district_hourly(enriched: DataFrame) -> DataFrame:
    d = enriched.where("registered").select(
        "district", "camera_id",
        local_hour("ts").alias("local_hour"),
        congestion_score().alias("score"),
        is_heavy(computed_grade()).alias("heavy"),
    )
    return d.groupBy("district", "local_hour").agg(
        F.count_distinct("camera_id").alias("cameras"),
        F.count(F.lit(1)).alias("observations"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("heavy").cast("double")).alias("heavy_share"),
    )


def district_heavy_minutes(obs: DataFrame, cameras: DataFrame, max_gap_s: int = SESSION_GAP_SECONDS,
                           cadence_s: int = SLIDE_SECONDS) -> DataFrame:
    """Minutes per district and local day that registered cameras saw, and those at heavy congestion.

    A grade holds until the camera's next observation, or for one capture
    interval where that is over ``max_gap_s`` away. Each row therefore counts
    one interval for itself and, where the row before it is near, corrects that
    row's interval to the time between them.
    """
    order = ["ts", "topic", "partition", "offset"]
    rows = obs.select("camera_id", *order, is_heavy(computed_grade()).alias("heavy"))
    rows = previous_row(with_bucket(rows), ["camera_id"], order, ["ts", "heavy"])
    gap = F.unix_micros("ts") - F.unix_micros("prev_ts")
    cadence = F.lit(cadence_s * 1_000_000).cast("long")
    own = F.struct(F.col("ts").alias("ts"), F.col("heavy").alias("heavy"), cadence.alias("us"))
    before = F.when(gap <= max_gap_s * 1_000_000, F.struct(
        F.col("prev_ts").alias("ts"), F.col("prev_heavy").alias("heavy"), (gap - cadence).alias("us")))
    held = rows.select("camera_id", F.explode(F.array_compact(F.array(own, before))).alias("h"))
    per_camera = held.groupBy("camera_id", local_date("h.ts").alias("local_date")).agg(
        F.sum("h.us").alias("us"), F.sum(F.when(F.col("h.heavy"), F.col("h.us")).otherwise(0)).alias("heavy_us"))
    return (
        per_camera.join(cameras.select("camera_id", "district"), "camera_id").groupBy("district", "local_date")
        .agg(F.count(F.lit(1)).alias("cameras"), (F.sum("us") / 60e6).alias("observed_minutes"),
             (F.sum("heavy_us") / 60e6).alias("heavy_minutes"))
    )


def status_board(cameras: DataFrame, latest: DataFrame, forecasts: DataFrame, now_us: int | None) -> DataFrame:
    """One row per registered camera: its latest observation, its silence up to ``now_us`` and its current forecast."""
    vehicles = sum((F.col(c).cast("long") for c in ("motorbike", "bus", "truck")), F.col("car").cast("long"))
    state = latest.select(
        "camera_id", F.col("ts").alias("last_ts"), ((F.lit(now_us).cast("long") - F.unix_micros("ts")) / 1e6).alias("silent_s"),
        vehicles.alias("total_vehicles"), computed_grade().alias("grade"))
    return (
        cameras.select("camera_id", "district").join(state, "camera_id", "left")
        .join(forecasts.select("camera_id", F.col("predicted_grade").alias("forecast_grade")), "camera_id", "left")
    )


def stand_ins(cameras: DataFrame, observations: DataFrame) -> DataFrame:
    """Each located camera's nearest other one, and how closely their hourly traffic agrees.

    ``correlation`` is Pearson's, over the UTC hours in which both were
    observed; it is null for fewer than two such hours or constant traffic.
    """
    pairs = nearest_others(cameras.select("camera_id", "latitude", "longitude"), "camera_id")
    hour = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).alias("hour")
    hourly = observations.groupBy("camera_id", hour).agg(F.avg(vehicle_total().cast("double")).alias("mean"))
    hourly = checkpointed(hourly.join(cameras.select("camera_id").distinct(), "camera_id", "left_semi"))
    own = pairs.join(hourly, "camera_id").select("camera_id", "other", "hour", F.col("mean").alias("own"))
    theirs = hourly.select(F.col("camera_id").alias("other"), "hour", F.col("mean").alias("theirs"))
    correlation = F.try_divide(F.covar_pop("own", "theirs"), F.stddev_pop("own") * F.stddev_pop("theirs"))
    varied = (F.min("own") < F.max("own")) & (F.min("theirs") < F.max("theirs"))
    agree = own.join(theirs, ["other", "hour"]).groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("hours"), F.when(varied, correlation).alias("correlation"))
    return pairs.join(agree, "camera_id", "left").select(
        "camera_id", F.col("other").alias("stand_in_id"), "distance_km", F.coalesce("hours", F.lit(0)).alias("shared_hours"), "correlation")
