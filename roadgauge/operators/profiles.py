"""Traffic profiles over clean observations: hourly curves, daily totals, mixes.

All of these are single hash aggregations keyed by camera (and a calendar
field); Spark combines them map-side first, so a hot camera key costs one
partial row per task, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.functions.congestion import computed_grade, congestion_score, is_heavy, vehicle_total
from roadgauge.functions.timeparse import local_date, local_hour, weekday

RUSH_HOURS = (7, 8, 16, 17, 18)


def hourly_profile(obs: DataFrame, keys=("camera_id",)) -> DataFrame:
    keys = list(keys)
    return (
        obs.select(
            *keys,
            local_hour("ts").alias("local_hour"),
            vehicle_total().alias("v"),
            congestion_score().alias("score"),
            is_heavy(computed_grade()).alias("heavy"),
        )
        .groupBy(*keys, "local_hour")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.avg("v").alias("mean_total"),
            F.avg("score").alias("mean_score"),
            F.avg(F.col("heavy").cast("double")).alias("heavy_share"),
        )
    )


def peak_hours(profile: DataFrame, keys=("camera_id",)) -> DataFrame:
    """The busiest hour per camera (ties to the smaller hour) and how many hours were seen."""
    keys = list(keys)
    best = F.max(F.struct(F.col("mean_total"), (-F.col("local_hour")).alias("neg_hour"),
                          F.col("local_hour"), F.col("observations"))).alias("b")
    return profile.groupBy(*keys).agg(best, F.count(F.lit(1)).cast("int").alias("hours_seen")).select(
        *keys, F.col("b.local_hour").alias("local_hour"), F.col("b.mean_total").alias("mean_total"),
        F.col("b.observations").alias("observations"), "hours_seen",
    )


def daily_totals(obs: DataFrame, keys=("camera_id",)) -> DataFrame:
    keys = list(keys)
    d = obs.select(
        *keys, "car", "motorbike", "bus", "truck",
        local_date("ts").alias("local_date"),
        computed_grade().alias("grade"),
    )
    out = d.groupBy(*keys, "local_date").agg(
        F.count(F.lit(1)).alias("observations"),
        *[F.sum(F.col(c).cast("long")).alias(c) for c in ("car", "motorbike", "bus", "truck")],
        F.max("grade").alias("max_grade"),
    )
    return out.select(
        *keys, "local_date",
        (F.dayofweek("local_date").isin(1, 7)).alias("is_weekend"),
        "observations", "car", "motorbike", "bus", "truck",
        (F.col("car") + F.col("motorbike") + F.col("bus") + F.col("truck")).alias("total"),
        "max_grade",
    )


def rush_hour_split(obs: DataFrame, keys=("camera_id",)) -> DataFrame:
    keys = list(keys)
    rush = (weekday("ts", 7) < F.lit(5)) & local_hour("ts").isin(*RUSH_HOURS)
    d = obs.select(*keys, rush.alias("rush"), vehicle_total().alias("v"))
    out = d.groupBy(*keys).agg(
        F.count_if("rush").alias("rush_rows"),
        F.count_if(~F.col("rush")).alias("other_rows"),
        F.avg(F.when(F.col("rush"), F.col("v"))).alias("rush_mean_total"),
        F.avg(F.when(~F.col("rush"), F.col("v"))).alias("other_mean_total"),
    )
    ratio = F.when(F.col("other_mean_total") != 0, F.col("rush_mean_total") / F.col("other_mean_total"))
    return out.withColumn("ratio", ratio)


def vehicle_mix(obs: DataFrame, keys=("camera_id",)) -> DataFrame:
    keys = list(keys)
    sums = obs.groupBy(*keys).agg(*[F.sum(F.col(c).cast("long")).alias(c) for c in ("car", "motorbike", "bus", "truck")])
    vehicles = F.col("car") + F.col("motorbike") + F.col("bus") + F.col("truck")
    sums = sums.withColumn("vehicles", vehicles)

    def share(c):
        return F.when(F.col("vehicles") != 0, F.col(c) / F.col("vehicles")).alias(f"{c}_share")

    return sums.select(*keys, "vehicles", *[share(c) for c in ("car", "motorbike", "bus", "truck")])


def total_quantiles(obs: DataFrame, keys=("camera_id",), accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of the vehicle total per camera.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna sketch per group and
    merges sketches map-side, so no group is ever gathered whole; with this
    accuracy the rank error is at most 1/10,000.
    """
    keys = list(keys)
    v = vehicle_total()
    return obs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observations"),
        F.percentile_approx(v, [0.5, 0.95], accuracy).alias("q"),
    ).select(*keys, "observations", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95"))


def distinct_cameras_per_hour(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct camera keys per UTC hour, with exact row counts."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    return obs.groupBy(hour.alias("hour")).agg(
        F.approx_count_distinct("camera_id", rsd).alias("cameras"),
        F.count(F.lit(1)).alias("observations"),
    )


def restated_totals(obs: DataFrame, keys=("camera_id",)) -> DataFrame:
    """How each published daily total changes on every later day that brings records for it.

    Days are the cameras' local ones. Rows are first summed by day of arrival,
    so the running total goes over days and not over observations.
    """
    keys = list(keys)
    day, arrived = local_date("ts"), local_date("kafka_ts")
    vehicles = sum((F.col(c).cast("long") for c in ("motorbike", "bus", "truck")), F.col("car").cast("long"))
    daily = (
        obs.select(*keys, day.alias("local_date"), F.greatest(day, arrived).alias("run_date"), vehicles.alias("v"))
        .groupBy(*keys, "local_date", "run_date")
        .agg(F.count(F.lit(1)).alias("late_observations"), F.sum("v").alias("v"))
    )
    earlier = Window.partitionBy(*keys, "local_date").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily.withColumn("previous_total", F.coalesce(F.sum("v").over(earlier), F.lit(0)).cast("long"))
        .where(F.col("run_date") > F.col("local_date"))
        .select(*keys, "local_date", "run_date", "late_observations", "previous_total",
                (F.col("previous_total") + F.col("v")).alias("new_total"))
    )
