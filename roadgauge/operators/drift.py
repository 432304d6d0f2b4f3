"""How far live traffic has moved away from the log that the forecaster was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.constants import VEHICLE_NAMES
from roadgauge.functions.timeparse import utc_date


def _histogram(rows: DataFrame, *keys: str) -> DataFrame:
    """How often each feature has each value."""
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("value")) for n in VEHICLE_NAMES]))
    return rows.select(*keys, each.alias("x")).groupBy(*keys, "x.feature", "x.value").agg(F.count(F.lit(1)).alias("n"))


def drift_by_day(log: DataFrame, observations: DataFrame) -> DataFrame:
    """The greatest distance between the distributions of the log and of each UTC day, for each vehicle count.

    Both are step functions, so the distance is greatest at a value of the
    day or just before one. Only counts of values are sorted, never rows. It is
    null where the log is empty.
    """
    days = _histogram(observations.withColumn("day", utc_date("ts")), "day")
    known = _histogram(log).select(F.lit(None).cast("date").alias("day"), "feature", "value", F.lit(0).cast("long").alias("n"), F.col("n").alias("log_n"))
    merged = days.withColumn("log_n", F.lit(0).cast("long")).unionByName(known)
    values = Window.partitionBy("feature").orderBy("value")
    placed = merged.select(
        "day", "feature", "value", "n", F.sum("log_n").over(Window.partitionBy("feature")).alias("log_rows"),
        F.sum("log_n").over(values.rangeBetween(Window.unboundedPreceding, 0)).alias("log_to"),
        F.coalesce(F.sum("log_n").over(values.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("log_before"),
    ).where("day IS NOT NULL")
    own = Window.partitionBy("day", "feature")
    rows, to = F.sum("n").over(own), F.sum("n").over(own.orderBy("value"))
    apart = placed.select("day", "feature", rows.alias("rows"), F.greatest(
        F.abs(F.try_divide("log_to", "log_rows") - to / rows), F.abs(F.try_divide("log_before", "log_rows") - (to - F.col("n")) / rows)).alias("apart"))
    return apart.groupBy("day", "feature").agg(F.max("rows").alias("observations"), F.max("apart").alias("distance"))
