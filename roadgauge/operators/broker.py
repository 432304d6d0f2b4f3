"""Health of the stored broker records: partitions, shapes, lateness, resends, keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgauge.constants import LATE_SECONDS
from roadgauge.functions.timeparse import utc_date


def delay_seconds(later="kafka_ts", earlier="ts"):
    """later - earlier in seconds, exact to the microsecond."""
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))).cast("double") / F.lit(1_000_000.0)


def partition_stats(messages: DataFrame) -> DataFrame:
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("kafka_ts").alias("first_kafka_ts"),
        F.max("kafka_ts").alias("last_kafka_ts"),
    )


def shape_mix(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy(
        "topic", utc_date("kafka_ts").alias("day"), F.coalesce(F.col("shape"), F.lit("other")).alias("shape")
    ).agg(F.count(F.lit(1)).alias("records"), F.count_if("is_valid").alias("valid"))


def _readable(c: str) -> Column:
    """Bytes as UTF-8 text, malformed ones as replacement characters."""
    return F.make_valid_utf8(F.col(c).cast("string"))


def resent_records(messages: DataFrame) -> DataFrame:
    """(topic, key, value) groups sent more than once, with their broker time span."""
    return (
        messages.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .groupBy("topic", "key", "value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("kafka_ts").alias("first_kafka_ts"),
             F.max("kafka_ts").alias("last_kafka_ts"))
        .where(F.col("copies") > 1)
        .select("topic", _readable("key").alias("camera_id"), _readable("value").alias("value_text"),
                "copies", "first_kafka_ts", "last_kafka_ts")
    )


def lateness_profile(obs: DataFrame, late_s: int = LATE_SECONDS) -> DataFrame:
    d = obs.select("camera_id", utc_date("ts").alias("day"), delay_seconds().alias("delay"))
    return d.groupBy("camera_id", "day").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("delay") > late_s).alias("late"),
        F.max("delay").alias("max_delay_s"),
    )


def lag_by_minute(decoded: DataFrame, late_s: int = LATE_SECONDS) -> DataFrame:
    minute = F.timestamp_micros(F.floor(F.unix_micros("kafka_ts") / F.lit(60_000_000)) * F.lit(60_000_000))
    lag = F.when(F.col("is_valid"), delay_seconds())
    return decoded.select(minute.alias("minute"), "is_valid", lag.alias("lag")).groupBy("minute").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
        F.count_if(F.col("lag") > late_s).alias("late"),
        F.max("lag").alias("max_lag_s"),
    )


def heavy_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of keyed records.

    Counting per key is an ordinary aggregation: it combines map-side, so the
    hot key itself costs one partial row per task, and the filter keeps at
    most 1/min_share keys. Counts are exact, well inside any sketch error.
    """
    keyed = messages.where(F.col("key").isNotNull()).select("key")
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    n = keyed.select(F.count(F.lit(1))).scalar()
    return (
        counts.select(_readable("key").alias("key"), "records", (F.col("records") / n).alias("share"))
        .where(F.col("share") >= F.lit(min_share))
    )
