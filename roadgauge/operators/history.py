"""Durable tables that reruns and resends cannot grow.

``merge_history`` keeps one row per (camera_id, ts): the observation with the
greatest (kafka_ts, topic, partition, offset). The winner is a maximum, so
merging the same input again, or any split of it in any order, yields the
same table. Each merge appends only the rows that beat what the table
already holds, so a rerun writes nothing; the table is partitioned by the
observation's UTC date.

``ingest_new_frames`` turns only frames not seen before into observations and
records their ids, so each frame gives one row however often it is offered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.functions.timeparse import utc_date
from roadgauge.operators.frames import frame_observations

HISTORY_COLUMNS = ("camera_id", "ts", "event_date", "location", "car", "motorbike", "bus", "truck",
                   "total_vehicles", "traffic_status", "kafka_ts", "offset")
_ORDER = ("kafka_ts", "topic", "partition", "offset")
_CARRIED = ("location", "car", "motorbike", "bus", "truck", "total_vehicles", "traffic_status")


def _best(df: DataFrame) -> DataFrame:
    best = F.max(F.struct(*[F.col(c).alias(f"_{c}") for c in _ORDER], *_CARRIED)).alias("b")
    flat = df.groupBy("camera_id", "ts").agg(best)
    return flat.select(
        "camera_id", "ts", *[F.col(f"b._{c}").alias(c) for c in _ORDER], *[F.col(f"b.{c}").alias(c) for c in _CARRIED]
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return _best(spark.read.parquet(path)).withColumn("event_date", utc_date("ts")).select(*HISTORY_COLUMNS)


def merge_history(spark: SparkSession, observations: DataFrame, path: str) -> None:
    """Upsert clean observations into the history table at ``path``."""
    new = _best(observations)
    if _exists(spark, path):
        cur = _best(spark.read.parquet(path)).select(
            "camera_id", "ts", F.struct(*[F.col(c) for c in _ORDER]).alias("_cur")
        )
        mine = F.struct(*[F.col(c) for c in _ORDER])
        new = new.join(cur, ["camera_id", "ts"], "left").where(
            F.col("_cur").isNull() | (mine > F.col("_cur"))
        ).drop("_cur")
    new.withColumn("event_date", utc_date("ts")).write.mode("append").partitionBy("event_date").parquet(path)


def ingest_new_frames(spark: SparkSession, frames: DataFrame, detections: DataFrame, cameras: DataFrame,
                      state: str) -> None:
    """Observations of frames not processed before; their ids are recorded under ``state``."""
    done_path = state.rstrip("/") + "/processed"
    obs_path = state.rstrip("/") + "/observations"
    todo = frames
    if _exists(spark, done_path):
        todo = frames.join(spark.read.parquet(done_path), "frame_id", "left_anti")
    obs = frame_observations(todo, detections, cameras)
    # Observations first, then the record of processed ids: a crash between the
    # two only repeats identical rows, which reading collapses by frame_id.
    obs.write.mode("append").parquet(obs_path)
    todo.select("frame_id").distinct().write.mode("append").parquet(done_path)


def read_ingested(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(state.rstrip("/") + "/observations").dropDuplicates(["frame_id"])
