"""Reading the stored tables and session helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table `<folder>/<name>.parquet`, as a plain scan: filters and column choices reach the files."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def where_parsed(rows: DataFrame, condition: str) -> DataFrame:
    """Rows that meet a condition on columns that are costly to work out, each worked out once."""
    # Spark moves a filter below the columns it reads, which would parse the text once for each of them.
    # It leaves a filter where it is that also reads a column like the partition's number.
    return rows.withColumn("_part", F.spark_partition_id()).where(f"({condition}) AND _part >= 0").drop("_part")


def use_utc(spark: SparkSession) -> None:
    """Jobs read and show times in UTC; the library's own calendar math does not depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the checkpoint folder that the cluster shares; a local session gets its own."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession) or tempfile.mkdtemp(prefix="roadgauge-"))
    return df.checkpoint()


def hadoop_path(spark: SparkSession, name: str):
    """A path and its file system, whichever store it is in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_whole(spark: SparkSession, target: str, write: Callable[[str], None]) -> bool:
    """Let ``write`` fill a new folder, then show it as ``target`` by one rename; false if that was there before.

    Until then the folder has a hidden name beside the target, so readers
    never see half of it, and a write that stopped midway leaves no trace for them.
    """
    path, files = hadoop_path(spark, target)
    if files.exists(path):
        return False
    parent, last = target.rsplit("/", 1)
    hidden = f"{parent}/_{last.replace('=', '-')}-{uuid.uuid4().hex}"
    write(hidden)
    if not files.rename(hadoop_path(spark, hidden)[0], path):
        raise OSError(f"{target} could not be put in place")
    return True
