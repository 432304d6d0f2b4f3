"""What the text operators share: table access, word splitting, folds and shared scratch folders."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.sources.tables import checkpoint_root

#: Words are runs of anything but ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A stable fold number of a document: crc32 of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name in the checkpoint folder that driver and executors share.

    Only where the session names no such folder (a local session) is a
    temporary one set.
    """
    root = checkpoint_root(spark)
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadgauge-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back: it is computed once and survives lost executors."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
