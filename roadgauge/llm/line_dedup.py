"""Removal of repeated passages, found as overlapping windows of three lines.

Every three consecutive lines of a document are hashed. Where a window also
stands earlier in the corpus, its three lines go; overlapping windows together
cover whole passages. Only hashes and positions are shuffled to find them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.llm.common import table

LINES = 3
#: All white space of Unicode.
BLANKS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For each document with repeated passages: doc_id, row_hash and the positions of the lines to remove.

    Windows run over lines that aren't blank, without white space at their
    ends. A window's first place is the one with the smallest doc_id, then
    text hash, then position; a null doc_id comes first.
    """
    filled = F.filter(F.transform(_lines(F.col("text")), lambda x, i: F.struct(F.trim(x, F.lit(BLANKS)).alias("line"), i.alias("at"))),
                      lambda x: x["line"] != "")

    def window(i: Column) -> Column:
        own = [F.get(F.col("filled"), i + k) for k in range(LINES)]
        words = [x["line"] for x in own]
        return F.struct(F.xxhash64(*words).alias("a"), F.xxhash64(F.lit(1), *words).alias("b"), F.array(*[x["at"] for x in own]).alias("at"))

    windows = (
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"), filled.alias("filled"))
        .where(F.size("filled") >= LINES)
        .select("doc_id", "row_hash", F.explode(F.transform(F.sequence(F.lit(0), F.size("filled") - LINES), window)).alias("w"))
        .select("doc_id", "row_hash", "w.*")
    )
    place = F.struct("doc_id", "row_hash", F.col("at")[0].alias("at"))
    # Equal rows give equal places, which are no repetition.
    often = (
        windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(~F.col("first").eqNullSafe(F.col("last"))).drop("last")
    )
    later = windows.join(often, ["a", "b"]).where(~place.eqNullSafe(F.col("first")))
    return (
        later.select("doc_id", "row_hash", F.explode("at").alias("at")).groupBy("doc_id", "row_hash")
        .agg(F.collect_set("at").alias("removed"))
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` without later occurrences of repeated three-line passages, and `removed_lines`, how many lines went.

    Other lines stay as they are, blank ones too; a document with fewer than
    three filled lines is never changed, and one that is all repetition ends up
    without filled lines. A null text stays null. Equal rows are one
    document. Further columns are kept; one named `removed_lines` is replaced.
    """
    found = repeated_lines(docs).select(
        F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash"), F.col("removed").alias("_removed"))
    joined = docs.drop("removed_lines").withColumn("_row", F.xxhash64("doc_id", "text")).join(
        found, (F.col("_row") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")

    def left(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    # As the item of a list, the lines are split once a text and not once a line.
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.transform(F.array(_lines(F.col("text"))), left)[0])
    return joined.withColumns({"text": text, "removed_lines": F.coalesce(F.size("_removed"), F.lit(0))}).drop(
        "_id", "_hash", "_removed", "_row")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with its text after removal of repeated passages."""
    return remove_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")
