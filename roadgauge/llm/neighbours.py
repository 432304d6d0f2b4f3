"""Nearest neighbours by cross-polytope hashing.

Fast Hadamard transforms with random signs rotate each vector, and the signed
axis nearest to it is its bucket in one hash table. A query looks into the
buckets of its nearest few axes in each table, and all vectors found there are
ranked by their inner product with it. Vectors of similar length are hashed
together, so that a few long ones don't push all others into one corner. A
query that finds too few vectors is compared with all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgauge._shipping import ship_by_value
from roadgauge.llm.common import stored, table

TABLES = 8
#: A query looks into one in so many of a table's buckets.
PROBED = 8
#: Vectors of one bucket that a task compares at once; larger buckets are split.
BLOCK = 20_000
#: The longest vector of a band is at most so many times as long as the shortest.
BAND = 1.25
SEED = 11


def rotated(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; the width is a power of two."""
    for s in signs:
        x, half = x * s, 1
        while half < x.shape[1]:
            x = x.reshape(len(x), -1, 2, half)
            x = np.concatenate([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), -1)
            half *= 2
    return x


def buckets(x: np.ndarray, probes: int) -> np.ndarray:
    """For each table, the numbers of the `probes` signed axes nearest to each row: (tables, rows, probes)."""
    width = 1 << max(1, x.shape[1] - 1).bit_length()
    x = np.pad(x, [(0, 0), (0, width - x.shape[1])])
    out = np.empty((TABLES, len(x), probes), np.int64)
    for t, signs in enumerate(np.random.default_rng(SEED).choice([-1.0, 1.0], (TABLES, 3, width))):
        y = rotated(x, signs)
        y = np.concatenate([y, -y], axis=1)
        out[t] = np.argpartition(-y, probes - 1, axis=1)[:, :probes] + t * 2 * width
    return out


def find_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The `k` nearest other rows found for each query among `vectors` (vec_id, embedding): query_id, rank, vec_id, score.

    The score is the inner product in double precision; ties go to the smaller
    vec_id. Rows without an id, and vectors that are null, zero or hold null or
    non-finite numbers, take no part. Equal rows count once. Vectors are
    compared with those of the same length only. Equal vectors are looked up
    once: of each, the k + 1 smallest ids can be in an answer.
    """
    ship_by_value()
    v = F.col("v")
    rows = (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), is_query.alias("is_query"))
        .where(F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
               & F.exists("v", lambda x: x != 0))
        .withColumns({"a": F.xxhash64("v"), "b": F.xxhash64(F.lit(1), "v")})
    )
    place = F.row_number().over(Window.partitionBy("a", "b").orderBy("vec_id"))
    once = rows.select("a", "b", "vec_id", "v").dropDuplicates(["a", "b", "vec_id"])
    asked = rows.where("is_query").select("a", "b", F.col("vec_id").alias("query_id")).distinct()
    known = stored(
        once.withColumn("place", place).where(F.col("place") <= k + 1)
        .groupBy("a", "b").agg(F.min_by("v", "vec_id").alias("v"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .join(asked.select("a", "b").distinct().withColumn("asks", F.lit(True)), ["a", "b"], "left"), "vectors")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    band = F.floor(F.log(norm) / math.log(BAND))
    # For each vector size, a row for each band: doubles have room for some thousands.
    bands: dict[int, dict[int, tuple[float, float]]] = {}
    for r in known.groupBy(F.size("v").alias("size"), band.alias("band")).agg(F.min(norm).alias("low"), F.max(norm).alias("high")).collect():
        bands.setdefault(r["size"], {})[r["band"]] = (r["low"], r["high"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.to_pandas()
            for size, same in part.groupby(part["v"].map(len)):
                x = np.stack(same["v"].to_numpy())
                norms = np.linalg.norm(x, axis=1, keepdims=True)
                asks = same["asks"].notna().to_numpy()
                for number, (shortest, longest) in bands[size].items():
                    own = (same["band"] == number).to_numpy()
                    # One more coordinate makes all vectors equally long, so that the nearest has the largest inner product.
                    even = longest <= shortest * 1.0001
                    stored_as = x[own] if even else np.hstack([x[own] / longest, np.sqrt(np.maximum(0, 1 - (norms[own] / longest) ** 2))])
                    asked_as = x[asks] if even else np.hstack([x[asks] / norms[asks], norms[asks] * 0])
                    probes = max(1, (2 << max(1, stored_as.shape[1] - 1).bit_length()) // PROBED)
                    for query, which, vectors_as, n in ((False, same[own], stored_as, 1), (True, same[asks], asked_as, probes)):
                        for table_keys in buckets(vectors_as, n) if len(which) else ():
                            out = which.loc[which.index.repeat(table_keys.shape[1]), ["a", "b", "v", "ids", "band"]]
                            yield pa.RecordBatch.from_pandas(
                                out.assign(size=size, band=number, bucket=table_keys.ravel(), query=query), schema=schema, preserve_index=False)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("v", pa.list_(pa.float64())), ("ids", pa.list_(pa.int64())),
                        ("size", pa.int64()), ("band", pa.int64()), ("bucket", pa.int64()), ("query", pa.bool_())])
    index = stored(known.select("a", "b", "v", "ids", "asks", band.alias("band")).mapInArrow(
        hashed, "a long, b long, v array<double>, ids array<long>, size long, band long, bucket long, query boolean"), "buckets")
    place_of = ["size", "band", "bucket"]
    # At most one row for each table, signed axis, band and vector size.
    blocks = F.broadcast(index.where("NOT query").groupBy(*place_of).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n")))
    block = F.when(F.col("query"), F.sequence(F.lit(0), F.col("n") - 1)).otherwise(F.array(F.pmod("a", "n").cast("int")))

    def nearest(group: pd.DataFrame) -> pd.DataFrame:
        asks, there = group[group["query"]], group[~group["query"]]
        parts = []
        if len(asks) and len(there):
            against, sizes = np.stack(there["v"].to_numpy()), there["ids"].map(len).to_numpy()
            ids, owner = np.concatenate(there["ids"].to_numpy()), np.repeat(np.arange(len(there)), sizes)
            for at in range(0, len(asks), 256):
                some = asks.iloc[at : at + 256]
                scores = np.stack(some["v"].to_numpy()) @ against.T
                last = min(k + 1, len(there))
                least = -np.partition(-scores, last - 1, axis=1)[:, last - 1]
                for a, b, s, low in zip(some["a"], some["b"], scores, least, strict=True):
                    near = np.flatnonzero((s >= low)[owner])
                    near = near[np.lexsort((ids[near], -s[owner[near]]))][: k + 1]
                    parts.append((a, b, ids[near], s[owner[near]]))
        return pd.DataFrame(parts, columns=["a", "b", "vec_ids", "scores"])

    def compared(rows: DataFrame, *group: str) -> DataFrame:
        return (
            rows.groupBy(*group).applyInPandas(nearest, "a long, b long, vec_ids array<long>, scores array<double>")
            .select("a", "b", F.explode(F.arrays_zip("vec_ids", "scores")).alias("x")).select("a", "b", F.col("x.vec_ids").alias("vec_id"), F.col("x.scores").alias("score"))
        )

    met = stored(compared(index.join(blocks, place_of).withColumn("block", F.explode(block)), *place_of, "block"), "found")
    enough = met.groupBy("a", "b").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") > k)
    few = stored(known.where("asks").join(enough, ["a", "b"], "left_anti").select("a", "b", "v", "ids"), "found-few")
    if not few.isEmpty():
        # All vectors in blocks, against the queries in blocks.
        sides = []
        for rows, others, query in ((few, known, True), (known, few, False)):
            own, theirs = (max(1, math.ceil(t.count() / BLOCK)) for t in (rows, others))
            mine, met_by = F.pmod("a", F.lit(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(theirs - 1)))
            sides.append(rows.select("a", "b", "v", "ids", F.size("v").alias("size"), F.lit(query).alias("query"), mine.alias("i" if query else "j"), met_by.alias("j" if query else "i")))
        met = met.unionByName(compared(sides[0].unionByName(sides[1]), "size", "i", "j"))
    # The last bits of a sum depend on how many rows were multiplied at once.
    found = met.groupBy("a", "b", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("a", "b").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return (
        asked.join(found, ["a", "b"]).where("query_id != vec_id").withColumn("rank", rank).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings for every twentieth vector of the folder, by id."""
    return find_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
