"""Ordered per-camera series: previous row, running counts, sessions, runs.

A plain ``Window.partitionBy(camera)`` would put a whole camera into one task;
the shared factory-default key alone can carry a large share of all rows. So
every ordered operator here partitions by (camera, time bucket) instead and
stitches the buckets together through a small per-bucket table:

* the previous row of a bucket's first row is the last row of the nearest
  earlier non-empty bucket of the same camera;
* a running count is the count within the bucket plus a prefix sum over the
  earlier buckets' totals.

The per-bucket tables hold one row per (camera, bucket), so their windows are
short whatever the skew, and joins back use the (camera, bucket) partitioning
the big side already has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.constants import SESSION_GAP_SECONDS, SLIDE_SECONDS
from roadgauge.functions.congestion import computed_grade, congestion_score, is_heavy

BUCKET_SECONDS = 3600
_B = "_bucket"


def in_buckets(obs: DataFrame, keys=("camera_id",), ts: str = "ts") -> DataFrame:
    """Observations with their bucket, each bucket's in one place.

    Once such a table is cached, ``sessions`` and ``heavy_episodes`` find its
    rows where they need them and shuffle only what they sum up.
    """
    return with_bucket(obs, ts).repartition(*keys, _B)


def _own_bucket(obs: DataFrame) -> list[str]:
    return [_B] if _B in obs.columns else []


def with_bucket(df: DataFrame, ts: str = "ts", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds the time bucket, unless ``in_buckets`` has done so."""
    if _B in df.columns:
        return df
    return df.withColumn(_B, F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)))


def previous_row(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """Adds ``prev_<c>`` for every carried column: the value on the row just before in ``order``.

    ``df`` must already have the bucket column (see ``with_bucket``).
    """
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    df = df.select("*", F.row_number().over(w).alias("_pos"),
                   *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry])
    last = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c).alias(c) for c in carry])
    tails = df.groupBy(*keys, _B).agg(F.max(last).alias("_last"))
    tails = tails.select(*keys, _B, F.lag("_last").over(Window.partitionBy(*keys).orderBy(_B)).alias("_before"))
    joined = df.join(tails, [*keys, _B], "left")
    for c in carry:
        joined = joined.withColumn(
            f"prev_{c}", F.when(F.col("_pos") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"prev_{c}"))
        )
    return joined.drop("_before", "_pos")


def running_count(df: DataFrame, keys: list[str], order: list[str], flag: str, name: str) -> DataFrame:
    """Adds ``name``: how many rows up to and including this one have ``flag`` true."""
    inc = F.col(flag).cast("long")
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_inb", F.sum(inc).over(w))
    per = df.groupBy(*keys, _B).agg(F.sum(inc).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(*keys, _B, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return df.join(per, [*keys, _B], "left").withColumn(name, F.col("_base") + F.col("_inb")).drop("_base", "_inb")


def _gap_us(a: str, b: str):
    return F.unix_micros(F.col(a)) - F.unix_micros(F.col(b))


def sessions(obs: DataFrame, keys=("camera_id",), order_tiebreak=("offset",),
             gap_s: int = SESSION_GAP_SECONDS, cadence_s: int = SLIDE_SECONDS,
             bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Capture sessions: a new one starts where the gap to the previous row exceeds ``gap_s``."""
    keys = list(keys)
    order = ["ts", *order_tiebreak]
    df = with_bucket(obs.select(*keys, *order, *_own_bucket(obs)), "ts", bucket_seconds)
    df = previous_row(df, keys, order, ["ts"])
    df = df.withColumn(
        "_start", F.col("prev_ts").isNull() | (_gap_us("ts", "prev_ts") > F.lit(gap_s * 1_000_000))
    )
    df = running_count(df, keys, order, "_start", "session_no")
    out = df.groupBy(*keys, "session_no").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("observations")
    )
    expected = F.floor(_gap_us("end_ts", "start_ts") / F.lit(cadence_s * 1_000_000)) + F.lit(1)
    return out.select(
        *keys, F.col("session_no").cast("int"), "start_ts", "end_ts", "observations",
        expected.cast("bigint").alias("expected_cycles"),
        F.greatest(expected - F.col("observations"), F.lit(0)).cast("bigint").alias("missing_cycles"),
    )


def grade_transitions(obs: DataFrame, keys=("camera_id",), order_tiebreak=("offset",),
                      max_gap_s: int = SESSION_GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Counts of computed-grade moves between consecutive rows at most ``max_gap_s`` apart."""
    keys = list(keys)
    order = ["ts", *order_tiebreak]
    df = with_bucket(obs.select(*keys, *order, computed_grade().alias("grade")), "ts", bucket_seconds)
    df = previous_row(df, keys, order, ["ts", "grade"])
    pairs = df.where(F.col("prev_ts").isNotNull() & (_gap_us("ts", "prev_ts") <= F.lit(max_gap_s * 1_000_000)))
    counts = pairs.groupBy(*keys, F.col("prev_grade").alias("from_grade"), F.col("grade").alias("to_grade")).agg(
        F.count(F.lit(1)).alias("transitions")
    )
    w = Window.partitionBy(*keys, "from_grade")
    return counts.select(
        *keys, "from_grade", "to_grade", "transitions",
        (F.col("transitions") / F.sum("transitions").over(w)).alias("share"),
    )


def heavy_episodes(obs: DataFrame, keys=("camera_id",), order_tiebreak=("offset",), min_rows: int = 4,
                   max_gap_s: int = SESSION_GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS,
                   with_alert: bool = False) -> DataFrame:
    """Maximal runs of heavily congested rows, each within ``max_gap_s`` of the last, of at least ``min_rows``.

    With ``with_alert`` the result also has ``alert_ts``, the time of the
    run's ``min_rows``-th row, found through each row's running index.
    """
    keys = list(keys)
    order = ["ts", *order_tiebreak]
    df = obs.select(
        *keys, *order, *_own_bucket(obs),
        computed_grade().alias("grade"),
        congestion_score().alias("score"),
    ).withColumn("heavy", is_heavy("grade"))
    df = with_bucket(df, "ts", bucket_seconds)
    df = previous_row(df, keys, order, ["ts", "heavy"])
    df = df.withColumn(
        "_start",
        F.col("heavy")
        & (F.col("prev_ts").isNull() | ~F.coalesce(F.col("prev_heavy"), F.lit(False))
           | (_gap_us("ts", "prev_ts") > F.lit(max_gap_s * 1_000_000))),
    )
    df = running_count(df, keys, order, "_start", "run_no")
    if with_alert:
        df = running_count(df.withColumn("_one", F.lit(True)), keys, order, "_one", "_idx")
    df = df.where("heavy")
    extra = [F.min("_idx").alias("_first_idx")] if with_alert else []
    runs = df.groupBy(*keys, "run_no").agg(
        *extra,
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("observations"),
        F.max("grade").alias("peak_grade"),
        F.avg("score").alias("mean_score"),
    ).where(F.col("observations") >= min_rows)
    w = Window.partitionBy(*keys).orderBy("start_ts")
    runs = runs.withColumn("episode_no", F.row_number().over(w).cast("int"))
    cols = [*keys, "episode_no", "start_ts", "end_ts", "observations", "peak_grade", "mean_score"]
    if not with_alert:
        return runs.select(*cols)
    nth = df.select(*keys, F.col("_idx").alias("_alert_idx"), F.col("ts").alias("alert_ts"))
    runs = runs.withColumn("_alert_idx", F.col("_first_idx") + F.lit(min_rows - 1))
    return runs.join(nth, [*keys, "_alert_idx"], "left").select(*cols, "alert_ts")
