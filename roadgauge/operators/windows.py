"""Sliding event-time windows over camera observations.

A window is [start, start + length) with starts on multiples of ``step``
since the epoch; with the defaults (180 s, 15 s) each row falls into exactly
twelve windows. A window is complete when it holds exactly ``size`` rows.

Rows are gathered by time slot, the part that step and length share, and the
slots by stretches of time; each slot then looks ahead over the slots that a
window can reach. So a row is shuffled about twice, and not once for every
window that holds it. A slot keeps no more than one row over ``size``, which
tells that it is over-full: a key that many devices share never gathers its
rows in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.constants import SEQUENCE_LENGTH, SLIDE_SECONDS, WINDOW_SECONDS
from roadgauge.functions.congestion import computed_grade, vehicle_total

SEQUENCE_FIELDS = ("ts", "car", "motorbike", "bus", "truck", "status")
#: Slots are dealt out in stretches of so many windows' length.
STRETCH_WINDOWS = 20


def window_starts(ts: Column, length_s: int = WINDOW_SECONDS, step_s: int = SLIDE_SECONDS) -> Column:
    """Array of the start times of every window holding ``ts`` (null time: none)."""
    step_us = step_s * 1_000_000
    n = -(-length_s // step_s)
    us = F.unix_micros(ts)
    last = F.floor(us / F.lit(step_us)) * F.lit(step_us)
    starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: last - k * F.lit(step_us))
    # With a length that is not a multiple of the step, the oldest start may not reach ts.
    starts = F.filter(starts, lambda s: s + F.lit(length_s * 1_000_000) > us)
    return F.transform(starts, lambda s: F.timestamp_micros(s))


def assign_windows(obs: DataFrame, keys=("camera_id",), length_s: int = WINDOW_SECONDS,
                   step_s: int = SLIDE_SECONDS) -> DataFrame:
    """One row per (row, window holding it), with ``window_start`` and ``window_end``."""
    out = obs.select("*", F.explode(window_starts(F.col("ts"), length_s, step_s)).alias("window_start"))
    return out.withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {length_s} SECONDS"))


def _windows_of_slots(slots: DataFrame, keys: list[str], values: list[str], length_s: int, step_s: int) -> DataFrame:
    """Every window that holds a slot: its first slot's number and the slots inside, each with its ``values``.

    ``slots`` has one row for each key and ``_slot``, in units of what length and step share.
    """
    slot_s = math.gcd(length_s, step_s)
    span, stride = length_s // slot_s, step_s // slot_s
    reach, stretch = span - 1, span * STRETCH_WINDOWS

    def stretch_of(slot: Column) -> Column:
        return F.floor(slot / F.lit(stretch))

    # A slot near the edge of its stretch is seen from the next one too.
    slot = F.col("_slot")
    near = F.array_distinct(F.array(*[stretch_of(slot + F.lit(d)) for d in (-reach, 0, reach)]))
    order = Window.partitionBy(*keys, "_stretch").orderBy("_slot")
    seen = slots.withColumn("_stretch", F.explode(near)).select(
        "*", F.lag("_slot").over(order).alias("_before"),
        F.collect_list(F.struct("_slot", *values)).over(order.rangeBetween(0, reach)).alias("_ahead"),
    ).where(F.col("_stretch") == stretch_of(slot))
    # Each window belongs to its first slot that has a row: it starts there, or in the empty slots before.
    starts = F.sequence(F.greatest(slot - F.lit(reach), F.col("_before") + F.lit(1)), slot)
    starts = F.filter(starts, lambda s: F.pmod(s, F.lit(stride)) == 0)
    return seen.select(*keys, F.explode(starts).alias("_first"), "_ahead").select(
        *keys, "_first", F.filter("_ahead", lambda a: a["_slot"] < F.col("_first") + F.lit(span)).alias("_inside"))


def _slot(length_s: int, step_s: int) -> Column:
    return F.floor(F.unix_micros("ts") / F.lit(math.gcd(length_s, step_s) * 1_000_000)).alias("_slot")


def complete_windows(obs: DataFrame, keys=("camera_id",), size: int = SEQUENCE_LENGTH,
                     length_s: int = WINDOW_SECONDS, step_s: int = SLIDE_SECONDS) -> DataFrame:
    """Windows holding exactly ``size`` rows, each with its rows as a sorted ``sequence``.

    ``obs`` needs the keys, ts, the four counts and traffic_status. The
    sequence is sorted by (ts, car, motorbike, bus, truck, status), copies kept.
    """
    keys = list(keys)
    rows = obs.where(F.col("ts").isNotNull()).select(
        *keys, _slot(length_s, step_s),
        F.struct("ts", "car", "motorbike", "bus", "truck", F.col("traffic_status").alias("status")).alias("_row"),
    )
    in_slot = F.row_number().over(Window.partitionBy(*keys, "_slot").orderBy("_row"))
    slots = (
        rows.withColumn("_no", in_slot).where(F.col("_no") <= size + 1)
        .groupBy(*keys, "_slot").agg(F.collect_list("_row").alias("_rows"))
    )
    found = (
        _windows_of_slots(slots, keys, ["_rows"], length_s, step_s)
        .select(*keys, "_first", F.flatten(F.transform("_inside", lambda a: a["_rows"])).alias("_rows"))
        .where(F.size("_rows") == size)
    )
    start_us = F.col("_first") * F.lit(math.gcd(length_s, step_s) * 1_000_000)
    return found.select(
        *keys, F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(length_s * 1_000_000)).alias("window_end"),
        F.sort_array("_rows").alias("sequence"),
    )


def window_counts(obs: DataFrame, counts: dict[str, Column], keys=("camera_id",), length_s: int = WINDOW_SECONDS,
                  step_s: int = SLIDE_SECONDS) -> DataFrame:
    """For every window with a row, how many of its rows meet each condition in ``counts``.

    Rows are counted by slot first, so only counts are shuffled and windows are never spread over their rows.
    """
    keys, names = list(keys), list(counts)
    slots = obs.where(F.col("ts").isNotNull()).withColumn("_slot", _slot(length_s, step_s)).groupBy(*keys, "_slot").agg(
        *[F.count_if(c).alias(n) for n, c in counts.items()])

    def total(name: str) -> Column:
        return F.aggregate("_inside", F.lit(0).cast("long"), lambda t, a: t + a[name]).alias(name)

    return _windows_of_slots(slots, keys, names, length_s, step_s).select(*keys, *map(total, names))


def window_fill(obs: DataFrame, keys=("camera_id",), size: int = SEQUENCE_LENGTH,
                length_s: int = WINDOW_SECONDS, step_s: int = SLIDE_SECONDS) -> DataFrame:
    """Per key: windows holding 1..size-1 rows, exactly size rows, and more."""
    keys = list(keys)
    return window_counts(obs, {"n": F.lit(True)}, keys, length_s, step_s).groupBy(*keys).agg(
        F.count_if(F.col("n") < size).alias("short_windows"),
        F.count_if(F.col("n") == size).alias("complete_windows"),
        F.count_if(F.col("n") > size).alias("over_windows"),
    )


def gap_filled_windows(obs: DataFrame, size: int = SEQUENCE_LENGTH, step_s: int = SLIDE_SECONDS, most_filled: int = 4) -> DataFrame:
    """Windows of ``size`` slots that end in an observed slot, short gaps filled from the slot before.

    A slot has the counts of its latest observation; an empty one takes those
    of the latest slot with some, up to ``most_filled`` slots earlier. Each
    window has window_start, window_end, filled_slots and its slots in order as
    ``sequence``, whose times are the slots' starts.
    """
    counts = ("car", "motorbike", "bus", "truck")
    order = ("ts", "kafka_ts", "topic", "partition", "offset")
    slots = obs.where(F.col("ts").isNotNull()).groupBy("camera_id", _slot(step_s, step_s)).agg(
        F.max(F.struct(*order, *counts)).alias("r")).select("camera_id", "_slot", *[f"r.{c}" for c in counts])
    reach, stretch = size - 1 + most_filled, size * STRETCH_WINDOWS
    slot = F.col("_slot")

    def stretch_of(at: Column) -> Column:
        return F.floor(at / F.lit(stretch))

    # A slot near the end of its stretch is seen from the next one too.
    near = F.array_distinct(F.array(stretch_of(slot), stretch_of(slot + F.lit(reach))))
    series = Window.partitionBy("camera_id", "_stretch")
    seen = slots.withColumn("_stretch", F.explode(near)).withColumn("_next", F.lead("_slot").over(series.orderBy("_slot")))
    # Each slot fills those after it once; windows then only gather slots that lie side by side.
    steps = seen.withColumn("_at", F.explode(F.sequence(slot, F.least(slot + F.lit(most_filled), F.col("_next") - F.lit(1)))))
    start = F.timestamp_micros(F.col("_at") * F.lit(step_s * 1_000_000))
    filled = (F.col("_at") > slot).alias("filled")
    last = series.orderBy("_at")
    ended = last.rowsBetween(1 - size, 0)
    found = steps.select(
        "camera_id", "_stretch", "_at", filled, F.lag("_at", size - 1).over(last).alias("_first"),
        F.collect_list(F.struct(start.alias("ts"), *counts, filled)).over(ended).alias("sequence"),
        F.sum(filled.cast("int")).over(ended).cast("int").alias("filled_slots"),
    ).where(~F.col("filled") & (F.col("_first") == F.col("_at") - F.lit(size - 1)) & (F.col("_stretch") == stretch_of(F.col("_at"))))
    start_us = F.col("_first") * F.lit(step_s * 1_000_000)
    return found.select("camera_id", F.timestamp_micros(start_us).alias("window_start"),
                        F.timestamp_micros(start_us + F.lit(size * step_s * 1_000_000)).alias("window_end"), "sequence", "filled_slots")


def window_congestion(sequences: DataFrame, keys=("camera_id",)) -> DataFrame:
    """Vehicle total, latest and highest computed grade of each complete window."""
    keys = list(keys)
    graded = F.transform(
        "sequence", lambda r: computed_grade(r["car"], r["motorbike"], r["bus"], r["truck"])
    )
    total = F.aggregate(
        "sequence", F.lit(0).cast("bigint"),
        lambda acc, r: acc + vehicle_total(r["car"], r["motorbike"], r["bus"], r["truck"]).cast("bigint"),
    )
    return sequences.select(
        *keys, "window_start", "window_end",
        total.alias("total_vehicles"),
        F.element_at(graded, -1).alias("latest_grade"),
        F.array_max(graded).alias("max_grade"),
    )


def top_windows(congestion: DataFrame, n: int = 3, keys=("camera_id",)) -> DataFrame:
    """The ``n`` windows with the largest vehicle total per key, ties to the earlier start.

    A per-key top-n: Spark plans the rank filter as a group limit before the
    shuffle, so each task keeps only its local top rows.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("total_vehicles").desc(), F.col("window_start").asc())
    return (
        congestion.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(*keys, F.col("rank").cast("int"), "window_start", "total_vehicles", "max_grade")
    )
