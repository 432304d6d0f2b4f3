"""Frames and detector boxes: outcomes, vehicle counts and observations.

A frame is good when its download has no error, its URL is non-empty and its
body starts with the JPEG marker FF D8. Boxes are joined to frames by
frame_id with a shuffle on frame_id only: frame ids are unique, so no key is
hot however the cameras are skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.constants import LOCAL_OFFSET_HOURS, VEHICLE_CLASSES, VEHICLE_NAMES
from roadgauge.functions.congestion import computed_grade, vehicle_total
from roadgauge.operators.series import previous_row, running_count, with_bucket

JPEG_MAGIC = bytes([0xFF, 0xD8])
#: Header and length of a camera's small grey images: 160 x 96 pixels of one byte.
GREY_HEADER = b"P5\n160 96\n255\n"
GREY_BYTES = len(GREY_HEADER) + 160 * 96


def _has_url() -> Column:
    return F.col("image_url").isNotNull() & (F.col("image_url") != F.lit(""))


def _is_jpeg() -> Column:
    return F.coalesce(F.substring("content", 1, 2) == F.lit(JPEG_MAGIC), F.lit(False))


def is_grey_image() -> Column:
    """Whether ``image`` is one of the small grey images, header and pixels complete."""
    return (F.length("image") == GREY_BYTES) & (F.substring("image", 1, len(GREY_HEADER)) == F.lit(GREY_HEADER))


def class_names() -> Column:
    """COCO class id → vehicle name, null for classes that are not vehicles."""
    pairs = []
    for k, v in VEHICLE_CLASSES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def vehicle_boxes(detections: DataFrame) -> DataFrame:
    """One row per distinct vehicle box, with its class name."""
    named = detections.dropDuplicates(["frame_id", "box_no"]).withColumn(
        "vehicle", F.try_element_at(class_names(), F.col("class_id"))
    )
    return named.where(F.col("vehicle").isNotNull()).select(
        "frame_id", "box_no", "class_id", "vehicle", "confidence", "bbox"
    )


def frame_outcomes(frames: DataFrame) -> DataFrame:
    """One row per frame_id with the first outcome that applies."""
    outcome = (
        F.when(~_has_url(), F.lit("no_url"))
        .when(F.col("error").isNull() & _is_jpeg(), F.lit("ok"))
        .when(F.col("error").isNull(), F.lit("undecodable"))
        .when(F.col("error") == F.lit("timeout"), F.lit("timeout"))
        .when(F.col("http_status").between(400, 599), F.lit("http_error"))
        .otherwise(F.lit("other_error"))
    )
    return (
        frames.select(
            "frame_id", "camera_id", "captured_at", outcome.alias("outcome"), "attempts", "http_status",
            F.length("content").cast("bigint").alias("content_bytes"),
        )
        .dropDuplicates(["frame_id"])
    )


def good_frames(frames: DataFrame) -> DataFrame:
    """Distinct decodable frames (image bytes dropped straight away)."""
    ok = F.col("error").isNull() & _has_url() & _is_jpeg()
    return frames.where(ok).select("frame_id", "camera_id", "captured_at").dropDuplicates(["frame_id"])


def vehicle_counts(frames: DataFrame, detections: DataFrame) -> DataFrame:
    """Boxes per class for every good frame; frames without boxes count zeros."""
    return _counted(good_frames(frames), detections)


def _counted(good: DataFrame, detections: DataFrame) -> DataFrame:
    boxes = detections.dropDuplicates(["frame_id", "box_no"]).select(
        "frame_id", F.try_element_at(class_names(), F.col("class_id")).alias("vehicle")
    )
    per_frame = boxes.groupBy("frame_id").agg(
        *[F.count_if(F.col("vehicle") == F.lit(n)).cast("int").alias(n) for n in VEHICLE_NAMES],
        F.count_if(F.col("vehicle").isNull()).cast("int").alias("other_boxes"),
    )
    joined = good.join(per_frame, "frame_id", "left")
    return joined.select(
        "frame_id", "camera_id", "captured_at",
        *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in (*VEHICLE_NAMES, "other_boxes")],
    )


def frame_observations(frames: DataFrame, detections: DataFrame, cameras: DataFrame) -> DataFrame:
    """Graded observations of good frames, with the registry location as stored."""
    return observe_frames(good_frames(frames), detections, cameras)


def observe_frames(good: DataFrame, detections: DataFrame, cameras: DataFrame) -> DataFrame:
    """``frame_observations`` of frames that ``good_frames`` has already chosen."""
    counts = _counted(good, detections)
    reg = cameras.select("camera_id", "location")
    j = counts.join(reg, "camera_id", "left")
    return j.select(
        "frame_id", "camera_id", "location", F.col("captured_at").alias("ts"),
        *VEHICLE_NAMES,
        vehicle_total().cast("int").alias("total_vehicles"),
        computed_grade().alias("traffic_status"),
    )


def fetch_report(outcomes: DataFrame, cameras: DataFrame) -> DataFrame:
    kinds = ("ok", "no_url", "undecodable", "timeout", "http_error", "other_error")
    per = outcomes.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("frames"),
        *[F.count_if(F.col("outcome") == F.lit(k)).alias(k) for k in kinds],
        F.sum(F.col("attempts").cast("long")).alias("attempts"),
    )
    reg = cameras.select("camera_id", F.lit(True).alias("registered"))
    return per.join(reg, "camera_id", "left").select(
        "camera_id", F.coalesce("registered", F.lit(False)).alias("registered"), "frames", *kinds, "attempts",
        (F.col("ok") / F.col("frames")).alias("ok_share"),
    )


def capture_intervals(outcomes: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Gaps between consecutive frames per camera, classified by the capture cadence."""
    order = ["captured_at", "frame_id"]
    d = with_bucket(outcomes.select("camera_id", *order), "captured_at", bucket_seconds)
    d = previous_row(d, ["camera_id"], order, ["captured_at"]).where(F.col("prev_captured_at").isNotNull())
    gap = (F.unix_micros("captured_at") - F.unix_micros("prev_captured_at")).cast("double") / F.lit(1e6)
    g = d.select("camera_id", gap.alias("gap"))
    return g.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.count_if((F.col("gap") >= 14) & (F.col("gap") < 16)).alias("on_cadence"),
        F.count_if((F.col("gap") >= 16) & (F.col("gap") <= 60)).alias("slow"),
        F.count_if(F.col("gap") > 60).alias("breaks"),
        F.count_if(F.col("gap") < 14).alias("other"),
        F.percentile_approx("gap", 0.5, 1_000_000).alias("median_gap_s"),
    )


def topic_delivery(ingested: DataFrame, clean: DataFrame) -> DataFrame:
    """Per camera: ingested frames found on the topic, missing ones, and topic records matching none."""
    keys = ["camera_id", "ts", "car", "motorbike", "bus", "truck"]
    topic_keys = clean.select(*keys).distinct().withColumn("_on_topic", F.lit(True))
    ing = ingested.select(*keys).join(topic_keys, keys, "left")
    per_ing = ing.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("ingested"), F.count_if(F.col("_on_topic").isNotNull()).alias("delivered")
    )
    ing_keys = ingested.select(*keys).distinct()
    unmatched = clean.select(*keys).join(ing_keys, keys, "left_anti").groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("unmatched_records")
    )
    return per_ing.join(unmatched, "camera_id", "left").select(
        "camera_id", "ingested", "delivered", (F.col("ingested") - F.col("delivered")).alias("missing"),
        F.coalesce("unmatched_records", F.lit(0)).cast("bigint").alias("unmatched_records"),
    )


def gaps_by_local_hour(outcomes: DataFrame) -> DataFrame:
    """Per camera and local hour of day: gaps that begin there, and the silent time of breaks that falls there."""
    order, day, hour = ["captured_at", "frame_id"], 86_400_000_000, 3_600_000_000
    rows = with_bucket(outcomes.select("camera_id", *order), "captured_at")
    rows = previous_row(rows, ["camera_id"], order, ["captured_at"]).where(F.col("prev_captured_at").isNotNull())
    shift = F.lit(LOCAL_OFFSET_HOURS * hour)
    gaps = rows.select("camera_id", (F.unix_micros("prev_captured_at") + shift).alias("from"), (F.unix_micros("captured_at") + shift).alias("to"))
    gap = F.col("to") - F.col("from")
    begun = gaps.select(
        "camera_id", F.floor(F.pmod("from", F.lit(day)) / hour).cast("int").alias("local_hour"), F.lit(1).alias("gap"),
        gap.between(16_000_000, 60_000_000).cast("int").alias("slow"), (gap > 60_000_000).cast("int").alias("break"), F.lit(0).cast("long").alias("us"))

    def until(t: str) -> Column:
        """How much time up to ``t`` lies in the local hour, over all days."""
        within = F.pmod(F.col(t), F.lit(day)) - F.col("local_hour") * F.lit(hour)
        return F.floor(F.col(t) / day) * F.lit(hour) + F.greatest(F.lit(0), F.least(within, F.lit(hour)))

    silent = (
        gaps.where(gap > 60_000_000).withColumn("local_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select("camera_id", "local_hour", F.lit(0).alias("gap"), F.lit(0).alias("slow"), F.lit(0).alias("break"), (until("to") - until("from")).alias("us"))
        .where("us > 0")
    )
    return begun.union(silent).groupBy("camera_id", "local_hour").agg(
        F.sum("gap").alias("gaps"), F.sum("slow").alias("slow"), F.sum("break").alias("breaks"), (F.sum("us") / 1e6).alias("silent_s"))


def frozen_stretches(images: DataFrame) -> DataFrame:
    """Runs of two or more equal images in a row, per camera.

    Null and broken images are passed over; images stored twice count once.
    Images are compared by a digest, so their bytes are never sorted.
    """
    order = ["captured_at", "image_id"]
    rows = images.where(is_grey_image()).select("camera_id", *order, F.sha2("image", 256).alias("digest")).dropDuplicates(["image_id"])
    rows = previous_row(with_bucket(rows, "captured_at"), ["camera_id"], order, ["digest"])
    rows = rows.withColumn("_new", ~F.col("digest").eqNullSafe(F.col("prev_digest")))
    runs = running_count(rows, ["camera_id"], order, "_new", "_run").groupBy("camera_id", "_run").agg(
        F.min(F.struct(*order)).alias("first"), F.max("captured_at").alias("frozen_to"), F.count(F.lit(1)).alias("images"))
    return runs.where("images > 1").select("camera_id", F.col("first.image_id").alias("first_image_id"),
                                           F.col("first.captured_at").alias("frozen_from"), "frozen_to", "images")
