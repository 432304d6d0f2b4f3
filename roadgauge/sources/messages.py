"""The observation topic: decoding, cleaning, quarantine and encoding.

Two wire shapes share the topic family. The producer's nested record
``{"timestamp_utc", "location", "total_vehicles", "vehicle_details": {...},
"traffic_status"}`` and the flat record ``{"time", "car", "motorbike", "bus",
"truck", "total", "status"}`` both decode into one canonical observation row.

Decoding is pure Spark SQL (``from_json`` against the union schema, and
``json_object_keys`` where a record's fields don't tell its shape), so it runs
the same way over a stored table, a Kafka source or a file replay stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadgauge.functions.congestion import vehicle_total
from roadgauge.functions.timeparse import format_utc_micros, parse_iso_timestamp
from roadgauge.sources.tables import where_parsed

COUNT_NAMES = ("car", "motorbike", "bus", "truck")

# Union of both wire shapes. Counts are read as 64-bit so that an oversized
# number nulls only its own field; a field of the wrong JSON type is null.
_DETAILS = T.StructType([T.StructField(n, T.LongType()) for n in COUNT_NAMES])
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp_utc", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("total_vehicles", T.LongType()),
        T.StructField("vehicle_details", _DETAILS),
        T.StructField("traffic_status", T.LongType()),
        T.StructField("time", T.StringType()),
        T.StructField("car", T.LongType()),
        T.StructField("motorbike", T.LongType()),
        T.StructField("bus", T.LongType()),
        T.StructField("truck", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("status", T.LongType()),
    ]
)
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNumericLeadingZeros": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# Stored broker record columns, as a Kafka source or a replay folder gives them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

DECODED_COLUMNS = (
    "topic", "partition", "offset", "kafka_ts", "camera_id", "shape", "location", "ts",
    "car", "motorbike", "bus", "truck", "total_vehicles", "traffic_status", "is_valid",
)
CLEAN_COLUMNS = (
    "topic", "partition", "offset", "kafka_ts", "camera_id", "location", "ts",
    "car", "motorbike", "bus", "truck", "total_vehicles", "traffic_status",
)


def _as_int(c: Column) -> Column:
    """A JSON integer that fits in 32 bits, else null."""
    return F.when(c.between(-2147483648, 2147483647), c.cast("int"))


def _text(c: str) -> Column:
    """Bytes as UTF-8 text; null when they aren't valid UTF-8."""
    return F.try_validate_utf8(F.col(c).cast("string"))


def _object(text: Column) -> Column:
    """The record in `text`, which must be one complete JSON object; else null.

    It is read as the only item of a list, so that text after the object, or a
    second object, makes it invalid.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(WIRE_SCHEMA), _JSON_OPTIONS)
    # As a lambda's argument the list is parsed once, though it is read twice.
    return F.get(F.transform(F.array(items), lambda i: F.when(F.size(i) == 1, F.get(i, F.lit(0)))), F.lit(0))


def decode_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode broker records (topic, partition, offset, kafka_ts, key, value).

    Returns the canonical columns plus ``is_valid`` (camera id, time and all
    four counts present). ``keep`` names extra input columns to carry along.
    """
    carried = (*keep, "topic", "partition", "offset", "kafka_ts", "camera_id")
    staged = records.select(*keep, "topic", "partition", "offset", "kafka_ts", _text("key").alias("camera_id"), _text("value").alias("_text"))
    staged = staged.select(*carried, "_text", _object(F.col("_text")).alias("j"))
    # A field with a value is a key of the record. Only where that doesn't tell the shape, the keys are listed, which parses the text again.
    no_other = ~F.contains("_text", F.lit("timestamp_utc")) & ~F.contains("_text", F.lit("\\"))
    told = F.when(F.col("j.timestamp_utc").isNotNull(), F.lit("nested")).when(F.col("j.time").isNotNull() & no_other, F.lit("flat"))
    staged = staged.select(*carried, "_text", "j", told.alias("_told"))
    keys = F.when(F.col("j").isNotNull() & F.col("_told").isNull(), F.json_object_keys("_text"))
    staged = staged.select(*carried, "j", "_told", keys.alias("_keys"))
    staged = staged.select(
        *carried, "j",
        F.when(F.col("_told").isNotNull(), F.col("_told"))
        .when(F.array_contains("_keys", "timestamp_utc"), F.lit("nested"))
        .when(F.array_contains("_keys", "time"), F.lit("flat"))
        .alias("shape"),
    )
    nested = F.col("shape") == F.lit("nested")
    flat = F.col("shape") == F.lit("flat")

    def pick(nested_field: str, flat_field: str | None) -> Column:
        expr = F.when(nested, F.col(f"j.{nested_field}"))
        return expr.when(flat, F.col(f"j.{flat_field}")) if flat_field else expr

    counts = [_as_int(pick(f"vehicle_details.{n}", n)).alias(n) for n in COUNT_NAMES]
    decoded = staged.select(
        *keep,
        "topic", "partition", "offset", "kafka_ts", "camera_id", "shape",
        pick("location", None).alias("location"),
        parse_iso_timestamp(pick("timestamp_utc", "time")).alias("ts"),
        *counts,
        _as_int(pick("total_vehicles", "total")).alias("total_vehicles"),
        _as_int(pick("traffic_status", "status")).alias("traffic_status"),
    )
    valid = F.col("camera_id").isNotNull() & F.col("ts").isNotNull()
    for n in COUNT_NAMES:
        valid = valid & F.col(n).isNotNull()
    return decoded.withColumn("is_valid", valid)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every broker record, one canonical row each, resends and bad records included."""
    return decode_records(messages).select(*DECODED_COLUMNS)


def valid_records(records: DataFrame, keep: tuple[str, ...] = (), also: str = "false") -> DataFrame:
    """Decoded records that are valid, or meet the condition ``also``; each record's JSON is parsed once."""
    return where_parsed(decode_records(records, keep), f"is_valid OR {also}")


def clean_observations(messages: DataFrame) -> DataFrame:
    """Valid decoded observations with broker resends removed."""
    return first_copies(valid_records(messages, keep=("key", "value")))


def first_copies(valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid decoded records (with key and value) without the broker's resends.

    Records with identical key and value bytes are one observation; the copy
    with the lowest (kafka_ts, partition, offset) is kept. Grouping is on the
    raw bytes, so the shared factory-default key does not concentrate work:
    its many devices send different values. The aggregate combines map-side
    first, so local copies never reach the shuffle. ``keep`` can name key and value.
    """
    carried = [c for c in CLEAN_COLUMNS if c not in ("kafka_ts", "partition", "offset")]
    first = F.min(F.struct("kafka_ts", "partition", "offset", *carried)).alias("r")
    return valid.groupBy("key", "value").agg(first).select(*keep, *[F.col(f"r.{c}").alias(c) for c in CLEAN_COLUMNS])


def quarantine_reasons(messages: DataFrame) -> DataFrame:
    """Every record that cannot become a valid observation, with its first failing reason."""
    text = F.make_valid_utf8(F.col("value").cast("string"))
    d = decode_records(messages, keep=("key", "value"))
    d = d.withColumn("_keys", F.when(_object(_text("value")).isNotNull(), F.json_object_keys(text)))
    reason = (
        F.when(F.col("key").isNull(), F.lit("no_key"))
        .when(F.col("value").isNull(), F.lit("no_value"))
        .when(F.col("_keys").isNull(), F.lit("bad_json"))
        .when(F.col("shape").isNull(), F.lit("unknown_shape"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
        .otherwise(F.lit("bad_counts"))
    )
    return d.where(~F.col("is_valid")).select(
        "topic", "partition", "offset", reason.alias("reason"), text.alias("raw_value")
    )


def nested_value(ts="ts", location="location") -> Column:
    """UTF-8 JSON of the producer's nested record, with the time in fixed six-digit form."""
    body = F.struct(
        format_utc_micros(F.col(ts)).alias("timestamp_utc"),
        F.col(location).alias("location"),
        F.col("total_vehicles").alias("total_vehicles"),
        F.struct(*[F.col(n).alias(n) for n in COUNT_NAMES]).alias("vehicle_details"),
        F.col("traffic_status").alias("traffic_status"),
    )
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")


def encode_observations(obs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Broker records of observations: UTF-8 camera key, nested JSON value."""
    return obs.select(*keep, F.encode(F.col("camera_id"), "UTF-8").alias("key"), nested_value().alias("value"))
