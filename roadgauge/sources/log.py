"""The edge devices' CSV log, stored one row per text line.

Each file starts with the header ``bus,car,location,motorbike,timestamp_utc,
total_vehicles,traffic_status,truck`` (columns in name order). A field is
either double-quoted (inner quotes doubled) or free of commas and quotes, and
a valid record has exactly eight of them. Lines without quotes are split at
their commas; only the others need Spark's CSV parser, which sets up a buffer
for every line.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgauge._shipping import ship_by_value
from roadgauge.constants import LOG_HEADER, LOG_HEADER_FIELDS
from roadgauge.functions.timeparse import format_utc_micros, parse_iso_timestamp
from roadgauge.sources.tables import where_parsed

_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
RECORD_PATTERN = "^" + ",".join([_FIELD] * len(LOG_HEADER_FIELDS)) + "$"
_INT_FIELDS = ("bus", "car", "motorbike", "total_vehicles", "traffic_status", "truck")
_CSV_SCHEMA = ", ".join(f"{n} string" for n in LOG_HEADER_FIELDS)
#: The parser makes a new buffer for each line; its usual size is a million characters.
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0000", "inputBufferSize": "1024"}
#: What a comma alone does not split as the CSV parser does.
_NOT_PLAIN = '["\r\n\\x00]'
LOG_COLUMNS = ("file_name", "line_no", "location", "ts", "car", "motorbike", "bus", "truck",
               "total_vehicles", "traffic_status")


def _digits_int(field: Column) -> Column:
    """Decimal digits only, fitting in 32 bits; else null."""
    return F.when(field.rlike(r"^[0-9]+$"), field.try_cast("long")).cast("long")


def _fields(line: str) -> Column:
    """The eight fields of a CSV record in header order; null for any other line."""
    split = F.split(line, ",", -1)
    # As a lambda's argument the record is parsed once, though each field is read.
    quoted = F.get(F.transform(F.array(F.from_csv(F.col(line), _CSV_SCHEMA, _CSV_OPTIONS)),
                               lambda r: F.array(*[F.coalesce(r[n], F.lit("")) for n in LOG_HEADER_FIELDS])), F.lit(0))
    return F.when(F.col(line).rlike(_NOT_PLAIN), F.when(F.col(line).rlike(RECORD_PATTERN), quoted)).when(
        F.size(split) == len(LOG_HEADER_FIELDS), split)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """All non-header, non-blank lines with their parsed fields and a ``problem`` (null when valid)."""
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    body = distinct.where((F.col("line") != F.lit(LOG_HEADER)) & ~F.col("line").rlike(r"^\s*$"))
    split = body.select("file_name", "line_no", "line", _fields("line").alias("_fields"))
    fields = {name: F.get("_fields", F.lit(i)) for i, name in enumerate(LOG_HEADER_FIELDS)}
    ints = {n: _digits_int(fields[n]) for n in _INT_FIELDS}
    parsed = split.select(
        "file_name", "line_no", "line",
        F.col("_fields").isNotNull().alias("_shaped"),
        fields["location"].alias("location"),
        parse_iso_timestamp(fields["timestamp_utc"]).alias("ts"),
        *[F.when(ints[n].between(0, 2147483647), ints[n].cast("int")).alias(n) for n in _INT_FIELDS],
    )
    counts_ok = None
    for n in _INT_FIELDS:
        ok = F.col(n).isNotNull()
        counts_ok = ok if counts_ok is None else counts_ok & ok
    problem = (
        F.when(~F.col("_shaped"), F.lit("not_8_fields"))
        .when(~counts_ok, F.lit("bad_number"))
        .when(F.coalesce(F.length("location"), F.lit(0)) == 0, F.lit("no_location"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
    )
    return parsed.withColumn("problem", problem).drop("_shaped")


def read_log(lines: DataFrame) -> DataFrame:
    """Valid log lines as typed observations."""
    return where_parsed(parse_log_lines(lines), "problem IS NULL").select(*LOG_COLUMNS)


def log_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not valid records, with the reason."""
    return parse_log_lines(lines).where(F.col("problem").isNotNull()).select(
        "file_name", "line_no", F.col("line").alias("text"), F.col("problem").alias("reason")
    )


def _csv_field(c: Column) -> Column:
    """Plain text, or double-quoted with inner quotes doubled when it holds a comma, quote or line break."""
    text = F.coalesce(c, F.lit(""))
    needs = text.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))).otherwise(text)


def log_line(ts="ts") -> Column:
    """One CSV record in header order from an observation row (no line terminator)."""
    values = {
        "bus": F.col("bus").cast("string"),
        "car": F.col("car").cast("string"),
        "location": F.col("location"),
        "motorbike": F.col("motorbike").cast("string"),
        "timestamp_utc": format_utc_micros(F.col(ts)),
        "total_vehicles": F.col("total_vehicles").cast("string"),
        "traffic_status": F.col("traffic_status").cast("string"),
        "truck": F.col("truck").cast("string"),
    }
    return F.concat_ws(",", *[_csv_field(values[n]) for n in LOG_HEADER_FIELDS])


def write_log_folder(lines: DataFrame, folder: str) -> None:
    """Write lines as UTF-8 CSV files that each start with the header; written again, the folder's files are replaced.

    The ``line`` column is already one CSV record, so it is written as text.
    """
    ship_by_value()
    header = LOG_HEADER

    def with_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([pa.array([header])], names=["line"])
        for batch in batches:
            yield pa.record_batch([batch.column(0).cast(pa.string())], names=["line"])

    lines.select("line").mapInArrow(with_header, "line string").write.mode("overwrite").text(folder)
