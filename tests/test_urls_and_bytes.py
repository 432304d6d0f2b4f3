"""Addresses relative to a page, malformed bytes in keys and values, and an empty log."""

from roadgauge.operators import broker
from roadgauge.sources.log import read_log
from roadgauge.sources.messages import RECORD_SCHEMA


def test_malformed_bytes_are_shown_not_fatal(spark):
    # Deliberately corrupted records, made up for the test.
    rows = [("t", 0, i, None, b"cam\xff", b"\xfe{}") for i in range(2)]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    assert [(r.copies, r.camera_id) for r in broker.resent_records(records).collect()] == [(2, "cam�")]
    assert [(r.key, r.records) for r in broker.heavy_keys(records).collect()] == [("cam�", 2)]
