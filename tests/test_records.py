"""Deliberately corrupted broker records, made up for the test, and the CSV log's bytes."""

from pathlib import Path

from pyspark.sql import functions as F

from roadgauge.constants import LOG_HEADER
from roadgauge.plans import jobs
from roadgauge.sources.log import read_log, write_log_folder
from roadgauge.sources.messages import RECORD_SCHEMA, clean_observations, decode_messages, quarantine_reasons

GOOD = b'{"time":"2026-03-02T00:00:00","car":1,"motorbike":2,"bus":3,"truck":4,"total":10,"status":2}'


def test_only_one_whole_object_is_a_record(spark):
    values = [GOOD, GOOD + b" xyz", GOOD + GOOD, GOOD + b"\xff", b"[]", None, b"{}", GOOD[:-5], GOOD + b"," + GOOD, b" " + GOOD + b"\n"]
    records = spark.createDataFrame(
        [("t", 0, i, None, bytearray(b"cam"), v and bytearray(v)) for i, v in enumerate(values)], RECORD_SCHEMA)
    assert {r.offset for r in decode_messages(records).where("is_valid").collect()} == {0, 9}
    assert {r.offset for r in clean_observations(records).collect()} == {0, 9}
    reasons = {r.offset: r.reason for r in quarantine_reasons(records).collect()}
    assert reasons == {1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "no_value", 6: "unknown_shape", 7: "bad_json", 8: "bad_json"}


def test_a_key_tells_the_shape_even_without_a_value(spark):
    more = [b"", b',"timestamp_utc":null', rb',"\u0074imestamp_utc":null', rb',"x":"\n"', b',"x":{"timestamp_utc":1}', b',"x":NaN']
    records = spark.createDataFrame(
        [("t", 0, i, None, bytearray(b"cam"), bytearray(GOOD[:-1] + m + b"}")) for i, m in enumerate(more)], RECORD_SCHEMA)
    assert [r.shape for r in decode_messages(records).orderBy("offset").collect()] == ["flat", "nested", "nested", "flat", "flat", None]


def test_log_files_start_with_header_and_are_replaced(spark, tmp_path):
    lines = spark.range(6).repartition(3).select(F.concat(F.col("id"), F.lit(',2,"Đường A, B",3')).alias("line"))
    for _ in range(2):
        write_log_folder(lines, str(tmp_path / "log"))
    texts = [p.read_bytes().decode().splitlines() for p in Path(tmp_path / "log").glob("part-*")]
    assert all(t[0] == LOG_HEADER for t in texts)
    assert sorted(x for t in texts for x in t[1:]) == [f'{i},2,"Đường A, B",3' for i in range(6)]


def test_page_counts_read_no_html(spark, data_dir):
    pages = jobs._t(spark, str(data_dir / "sf0.001"), "camera_pages").groupBy("camera_id").count()
    plan = pages._jdf.queryExecution().executedPlan().toString()
    assert "html" not in plan.split("ReadSchema")[1]


def test_log_lines_are_split_once_whatever_their_length(spark, capsys):
    # Made-up lines: a plain one, one with a long quoted place, one field too few and one too many.
    place = 'Main, "North" ' * 2000
    quoted = place.replace('"', '""')
    lines = ["1,2,Main,3,2026-03-02T07:58:00,6,1,0", f'1,2,"{quoted}",3,2026-03-02T07:58:00,6,1,0', "1,2,Main,3", "1,2,Main,3,2026-03-02T07:58:00,6,1,0,9"]
    stored = spark.createDataFrame([("log", i, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    found = read_log(stored)
    assert [(r.line_no, r.location, r.motorbike, r.truck) for r in found.orderBy("line_no").collect()] == [(0, "Main", 3, 0), (1, place, 3, 0)]
    found.explain()
    assert capsys.readouterr().out.count("from_csv(") == 1
