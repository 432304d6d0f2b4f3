"""Repeated passages with other white space at the ends of lines."""

from roadgauge.llm.line_dedup import remove_repeated_lines


def test_line_ends_and_indents_do_not_hide_a_repeat(spark):
    docs = spark.createDataFrame([
        (1, "a\nb\nc\nd"), (2, "x\r\na\r\n\r\nb\r\nc\r\ny"), (3, "\tb\n\t\n\tc\u00a0\n\u3000d\nz")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == {1: "a\nb\nc\nd", 2: "x\r\n\r\ny", 3: "\t\nz"}
