"""Boundary cases of the Column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlake.functions import text as T


def _one(spark, expr, values, schema="r string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("r"))).collect()]


COUNTS = [
    ("20.1", 20, 20), ("20", 20, 20), ("20千", 20000, 20000), ("20万", 200000, 200000),
    ("20亿", 2000000000, 2000000000), ("20.7", 21, 20), ("1.13万", 11299, 11299), ("", 0, -1),
    (None, None, -1), ("abc", None, -1), ("a.b", None, -1), ("True", None, 1), ("False", None, 0),
    ("100万+", 1000000, 1000000), (" 12 ", 12, 12), ("12.0", 12, 12), ("nan", None, -1),
    ("NaN", None, -1), ("２０", None, -1), ("转发", None, -1), ("2.5", 3, 2),
]


def test_normalize_counts(spark):
    got = _one(spark, T.normalize_counts, [c[0] for c in COUNTS])
    assert got == [c[1] for c in COUNTS]


def test_normalize_counts_legacy(spark):
    got = _one(spark, T.normalize_counts_legacy, [c[0] for c in COUNTS])
    assert got == [c[2] for c in COUNTS]


def test_strip_markup(spark):
    values = ['hi<img alt="[smile]">!', "a☞b", "a☞b>c", "&amp;", None, "x<br>y<a href='u'>z</a>"]
    assert _one(spark, T.strip_markup, values) == ["[smile]hi!", "a<b", "ac", "&amp;", None, "xyz"]


def test_api_times(spark):
    values = ["Fri Jan 24 00:19:02 +0800 2020", "Tue Apr 02 02:16:19 -0500 2024",
              "Fri Feb 30 00:19:02 +0800 2020", "2020-01-24 00:19:02", None]
    assert _one(spark, T.normalize_api_time, values) == [
        dt.datetime(2020, 1, 24, 0, 19, 2), dt.datetime(2024, 4, 2, 2, 16, 19), None, None, None]


def test_strict_timestamps(spark):
    values = ["2022-05-01 01:02:03", "2022-5-1 1:02:03", "2022-02-30 01:02:03", "",
              "2022-05-01 01:02:03 ", "2022-05-01 24:00:00"]
    assert _one(spark, T.is_strict_timestamp, values) == [True, False, False, False, False, False]


def test_period_keys(spark):
    df = spark.createDataFrame([("2022-04-18", "week"), ("2022-04", "month"), ("2022-4-8", "week"),
                                ("2022-02-30", "week"), ("2022-04-18", "day")], "d string, p string")
    got = [r[0] for r in df.select(T.period_key("d", "p")).collect()]
    assert got == ["20220418", "202204", "20220408", None, None]


def test_snapshot_dates(spark):
    values = ["/tmp/run-ab.c/fans-20220504.csv", "weibo-20220230.csv", "x.csv", "a.b-20220101.csv"]
    assert _one(spark, T.snapshot_date, values) == [dt.date(2022, 5, 4), None, None, None]


def test_unescape(spark):
    # The escaped names below are made up for the test.
    values = ["\\u4e2d\\u6587", "a\\/b", "bad\\q", "plain", "\\ud83d\\ude00x", None]
    assert _one(spark, T.unescape_text, values) == ["中文", "a/b", "bad\\q", "plain", "😀x", None]


def test_squeeze_variants(spark):
    raw = "a b\\r\\nc\\t\\/d"
    assert _one(spark, T.squeeze, [raw]) == ["abc\\t\\/d"]
    assert _one(spark, T.squeeze_keep_spaces, [raw]) == ["a bc\\t\\/d"]
    assert _one(spark, T.squeeze_industry, [raw]) == ["abc\\/d"]
    assert _one(spark, T.squeeze_link, [raw]) == ["abc\\t/d"]


@pytest.mark.parametrize("raw,want", [("4000000000000001.0", "4000000000000001"), ("0012", "0012"),
                                      ("1.2.3", "1")])
def test_repair_id(spark, raw, want):
    assert _one(spark, T.repair_id, [raw]) == [want]


def _value(spark, expression, value):
    return spark.createDataFrame([(value,)], "c string").select(expression("c")).first()[0]


def test_character_references(spark):
    text = "&#24773;感 &amp;quot; &eacute; &x; & a &#x1F600;"
    assert _value(spark, T.decode_entities, text) == "情感 &quot; é &x; & a 😀"


def test_quotes_in_the_middle_stay(spark):
    assert _value(spark, T.unescape_text, 'x","y') == 'x","y'


def test_a_line_break_at_the_end_is_no_timestamp(spark):
    assert _value(spark, T.is_strict_timestamp, "2024-01-01 00:00:00") is True
    assert _value(spark, T.is_strict_timestamp, "2024-01-01 00:00:00\n") is False


def test_empty_tags_go_too(spark):
    assert _value(spark, T.strip_markup, 'hi<>a☞b>c<img alt="[smile]">') == "[smile]hiac"
