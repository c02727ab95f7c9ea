"""Typing rules on hand-made text values, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import parsing
from reelhouse.functions.text import normalize_tag_text
from reelhouse.functions.time import prefix_range
from reelhouse.functions.parsing import epoch_to_timestamp, to_float, to_int
from reelhouse.plans import loading, quality

INT_CASES = [
    ("7", 7), (" 7 ", 7), ("007", 7), ("+3", 3), ("4.5", 4), ("-4.9", -4), (".5", 0), ("-.5", 0),
    ("5.", 5), ("1e2", None), ("2147483648", None), ("-2147483648", -2147483648), ("abc", None),
    ("", None), (None, None), ("\t7", None), ("4,5", None), ("+", None), (".", None), ("1.2.3", None),
    ("u123", None), ("١٢", None),
]


@pytest.mark.parametrize("text,expected", INT_CASES)
def test_integer_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(to_int("s")).first()[0] == expected


FLOAT_CASES = [
    ("4.0", 4.0), (" 2.5 ", 2.5), ("4", 4.0), ("1e2", 100.0), ("4.25", 4.25), ("-1", -1.0), ("10", 10.0),
    ("4,5", None), ("three", None), ("N/A", None), ("NaN", None), ("Infinity", None), ("1e999", None),
    ("", None), (None, None), ("5f", None), ("0x10", None),
]


@pytest.mark.parametrize("text,expected", FLOAT_CASES)
def test_rating_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(to_float("s")).first()[0] == expected


EPOCH_CASES = [
    ("1514764799", dt.datetime(2017, 12, 31, 23, 59, 59)),
    ("1514764800", dt.datetime(2018, 1, 1)),
    ("-1", dt.datetime(1969, 12, 31, 23, 59, 59)),
    ("1471106486.0", dt.datetime(2016, 8, 13, 16, 41, 26)),
    ("1514764800000", None), ("9999999999999999", None), ("abc", None), ("1.5e9", None),
    ("2019-05-04 10:22:01", None), ("NaN", None), ("253402300799", dt.datetime(9999, 12, 31, 23, 59, 59)),
    ("253402300800", None),
]


@pytest.mark.parametrize("text,expected", EPOCH_CASES)
def test_epoch_rule(spark, text, expected):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(F.date_format(epoch_to_timestamp("s"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert got == (None if expected is None else expected.strftime("%Y-%m-%d %H:%M:%S").zfill(19))


def test_line_breaks_make_values_unreadable(spark):
    # Made-up values that end in a line break.
    df = spark.createDataFrame([("42\n", "4.0\r", "1514764800\r\n")], "id string, stars string, at string")
    assert tuple(df.select(to_int("id"), to_float("stars"), epoch_to_timestamp("at")).first()) == (None, None, None)


def test_tag_normalisation():
    # Made-up tag texts for the test: case, inner and outer white space, no-break space,
    # decomposed accents.
    assert normalize_tag_text("  Twist   Ending ") == "twist ending"
    assert normalize_tag_text("café") == normalize_tag_text("CAFÉ")
    assert normalize_tag_text("   ") is None
    assert normalize_tag_text(None) is None


def test_prefix_ranges():
    assert prefix_range("2018") == (dt.datetime(2018, 1, 1), dt.datetime(2019, 1, 1))
    assert prefix_range("2018-12") == (dt.datetime(2018, 12, 1), dt.datetime(2019, 1, 1))
    assert prefix_range("2018-02-28") == (dt.datetime(2018, 2, 28), dt.datetime(2018, 3, 1))
    assert prefix_range("2018-02-30") is None
    assert prefix_range("201") is None


def test_plain_numbers_need_no_pattern(spark, monkeypatch):
    monkeypatch.setattr(parsing, "INTEGER_TEXT", "nothing")
    monkeypatch.setattr(parsing, "DECIMAL_TEXT", "nothing")
    row = spark.range(1).select(parsing.to_int(F.lit("42")), parsing.to_float(F.lit("4.5")), parsing.epoch_seconds(F.lit("1500000000")))
    assert tuple(row.first()) == (42, 4.5, 1500000000)


def test_text_is_typed_once_however_often_its_value_is_used(spark):
    raw = spark.createDataFrame([("1", "2", "4.0", "5")], "user_id string, movie_id string, rating string, rated_at string")

    def matches(rows):
        return rows._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")

    clean = quality.clean_ratings(quality.classify_ratings(raw)).where("rating_time IS NOT NULL AND rating > 1")
    assert matches(clean) == matches(loading.load_ratings_frame(raw)) > 0
    assert clean.count() == 1
