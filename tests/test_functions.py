import datetime
import math

import pytest
from pyspark.sql import functions as F
from cutpoint.functions.grades import grade_band, threshold_flag
from cutpoint.functions.hashing import hash52
from cutpoint.functions.parse import is_decimal_text, parse_int, parse_mdy_date


def test_parse_int_turns_junk_into_null(spark):
    rows = [("12",), ("12.7",), ("x",), ("NaN",), ("",), (" 14",), (None,), ("Infinity",), ("-3",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_int("s")).collect()]
    assert got == [12, 12, None, None, None, 14, None, None, -3]


def test_decimal_text_rule(spark):
    df = spark.createDataFrame([("12",), ("1e3",), ("12d",), (" 7 ",), (".5",), ("5.",)], "s string")
    got = [r[0] for r in df.select(is_decimal_text("s")).collect()]
    assert got == [True, False, False, True, True, True]


def test_parse_dates(spark):
    rows = [("01/05/2023",), ("1/5/2023",), ("02/30/2023",), ("2023-05-01",), ("13/01/2022",), ("",), (" 9/2/2021 ",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_mdy_date("s")).collect()]
    d = datetime.date
    assert got == [d(2023, 1, 5), d(2023, 1, 5), None, None, None, None, d(2021, 9, 2)]


def test_grade_bands_are_right_closed(spark):
    df = spark.createDataFrame([(0,), (13,), (14,), (27,), (28,), (None,)], "v int")
    got = df.select(grade_band("v"), threshold_flag("v")).collect()
    assert [r[0] for r in got] == ["A", "A", "B", "B", "C", None]
    assert [r[1] for r in got] == [1, 1, 0, 0, 0, None]


def test_hash52_matches_md5_prefix(spark):
    import hashlib

    df = spark.createDataFrame([(12345,)], "x long")
    got = df.select(hash52("42", F.col("x"))).first()[0]
    assert got == int(hashlib.md5(b"42:12345").hexdigest()[:13], 16)
