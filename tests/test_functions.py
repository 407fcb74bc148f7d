"""Edge cases of the scalar column functions, on rows built here."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationcast.functions.numbers import parse_decimal_comma, round_half_even_2
from stationcast.functions.text import header_names, split_fields
from stationcast.functions.times import (
    instant_as_wall_time,
    parse_obs_time,
    seconds_between,
    wall_time_as_instant,
)


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_decimal_comma_accepts_plain_decimals(spark):
    values = ["27,1", ",8", "-,5", "1e3", " 25,8 ", "-9999", "1007,1", "+3", "5."]
    got = [r[0] for r in _one_col(spark, values).select(parse_decimal_comma(F.col("v"))).collect()]
    assert got == [27.1, 0.8, -0.5, 1000.0, 25.8, -9999.0, 1007.1, 3.0, 5.0]


def test_decimal_comma_rejects_other_text(spark):
    values = ["", "   ", "n/a", "NaN", "1.013,2", "1d", "0x1p3", "Infinity", "12a", None]
    got = [r[0] for r in _one_col(spark, values).select(parse_decimal_comma(F.col("v"))).collect()]
    assert got == [None] * len(values)


def test_observation_time_layouts_and_impossible_values(spark):
    rows = [
        ("2020/02/29", "2300 UTC"),
        ("2020-02-29", "23:00"),
        (" 2021/06/01 ", " 0130 UTC"),
        ("2020/02/30", "0000 UTC"),
        ("2020/01/01", "2400 UTC"),
        ("2020/01/01", "9999 UTC"),
        ("2020/01/01", "00:00"),
        (None, "0000 UTC"),
        ("2020/01/01", None),
    ]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(parse_obs_time(F.col("d"), F.col("t"))).collect()]
    assert got[:3] == [
        dt.datetime(2020, 2, 29, 23, 0),
        dt.datetime(2020, 2, 29, 23, 0),
        dt.datetime(2021, 6, 1, 1, 30),
    ]
    assert got[3:] == [None] * 6


def test_observation_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2020/03/08", "0200 UTC")], "d string, t string")
        ts = df.select(parse_obs_time(F.col("d"), F.col("t")).alias("ts"))
        row = ts.select(F.hour("ts").alias("h"), "ts").first()
        assert row.h == 2 and row.ts == dt.datetime(2020, 3, 8, 2, 0)
        back = ts.select(instant_as_wall_time(wall_time_as_instant(F.col("ts")))).first()[0]
        assert back == dt.datetime(2020, 3, 8, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rounding_examples(spark):
    values = [2.675, 2.665, 0.125, 1.005, 26.0, -2.675, 25.5, None]
    got = [r[0] for r in _one_col(spark, values, "double").select(round_half_even_2(F.col("v"))).collect()]
    assert got == [2.67, 2.67, 0.12, 1.0, 26.0, -2.67, 25.5, None]


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
            st.integers(min_value=-100000, max_value=100000).map(lambda k: k / 1000 + 0.0005),
            st.floats(min_value=-1e15, max_value=1e15, allow_nan=False),
        ),
        min_size=1,
        max_size=50,
    )
)
def test_rounding_matches_python_round(spark, values):
    got = [r[0] for r in _one_col(spark, values, "double").select(round_half_even_2(F.col("v"))).collect()]
    assert got == [round(v, 2) for v in values]


def test_split_fields_respects_quotes(spark):
    lines = [
        'a;"b;c";d',
        'a;"b;c',
        "a;;b;",
        'x;"say ""hi"";ok";y',
        "",
    ]
    got = [r[0] for r in _one_col(spark, lines).select(split_fields(F.col("v"))).collect()]
    assert got == [
        ["a", "b;c", "d"],
        ["a", "b;c"],
        ["a", "", "b", ""],
        ["x", 'say "hi";ok', "y"],
        [""],
    ]


def test_header_names_trim_and_drop_final_empty(spark):
    lines = [" Data  ;Hora UTC; X (°C)  ;", "Data;Hora UTC", "A;;B;;"]
    got = [r[0] for r in _one_col(spark, lines).select(header_names(F.col("v"))).collect()]
    assert got == [["Data", "Hora UTC", "X (°C)"], ["Data", "Hora UTC"], ["A", "", "B", ""]]


def test_nan_is_not_a_rounding_input(spark):
    got = _one_col(spark, [float("nan")], "double").select(round_half_even_2(F.col("v"))).first()[0]
    assert math.isnan(got)


def test_seconds_between_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "SELECT TIMESTAMP_NTZ'2020-03-08 03:30:00.25' AS b, TIMESTAMP_NTZ'2020-03-08 01:30:00' AS a"
        )
        assert df.select(seconds_between(F.col("b"), F.col("a"))).first()[0] == 7200.25
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
