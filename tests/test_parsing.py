"""Strict conversion of landed text, and UTC buckets independent of the session zone."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from windward.functions import parsing


def _convert(spark, values, type_name):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(parsing.convert(F.col("s"), type_name).alias("v")).collect()
    return [r["v"] for r in rows]


def test_integers(spark):
    values = [" 12 ", "+12", "-0", "007", "2147483647", "-2147483648", "2147483648", "12.0", "1e2", "abc", "", " ", None, "WT-", "1 2"]
    got = _convert(spark, values, "int")
    assert got == [12, 12, 0, 7, 2147483647, -2147483648, None, None, None, None, None, None, None, None, None]


def test_doubles(spark):
    values = ["1.52e3", " 3.5 ", "+.5", "1.", "NaN", "nan", "inf", "-Infinity", "INF", "1.5d", "0x1p3", "7,43", "12..5", "n/a", "-nan", "", None]
    got = _convert(spark, values, "double")
    assert got[:4] == [1520.0, 3.5, 0.5, 1.0]
    assert math.isnan(got[4]) and math.isnan(got[5])
    assert got[6] == math.inf and got[7] == -math.inf and got[8] == math.inf
    assert got[9:] == [None] * 8


def test_spellings_of_one_value_convert_equally(spark):
    assert len(set(_convert(spark, ["1520", "1.52e3", " 1520.0 ", "1520."], "double"))) == 1
    same_time = _convert(spark, ["2026-03-01 10:20:00", "2026-03-01T10:20:00", " 2026-03-01 10:20:00.000 "], "timestamp")
    assert len(set(same_time)) == 1


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2026-03-01 00:09:15.003", True),
        ("2026-03-01T00:09:15", True),
        ("2026-02-28 23:59:59", True),
        ("2026-02-30 10:00:00", False),
        ("2026-13-01 00:00:00", False),
        ("2026-03-01 24:00:00", False),
        ("03/05/2026 10:20", False),
        ("2022", False),
        ("2026-03-01", False),
        ("2026-03-01 01:00:00+02:00", False),
        ("2026-3-1 00:00:00", False),
        ("not-a-time", False),
        (" ", False),
    ],
)
def test_timestamp_grammar(spark, text, ok):
    assert (_convert(spark, [text], "timestamp")[0] is not None) == ok


def test_timestamps_are_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2026-03-01 23:30:00",)], "s string")
        row = df.select(
            F.unix_micros(parsing.parse_timestamp_utc("s")).alias("us"),
            parsing.utc_date(parsing.parse_timestamp_utc("s")).alias("d"),
            F.unix_micros(parsing.utc_hour(parsing.parse_timestamp_utc("s"))).alias("h"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    assert row["us"] == int(expected.timestamp() * 1_000_000)
    assert row["d"] == dt.date(2026, 3, 1)
    assert row["h"] == int(dt.datetime(2026, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_week_starts_on_monday(spark):
    days = [dt.date(2026, 3, d) for d in range(1, 10)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(parsing.week_start("d")).collect()]
    for d, w in zip(days, got):
        assert w.weekday() == 0 and 0 <= (d - w).days < 7
