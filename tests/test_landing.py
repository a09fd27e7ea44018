"""Landed line records: tokenizing, header checks and binding values."""

from __future__ import annotations

from pyspark.sql import functions as F

from windward.sources import landing

from tests import builders

GOOD = "timestamp,turbine_id,wind_speed,wind_direction,power_output"

# Made-up landed files for the test, with the kinds of damage uploads show.
FILES = {
    "/l/a.csv": [GOOD, "2026-03-01 00:00:00,7,5.0,180,100.0", "", "2026-03-01 00:10:00,7,,180", "x,1,2,3,4,5,6"],
    "/l/b.csv": ["\ufeff" + GOOD + "\r", "2026-03-01 00:00:00,8,5.0,180,\"1 523,7\"\r", "\r"],
    "/l/c.csv": [" Timestamp , TURBINE_ID,wind_speed,Wind_Direction,power_output", ",,,,", '"a""b",9,1,2,3'],
    "/l/d.csv": ["timestamp,turbine_id,power_output,wind_speed,wind_direction", "2026-03-01 00:00:00,9,100,5,180"],
    "/l/e.csv": [GOOD + ",rotor_rpm", "2026-03-01 00:00:00,9,5,180,100,11.2"],
    "/l/f.csv": ["timestamp,turbine_id,wind_speed", "2026-03-01 00:00:00,9,5"],
    "/l/g.csv": [GOOD, '2026-03-01 00:00:00,9,5,180,"1 52'],
}


def test_header_problems(spark):
    heads = landing.header_status(landing.headers(builders.lines(spark, FILES)))
    got = {r["file_path"]: (r["accepted"], r["problem"]) for r in heads.collect()}
    assert got == {
        "/l/a.csv": (True, None),
        "/l/b.csv": (True, None),
        "/l/c.csv": (True, None),
        "/l/d.csv": (False, "reordered"),
        "/l/e.csv": (False, "extra_columns"),
        "/l/f.csv": (False, "missing_columns"),
        "/l/g.csv": (True, None),
    }
    header_b = [r["header"] for r in heads.collect() if r["file_path"] == "/l/b.csv"][0]
    assert header_b == GOOD


def test_rows_of_accepted_files(spark):
    rows = landing.readings_from_lines(builders.lines(spark, FILES), F.current_timestamp()).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["_source_file"], []).append(r)
    assert sorted(by_file) == ["/l/a.csv", "/l/b.csv", "/l/c.csv", "/l/g.csv"]
    a = sorted(by_file["/l/a.csv"], key=lambda r: r["timestamp"])
    assert len(a) == 3
    assert a[1]["wind_speed"] is None and a[1]["power_output"] is None
    assert a[2]["timestamp"] == "x" and a[2]["power_output"] == "4"
    assert by_file["/l/b.csv"][0]["power_output"] == "1 523,7"
    c = sorted(by_file["/l/c.csv"], key=lambda r: r["turbine_id"] or "")
    assert [r["timestamp"] for r in c] == [None, 'a"b']
    assert by_file["/l/g.csv"][0]["power_output"] == '1 52'


def test_bind_by_name_follows_each_header(spark):
    lines = builders.lines(spark, FILES)
    bound = {(r["file_path"], r["line_no"]): r for r in landing.bind_by_name(lines, landing.headers(lines)).collect()}
    d = bound[("/l/d.csv", 2)]
    assert (d["wind_speed"], d["wind_direction"], d["power_output"]) == ("5", "180", "100")
    f = bound[("/l/f.csv", 2)]
    assert f["wind_direction"] is None and f["power_output"] is None
    assert ("/l/a.csv", 3) not in bound


def test_bad_lines(spark):
    bad = landing.bad_lines(builders.lines(spark, FILES)).collect()
    assert sorted((r["file_path"], r["line_no"], r["fields"]) for r in bad) == [("/l/a.csv", 4, 4), ("/l/a.csv", 5, 7)]


def test_long_quoted_fields(spark):
    long = "x" * 200_000
    rows = builders.lines(spark, {"/l/1.csv": [f'1,"{long},""y""",3', f'1,"{long}']}).select(landing.tokens(F.col("line")).alias("t")).collect()
    assert [r.t for r in rows] == [["1", f'"{long},""y"""', "3"], ["1", f'"{long}']]


def test_quotes_inside_fields_and_doubled_carriage_returns(spark):
    texts = ['a,b"c,d"e,f', 'a,"b""c,",', "a,b\r\r", 'a"b,c']
    rows = builders.lines(spark, {"/l/1.csv": texts}).select(landing.tokens(F.col("line")).alias("t")).collect()
    assert [r.t for r in rows] == [["a", 'b"c,d"e', "f"], ["a", '"b""c,"', ""], ["a", "b\r"], ['a"b,c']]
