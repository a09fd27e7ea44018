"""Landing areas learn their column names from the first file and hold later files to them."""

from __future__ import annotations

import datetime as dt
import os

from windward.sources import areas

from tests import builders

# Made-up files of three areas.
FIRST = {
    "/a/0.csv": ["x,,y", "1,2,3"],
    "/a/1.csv": ["\ufeffSpeed , Power\r", '1,"2,5"\r', "", "3", "4,5,6"],
    "/a/2.csv": ["power,speed", "7,8"],
    "/b/1.csv": ["p,P", "1,2"],
    "/c/1.csv": ["only", "1"],
    "/unknown.csv": ["only", "1"],
}
LATER = {"/a/3.csv": ["SPEED,power", "9,10"], "/b/2.csv": ["q", "5"], "/a/4.csv": ["Speed", "1"]}


def _files(spark, paths):
    day = dt.date(2026, 3, 1)
    return spark.createDataFrame([(p, p[1], day) for p in paths if p[2] == "/"], "file_path string, area string, file_date date")


def test_names_are_learned_once_and_kept(spark, scratch):
    folder = os.path.join(scratch, "areas")

    def take(files):
        areas.ingest(spark, builders.lines(spark, files), _files(spark, files), folder)
        return {(r.file_path, r.line_no): r["values"] for r in areas.rows(spark, folder).collect()}

    want = {("/a/1.csv", 2): ["1", "2,5"], ("/a/1.csv", 4): ["3", None], ("/a/1.csv", 5): ["4", "5"], ("/c/1.csv", 2): ["1"]}
    assert take(FIRST) == want
    assert {r.area: r.names for r in areas.learned_names(spark, folder).collect()} == {"a": ["Speed", "Power"], "c": ["only"]}
    want |= {("/a/3.csv", 2): ["9", "10"], ("/b/2.csv", 2): ["5"]}
    for _ in range(2):
        assert take(FIRST | LATER) == want
        assert areas.rows(spark, folder).count() == len(want)
        assert sorted(r.file_path for r in areas.refused_files(spark, folder).collect()) == ["/a/0.csv", "/a/2.csv", "/a/4.csv", "/b/1.csv"]
    table = areas.area_table(spark, folder, "a")
    assert table.columns == ["Speed", "Power", "_source_file", "_ingested_at"] and table.where("Power = '10'").count() == 1
