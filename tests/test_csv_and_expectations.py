"""CSV folders under a pinned header, and generic expectations."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from windward.operators import expectations
from windward.plans import pipeline
from windward.sources import csv_files

from tests import builders

GOOD = "timestamp,turbine_id,wind_speed,wind_direction,power_output"


def _write(folder, name, lines, newline="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(newline.join(lines) + newline)


def test_csv_folder_reads_text_with_lineage(spark, scratch):
    folder = os.path.join(scratch, "landing")
    _write(folder, "a.csv", [GOOD, "2026-03-01 00:00:00, 7 ,5.0,,100", '2026-03-01 00:10:00,7,5.0,180,"1 523,7"'])
    df = csv_files.with_lineage(csv_files.read_csv(spark, folder))
    rows = sorted(df.collect(), key=lambda r: r["timestamp"])
    assert rows[0]["turbine_id"] == " 7 " and rows[0]["wind_direction"] is None
    assert rows[1]["power_output"] == "1 523,7"
    assert rows[0]["_source_file"].endswith("/a.csv") and rows[0]["_ingested_at"] is not None


def test_a_reordered_header_is_an_error_not_a_silent_swap(spark, scratch):
    folder = os.path.join(scratch, "landing")
    _write(folder, "a.csv", [GOOD, "2026-03-01 00:00:00,7,5.0,180,100"])
    _write(folder, "b.csv", ["timestamp,turbine_id,power_output,wind_speed,wind_direction", "2026-03-01 00:00:00,8,100,5.0,180"])
    with pytest.raises(Exception):
        csv_files.read_csv(spark, folder).collect()


def test_csv_stream_takes_new_files_once(spark, scratch):
    folder = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "raw")
    _write(folder, "a.csv", [GOOD, "2026-03-01 00:00:00,7,5.0,180,100"])

    def run():
        q = (
            csv_files.with_lineage(csv_files.stream_csv(spark, folder))
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", os.path.join(scratch, "cp"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    run()
    _write(folder, "b.csv", [GOOD, "2026-03-02 00:00:00,7,5.0,180,100", "2026-03-02 00:10:00,7,5.0,180,100"])
    run()
    run()
    assert spark.read.parquet(out).count() == 3


#: Bounds as a caller would write them.
BOUNDS = {
    "valid_wind_direction": "wind_direction BETWEEN 0 AND 360",
    "valid_wind_speed": "wind_speed >= 0",
    "valid_power_output": "power_output >= 0",
}


def test_expectations_share_one_definition_of_failure(spark):
    rows = [
        ("2026-03-01 00:00:00", 1, 0.0, 0, 0.0),
        ("2026-03-01 00:10:00", 1, -1.0, 400, 0.0),
        ("2026-03-01 00:20:00", 1, 1.0, 10, -2.0),
    ]
    df = builders.cleansed(spark, rows)
    kept = expectations.expect_all_or_drop(df, BOUNDS)
    failing = expectations.with_reasons(df, BOUNDS)
    assert kept.count() == 1 and failing.count() == 2
    assert sorted(r["validation_errors_summary"] for r in failing.collect()) == [
        "valid_power_output",
        "valid_wind_direction,valid_wind_speed",
    ]
    assert expectations.dropped(df, kept).count() == 2
    assert expectations.dropped(df, kept).count() == pipeline.out_of_bounds(df).distinct().count()


def test_null_rule_counts_as_failed(spark):
    df = spark.createDataFrame([(None,), (1.0,)], "x double")
    assert expectations.expect_all_or_drop(df, {"positive": "x > 0"}).count() == 1
    assert [r["validation_errors_summary"] for r in expectations.with_reasons(df, {"positive": "x > 0"}).collect()] == ["positive"]
    assert df.filter(F.col("x").isNull()).count() == 1
