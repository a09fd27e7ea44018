"""Withdrawing files, replaying repaired rows and recovering refused files keep every table right."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from windward.plans import corrections, daily, pipeline, run_log
from windward.sources import storage
from windward.streaming import ingest as ingestion
from windward.streaming.ingest import Workspace

from tests import builders
from tests.compare import rows_of_spark

GOOD = "timestamp,turbine_id,wind_speed,wind_direction,power_output"


def _day(turbine, day, powers, resent=()):
    rows = [",".join(map(str, r)) for r in builders.day_of(powers, turbine=turbine, day=day)]
    return [GOOD, *rows, *resent]


# Made-up files: c.csv alone has the readings of 4 March, and resends one of 1 March;
# d.csv writes decimal commas; e.csv to g.csv have other headers.
FILES = {
    "a.csv": _day(1, "2026-03-01", [10, 11, 12, 10, 11, 90]),
    "b.csv": _day(2, "2026-03-01", [5, 6, 7]) + ["2026-03-01 00:00:00,x,1,2,3"],
    "c.csv": _day(1, "2026-03-04", [1, 2]) + ["2026-03-01 00:00:00,1,5.0,180,10.0", "2026-03-01 00:00:00,y,1,2,3"],
    "d.csv": [GOOD, '2026-03-01 01:30:00,2,5.0,180,"1 500,5"', '2026-03-01 01:30:00,2,5.0,180,"1 500,5"', '2026-03-01 01:40:00,2,"4,5",180,"6,5"', '2026-03-01 01:50:00,2,"4,5",,1'],
    "e.csv": ["power_output,turbine_id,extra,wind_speed,wind_direction, Timestamp ", "7,2,,5,180,2026-03-02 00:00:00", "70,1,,5,180,2026-03-01 02:00:00"],
    "f.csv": ["timestamp,turbine_id", "2026-03-02 00:00:00,3"],
    "g.csv": [GOOD + ",wind_speed", "2026-03-02 00:00:00,3,1,1,1,1"],
}


def _land(folder, *names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\n".join(FILES[name]))


def _named(df):
    """Rows by the file's name alone, without the run's instant."""
    return df.withColumn("_source_file", F.element_at(F.split("_source_file", "/"), -1)).drop("_ingested_at", "date")


def _check(spark, ws, cleansed):
    """All derived tables must equal those built from ``cleansed`` at once, and the last record their sizes."""
    scored = pipeline.scored(cleansed)
    assert rows_of_spark(daily.validated_table(spark, ws)) == rows_of_spark(pipeline.public(scored))
    assert rows_of_spark(daily.daily_summary_table(spark, ws)) == rows_of_spark(pipeline.daily_summary(scored))
    assert rows_of_spark(daily.anomaly_report_table(spark, ws)) == rows_of_spark(pipeline.anomaly_report(scored))
    stored = daily.derived_table(spark, ws, daily.RULE_QUARANTINE_TABLE)
    assert rows_of_spark(_named(stored)) == rows_of_spark(_named(pipeline.rule_quarantine(cleansed)))
    assert {r.table_name: r.rows_after for r in run_log.last_run(spark, ws).collect()} == daily.count_tables(spark, ws)


@pytest.fixture()
def ws(spark, scratch):
    ws = Workspace(os.path.join(scratch, "ws"))
    land = os.path.join(scratch, "landing")
    _land(land, "a.csv", "b.csv", "e.csv")
    daily.run(spark, land, ws, csv=True)
    _land(land, "c.csv", "d.csv", "f.csv", "g.csv")
    daily.run(spark, land, ws, csv=True)
    return ws


def _raw_cleansed(spark, ws, *left_out):
    raw = ingestion.raw_table(spark, ws)
    return pipeline.cleanse(raw.where(~F.element_at(F.split("_source_file", "/"), -1).isin("", *left_out)))


def _listing(ws):
    found = {}
    for name in ("raw", "cleansed", "cast_quarantine", "validated", "rule_quarantine", "anomaly_report", "daily_summary", "replayed"):
        found[name] = sorted(f for _, _, files in os.walk(ws.path(name)) for f in files if f.startswith("part-"))
    return found


def test_runs_record_row_counts(spark, ws, scratch):
    _check(spark, ws, _raw_cleansed(spark, ws))
    record = {r.table_name: (r.rows_before, r.rows_after) for r in run_log.last_run(spark, ws).collect()}
    assert record["raw"] == (10, 18) and record["rejected_files"] == (1, 3) and record["cast_quarantine"] == (1, 6)
    listing = _listing(ws)
    daily.run(spark, os.path.join(scratch, "landing"), ws, csv=True)
    assert _listing(ws) == listing
    assert run_log.last_run(spark, ws).where("rows_before != rows_after").isEmpty()
    # A run that stopped before it wrote its record: the next one counts anew.
    storage.mark(spark, ws.path("run_log"), "begun", 3)
    storage.publish_batch(ingestion.raw_table(spark, ws).limit(2), ws.raw, 50)
    daily.run(spark, None, ws)
    assert {r.table_name: r.rows_after for r in run_log.last_run(spark, ws).collect()} == daily.count_tables(spark, ws)


def test_withdrawn_files_leave_every_table_but_the_raw_one(spark, ws):
    raw = ingestion.raw_table(spark, ws)
    before, path = raw.count(), raw.where("_source_file like '%c.csv'").select(F.col("_source_file").alias("file_path"))
    changes = corrections.withdraw_files(spark, ws, path.union(path)).collect()
    assert {(r.turbine_id, r.date.day, r.before_readings, r.after_readings) for r in changes} == {(1, 4, 2, 0), (1, 1, 6, 6)}
    assert [r.after_avg_power for r in changes if r.date.day == 4] == [None]
    assert ingestion.raw_table(spark, ws).count() == before
    _check(spark, ws, _raw_cleansed(spark, ws, "c.csv"))
    assert ingestion.cast_quarantine_table(spark, ws).where("turbine_id = 'y'").isEmpty()
    listing = _listing(ws)
    assert corrections.withdraw_files(spark, ws, path).isEmpty()
    assert _listing(ws) == listing


def test_a_withdrawal_cut_short_is_finished(spark, ws):
    files = ingestion.raw_table(spark, ws).where("_source_file like '%a.csv'").select(F.col("_source_file").alias("file_path")).distinct()
    storage.publish_batch(files, ws.withdrawn_files, 0)
    assert corrections.withdraw_files(spark, ws, files).count() == 1
    _check(spark, ws, _raw_cleansed(spark, ws, "a.csv"))


def test_repaired_rows_are_taken_in_once(spark, ws, scratch):
    found = corrections.replay_quarantine(spark, ws)
    rows = [(r.timestamp.minute, r.wind_speed, r.power_output, r.repaired_fields) for r in found.collect()]
    assert sorted(rows) == [(30, 5.0, 1500.5, "power_output")] * 2 + [(40, 4.5, 6.5, "wind_speed,power_output")]
    _check(spark, ws, _raw_cleansed(spark, ws).unionByName(found.drop("repaired_fields")))
    listing = _listing(ws)
    assert corrections.replay_quarantine(spark, ws).isEmpty()
    assert _listing(ws) == listing
    FILES["h.csv"] = [GOOD, '2026-03-03 00:00:00,2,5.0,180,"8,25"']
    _land(os.path.join(scratch, "landing"), "h.csv")
    daily.run(spark, os.path.join(scratch, "landing"), ws, csv=True)
    assert [r.power_output for r in corrections.replay_quarantine(spark, ws).collect()] == [8.25]


def test_decimal_commas(spark):
    texts = ["7,43", "1 523,7", "1 523,7", "-1,5", "+2,0 ", "1,523,7", "1.523,7", ",5", "5,", "1,5e3", "١,5", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(corrections.decimal_point(F.col("t")).alias("v")).collect()
    assert [r.v for r in rows] == ["7.43", "1523.7", "1523.7", "-1.5", "+2.0"] + [None] * 7


def test_refused_files_are_recovered_by_name(spark, ws, scratch):
    summary = corrections.recover_files(spark, ws).collect()
    assert {(r.turbine_id, r.date.day, r.reading_count, r.max_power_output) for r in summary} == {(2, 2, 1, 7.0), (1, 1, 7, 90.0)}
    _check(spark, ws, _raw_cleansed(spark, ws))
    assert sorted(os.path.basename(r.file_path) for r in corrections.still_refused(spark, ws).collect()) == ["f.csv", "g.csv"]
    listing = _listing(ws)
    assert corrections.recover_files(spark, ws).isEmpty()
    assert _listing(ws) == listing
    FILES["i.csv"] = _day(5, "2026-03-05", [1, 2, 3])
    _land(os.path.join(scratch, "landing"), "i.csv")
    daily.run(spark, os.path.join(scratch, "landing"), ws, csv=True)
    _check(spark, ws, _raw_cleansed(spark, ws))


def test_a_recovery_cut_short_is_finished_after_other_runs(spark, ws, scratch):
    refused = ingestion.rejected_files(spark, ws).where("file_path like '%e.csv'").select("file_path")
    storage.publish_batch(refused, ws.recovered_files, ingestion.next_number(spark, ws))
    FILES["j.csv"] = _day(5, "2026-03-05", [1, 2, 3])
    _land(os.path.join(scratch, "landing"), "j.csv")
    daily.run(spark, os.path.join(scratch, "landing"), ws, csv=True)
    assert corrections.recover_files(spark, ws).count() == 2
    _check(spark, ws, _raw_cleansed(spark, ws))
