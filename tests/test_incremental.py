"""Refreshing only the touched turbine-days equals a full refresh."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from windward.plans import daily, incremental, pipeline
from windward.sources import storage
from windward.streaming.ingest import Workspace

from tests import builders
from tests.compare import rows_of_spark

LATER = dt.datetime(2026, 3, 9, 10, 15, tzinfo=dt.timezone.utc)


def _old(spark):
    rows = []
    for t in (1, 2):
        for d in ("2026-03-01", "2026-03-02", "2026-03-03"):
            rows += builders.day_of([10, 10, 10, 10, 10, 12, 11, 10], turbine=t, day=d)
    return builders.cleansed(spark, rows)


def _new(spark):
    late = [r + (LATER, "/late.csv") for r in builders.day_of([500, 10], turbine=1, day="2026-03-02", start_hour=5)]
    resend = [("2026-03-01 00:00:00", 2, 5.0, 180, 999.0, LATER, "/late.csv")]
    fresh = [r + (LATER, "/late.csv") for r in builders.day_of([20, 21, 22], turbine=2, day="2026-03-04")]
    return builders.cleansed(spark, late + resend + fresh)


def test_changed_day_summaries_equal_the_full_refresh(spark):
    old, new = _old(spark), _new(spark)
    full = pipeline.daily_summary(pipeline.scored(old.unionByName(new)))
    changed = incremental.changed_summaries(old, new)
    keys = [tuple(r) for r in incremental.changed_days(new).collect()]
    assert sorted(keys) == sorted([(1, dt.date(2026, 3, 2)), (2, dt.date(2026, 3, 1)), (2, dt.date(2026, 3, 4))])
    assert rows_of_spark(changed) == rows_of_spark(full.join(incremental.changed_days(new), ["turbine_id", "date"], "left_semi"))


def test_merge_is_an_idempotent_upsert(spark):
    old, new = _old(spark), _new(spark)
    stored = pipeline.daily_summary(pipeline.scored(old))
    changes = incremental.changed_summaries(old, new)
    once = incremental.merge_by_key(stored, changes, ["turbine_id", "date"])
    twice = incremental.merge_by_key(once, changes, ["turbine_id", "date"])
    full = pipeline.daily_summary(pipeline.scored(old.unionByName(new)))
    assert rows_of_spark(once) == rows_of_spark(twice) == rows_of_spark(full)


def test_stored_tables_rewrite_only_touched_dates(spark, scratch):
    old, new = _old(spark), _new(spark)
    path = os.path.join(scratch, "validated")
    cols = list(pipeline.VALIDATED_COLUMNS) + ["date"]
    storage.refresh(pipeline.scored(old).select(*cols), path, ["date"])
    untouched = os.path.join(path, "date=2026-03-03")
    before = sorted(os.listdir(untouched))
    days = incremental.changed_days(new)
    recomputed = incremental.rescored_days(old, new, days).select(*cols)
    incremental.replace_days_in_table(spark, path, recomputed, days)
    incremental.replace_days_in_table(spark, path, recomputed, days)
    assert sorted(os.listdir(untouched)) == before
    full = pipeline.scored(old.unionByName(new)).select(*cols)
    assert rows_of_spark(spark.read.parquet(path).select(*cols)) == rows_of_spark(full)


def test_flag_changes(spark):
    old, new = _old(spark), _new(spark)
    got = {(r["turbine_id"], r["timestamp"].isoformat()): (r["before_flag"], r["after_flag"]) for r in incremental.flag_changes(old, new).collect()}
    before = pipeline.scored(old).select("timestamp", "turbine_id", F.col("is_anomaly").alias("b"))
    after = pipeline.scored(old.unionByName(new)).select("timestamp", "turbine_id", F.col("is_anomaly").alias("a"))
    want = {
        (r["turbine_id"], r["timestamp"].isoformat()): (r["b"], r["a"])
        for r in before.join(after, ["timestamp", "turbine_id"], "left").filter("a IS NULL OR a != b").collect()
    }
    assert got == want and len(want) > 0


GOOD = "timestamp,turbine_id,wind_speed,wind_direction,power_output"


def test_daily_run_equals_a_batch_refresh_and_a_rerun_changes_nothing(spark, scratch):
    from tests.test_cleanse_split import ODD_ROWS

    ws = Workspace(os.path.join(scratch, "ws"))
    history = builders.raw(spark, ODD_ROWS + [tuple(str(v) for v in r) for r in builders.day_of(range(12), turbine=7, day="2026-03-01")])
    storage.publish_batch(history, ws.raw, -1)
    land = os.path.join(scratch, "landing")
    # Made-up newly landed files: one late reading for an earlier day, one new day.
    files = {
        "/l/new.csv": [GOOD, "2026-03-01 00:05:00,7,5,180,900", "2026-03-02 00:00:00,7,5,180,4", "2026-03-02 00:10:00,7,5,180,5"],
        "/l/bad.csv": ["timestamp,turbine_id", "2026-03-02 00:20:00,7"],
    }
    builders.lines(spark, files).coalesce(1).write.parquet(land)
    summary = daily.run(spark, land, ws)
    new_raw = builders.raw(spark, [
        ("2026-03-01 00:05:00", "7", "5", "180", "900"),
        ("2026-03-02 00:00:00", "7", "5", "180", "4"),
        ("2026-03-02 00:10:00", "7", "5", "180", "5"),
    ])
    expected = pipeline.daily_summary(pipeline.scored(pipeline.cleanse(history.unionByName(new_raw))))
    assert rows_of_spark(summary) == rows_of_spark(expected)
    listing = sorted(os.listdir(ws.path(daily.SUMMARY_TABLE)))
    again = daily.run(spark, land, ws)
    assert rows_of_spark(again) == rows_of_spark(expected)
    assert sorted(os.listdir(ws.path(daily.SUMMARY_TABLE))) == listing
    stored = daily.scored_table(spark, ws)
    recomputed = pipeline.scored(pipeline.cleanse(history.unionByName(new_raw)))
    assert rows_of_spark(pipeline.daily_summary(stored)) == rows_of_spark(expected)
    assert stored.count() == recomputed.count()
    report = daily.anomaly_report_table(spark, ws)
    expected_report = pipeline.anomaly_report(pipeline.scored(pipeline.cleanse(history.unionByName(new_raw))))
    assert rows_of_spark(report) == rows_of_spark(expected_report)


def test_files_per_date_do_not_follow_the_number_of_tasks(spark, scratch):
    rows = spark.range(4_000).select("id", F.expr("date_add(date'2026-03-01', int(id % 3))").alias("date")).repartition(40)
    storage.overwrite_partitions(rows, f"{scratch}/table", ["date"])
    stored = spark.read.parquet(f"{scratch}/table")
    assert stored.count() == 4_000 and len(stored.inputFiles()) == 3
