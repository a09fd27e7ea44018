"""Bounds, reasons, rule quarantine and the repeatable choice among resent copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from windward.operators import duplicates
from windward.plans import pipeline

from tests import builders

EDGE_BOUNDS = [
    ("2026-03-01 00:00:00", 1, 0.0, 0, 0.0),
    ("2026-03-01 00:10:00", 1, 0.0, 360, 0.0),
    ("2026-03-01 00:20:00", 1, float("nan"), 10, float("nan")),
    ("2026-03-01 00:30:00", 1, float("inf"), 10, float("inf")),
    ("2026-03-01 00:40:00", 1, 1.0, 10, float("-inf")),
    ("2026-03-01 00:50:00", 1, -0.5, 361, -1.0),
    ("2026-03-01 01:00:00", 1, 1.0, -1, 5.0),
]


def test_bounds_ends_and_special_values(spark):
    kept = pipeline.within_bounds(builders.cleansed(spark, EDGE_BOUNDS)).collect()
    assert sorted(r["timestamp"].minute for r in kept if r["timestamp"].hour == 0) == [0, 10, 20, 30]
    assert len(kept) == 4


def test_rule_quarantine_reasons_in_order(spark):
    rows = EDGE_BOUNDS + [("2026-03-01 00:00:00", 1, 0.0, 0, 0.0)]
    q = pipeline.rule_quarantine(builders.cleansed(spark, rows)).collect()
    reasons = sorted(r["validation_errors_summary"] for r in q)
    assert reasons == ["duplicate", "duplicate", "power_output", "wind_direction", "wind_direction,wind_speed,power_output"]


def test_every_copy_of_a_repeated_key_is_quarantined_and_one_survives(spark):
    base = ("2026-03-01 00:00:00", 1, 2.0, 10, 3.0)
    df = builders.cleansed(spark, [base] * 10 + [("2026-03-01 00:10:00", 1, 2.0, 10, 3.0)])
    assert pipeline.rule_quarantine(df).count() == 10
    assert pipeline.validated_readings(df).count() == 2


def test_in_bounds_copy_wins_over_earlier_out_of_bounds_copy(spark):
    run0 = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)
    rows = [
        ("2026-03-01 00:00:00", 1, 2.0, 400, 3.0, run0, "/a.csv"),
        ("2026-03-01 00:00:00", 1, 2.0, 20, 3.0, builders.RUN2, "/b.csv"),
    ]
    out = pipeline.survivors(builders.cleansed(spark, rows)).collect()
    assert len(out) == 1 and out[0]["wind_direction"] == 20


def test_earliest_ingestion_then_smallest_file_then_measures(spark):
    rows = [
        ("2026-03-01 00:00:00", 1, 9.0, 20, 3.0, builders.RUN2, "/a.csv"),
        ("2026-03-01 00:00:00", 1, 8.0, 20, 3.0, builders.RUN1, "/b.csv"),
        ("2026-03-01 00:00:00", 1, 7.0, 20, 3.0, builders.RUN1, "/c.csv"),
        ("2026-03-01 00:00:00", 1, 6.0, 20, 3.0, builders.RUN1, "/b.csv"),
    ]
    out = pipeline.survivors(builders.cleansed(spark, rows)).collect()
    assert (out[0]["_source_file"], out[0]["wind_speed"]) == ("/b.csv", 6.0)


def test_dedupe_is_idempotent_and_order_independent(spark):
    rows = []
    for i in range(40):
        rows.append((f"2026-03-01 00:{i % 7:02d}:00", i % 3, float(i % 5), i % 400, float(i)))
    df = builders.cleansed(spark, rows)
    once = duplicates.dedupe(df)
    twice = duplicates.dedupe(once)
    shuffled = duplicates.dedupe(df.repartition(5).orderBy(F.rand(3)))
    key = ["timestamp", "turbine_id"]
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())
    assert once.count() == df.select(*key).distinct().count()


def test_repeated_keys_describe_conflicting_resends(spark):
    rows = [
        ("2026-03-01 00:00:00", 1, 2.0, 10, 3.0, builders.RUN1, "/a.csv"),
        ("2026-03-01 00:00:00", 1, 2.0, 10, 3.0, builders.RUN1, "/a.csv"),
        ("2026-03-01 00:00:00", 1, 2.0, 10, float("nan"), builders.RUN2, "/b.csv"),
        ("2026-03-01 00:00:00", 1, 2.0, 10, float("nan"), builders.RUN2, "/b.csv"),
        ("2026-03-01 00:10:00", 1, 2.0, 10, 3.0, builders.RUN1, "/a.csv"),
    ]
    out = duplicates.repeated_keys(builders.cleansed(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["copies"], r["payloads"], r["files"]) == (4, 2, 2)
    assert r["first_ingested_at"] < r["last_ingested_at"]


def test_keys_held_once_are_left_out_before_distinct_counts(spark):
    out = duplicates.repeated_keys(builders.cleansed(spark, [("2026-03-01 00:00:00", 1, 2.0, 10, 3.0)]))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    # A plan is printed from its last step to its first; Expand makes the copies that distinct counts need.
    assert plan.index("Expand") < plan.index("Filter (isnotnull(copies") < plan.index("Window")


def test_dropped_rows_are_distinct(spark):
    rows = [("2026-03-01 00:00:00", 1, -1.0, 10, 3.0)] * 3
    df = builders.cleansed(spark, rows)
    assert pipeline.out_of_bounds(df).distinct().count() == 1


def test_resend_rates_count_conflicts_once_per_key(spark):
    rows = [
        ("2026-03-01 00:00:00", 1, 2.0, 10, 3.0),
        ("2026-03-01 00:00:00", 1, 2.0, 10, 3.0),
        ("2026-03-01 00:00:00", 1, 2.0, 10, 4.0),
        ("2026-03-01 00:10:00", 1, 2.0, 10, float("nan")),
        ("2026-03-01 00:10:00", 1, 2.0, 10, float("nan")),
        ("2026-03-02 00:10:00", 1, 2.0, 10, 1.0),
    ]
    out = {r["reading_date"].day: r for r in duplicates.resend_rates(builders.cleansed(spark, rows)).collect()}
    assert (out[1]["rows"], out[1]["keys"], out[1]["resent_rows"], out[1]["conflicting_keys"]) == (5, 2, 3, 1)
    assert out[2]["resend_share"] == 0.0
