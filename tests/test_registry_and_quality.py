"""Registry joins, data-quality counts, sampling and sketches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from windward.operators import quality, registry, sketches, summaries
from windward.plans import jobs, pipeline

from tests import builders

REGISTRY_SCHEMA = (
    "turbine_id bigint, site_code string, model string, rated_power_kw double, report_interval_s int, "
    "data_group int, commissioned_on date, decommissioned_on date"
)


def _registry(spark):
    return spark.createDataFrame(
        [
            (1, "wf1", "WTG-A21 ", 2000.0, 600, 1, dt.date(2020, 1, 1), None),
            (2, "wf1", "wtg-a21", 2000.0, 600, 2, dt.date(2026, 3, 3), None),
            (3, "wf2", "WTG-B30", 3000.0, 86400 * 2, 1, dt.date(2020, 1, 1), dt.date(2026, 3, 2)),
        ],
        REGISTRY_SCHEMA,
    )


def test_service_days_respect_commissioning_and_decommissioning(spark):
    days = registry.service_days(_registry(spark), dt.date(2026, 3, 1), dt.date(2026, 3, 4)).collect()
    got = sorted((r["turbine_id"], r["date"].day) for r in days)
    assert got == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 1)]


def test_completeness_handles_intervals_longer_than_a_day(spark):
    summary = spark.createDataFrame([(1, dt.date(2026, 3, 1), 72)], "turbine_id int, date date, reading_count long")
    out = {
        (r["turbine_id"], r["date"].day): r
        for r in registry.completeness(_registry(spark), summary, dt.date(2026, 3, 1), dt.date(2026, 3, 1)).collect()
    }
    assert out[(1, 1)]["expected_readings"] == 144 and out[(1, 1)]["completeness"] == 0.5
    assert out[(3, 1)]["expected_readings"] == 0 and out[(3, 1)]["completeness"] is None


def test_orphans(spark):
    rows = [
        ("2026-03-01 00:00:00", 1, 1.0, 10, 1.0),
        ("2026-03-01 00:00:00", 2, 1.0, 10, 1.0),
        ("2026-03-02 00:00:00", 3, 1.0, 10, 1.0),
        ("2026-03-01 00:00:00", 99, 1.0, 10, 1.0),
    ]
    out = sorted((r["turbine_id"], r["reason"]) for r in registry.orphans(builders.cleansed(spark, rows), _registry(spark)).collect())
    assert out == [(2, "out_of_service"), (3, "out_of_service"), (99, "unknown_turbine")]


def test_power_curve_normalises_model_names_and_skips_non_finite(spark):
    rows = [
        ("2026-03-01 00:00:00", 1, 5.5, 10, 1000.0),
        ("2026-03-01 00:10:00", 2, 5.1, 10, 500.0),
        ("2026-03-01 00:20:00", 2, float("inf"), 10, 500.0),
        ("2026-03-01 00:30:00", 9, 5.1, 10, 500.0),
    ]
    out = registry.power_curve(pipeline.scored(builders.cleansed(spark, rows)), _registry(spark)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["model_key"], r["speed_bin"], r["readings"]) == ("wtg-a21", 5, 2)
    assert r["avg_load"] == pytest.approx(0.375)


def test_direction_rose_puts_360_in_sector_zero(spark):
    rows = [("2026-03-01 00:00:00", 1, 1.0, 360, 1.0), ("2026-03-01 00:10:00", 1, 3.0, 29, 1.0), ("2026-03-01 00:20:00", 1, 1.0, 30, 1.0)]
    out = sorted((r["sector"], r["readings"]) for r in registry.direction_rose(pipeline.scored(builders.cleansed(spark, rows)), _registry(spark)).collect())
    assert out == [(0, 2), (1, 1)]


def test_missing_files(spark):
    manifest = spark.createDataFrame(
        [("wf1", 1, dt.date(2026, 3, 1)), ("wf2", 1, dt.date(2026, 3, 1))], "site_code string, data_group int, file_date date"
    )
    out = sorted(
        (r["site_code"], r["data_group"], r["file_date"].day, r["turbines_expected"])
        for r in registry.missing_files(_registry(spark), manifest, dt.date(2026, 3, 1), dt.date(2026, 3, 2)).collect()
    )
    assert out == [("wf1", 1, 2, 1)]


def test_late_files_due_the_next_morning(spark):
    manifest = spark.createDataFrame(
        [
            ("/a", "wf1", dt.date(2026, 3, 1), dt.datetime(2026, 3, 2, 10, 15, tzinfo=dt.timezone.utc)),
            ("/b", "wf1", dt.date(2026, 3, 1), dt.datetime(2026, 3, 2, 12, 45, tzinfo=dt.timezone.utc)),
        ],
        "file_path string, site_code string, file_date date, landed_at timestamp",
    )
    out = quality.late_files(manifest).collect()
    assert [(r["file_path"], r["hours_late"]) for r in out] == [("/b", 2.5)]


def test_clock_faults(spark):
    rows = [
        ("2027-03-01 00:00:00", 1, 1.0, 10, 1.0),
        ("1970-01-01 00:00:00", 1, 1.0, 10, 1.0),
        ("2026-03-01 00:00:00", 1, 1.0, 10, 1.0),
    ]
    out = sorted(r["reason"] for r in quality.clock_faults(builders.cleansed(spark, rows)).collect())
    assert out == ["future", "stale"]


def test_review_sample_takes_min_of_50_and_group_size(spark):
    pooled = spark.range(0, 500).select(
        F.when(F.col("id") < 30, "cast").otherwise("rule").alias("quarantine"),
        F.when(F.col("id") % 2 == 0, "duplicate").otherwise("wind_speed,duplicate").alias("validation_errors_summary"),
        F.lit(None).cast("timestamp").alias("_ingested_at"),
        F.concat(F.lit("/f"), F.col("id").cast("string")).alias("_source_file"),
    )
    sample = quality.review_sample(pooled, per_group=50, salts=4, seed=1)
    counts = {(r["quarantine"], r["reason"]): r["count"] for r in sample.groupBy("quarantine", "reason").count().collect()}
    assert counts == {("cast", "duplicate"): 15, ("cast", "wind_speed"): 15, ("rule", "duplicate"): 50, ("rule", "wind_speed"): 50}
    assert sample.select("_source_file").distinct().count() == 130
    assert sample.join(pooled, ["quarantine", "_source_file", "validation_errors_summary"], "left_anti").count() == 0


def test_quantiles_are_values_of_the_group_within_rank_error(spark):
    rows = builders.day_of([float(i % 97) for i in range(1, 144)])
    scored = pipeline.scored(builders.cleansed(spark, rows))
    q = sketches.power_quantiles(scored).first()
    values = sorted(float(i % 97) for i in range(1, 144))
    n = len(values)
    for col, p in (("p50_power", 0.5), ("p95_power", 0.95)):
        target = -(-int(p * n * 1000) // 1000)
        ranks = [i + 1 for i, v in enumerate(values) if v == q[col]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_keys_within_five_percent(spark):
    rows = builders.day_of(range(500), turbine=1) + builders.day_of(range(100), turbine=2)
    df = builders.cleansed(spark, rows + rows)
    assert sum(r["rows"] for r in sketches.distinct_keys(df).collect()) == 1200
    total = df.select("timestamp", "turbine_id").distinct().count()
    by_day = {d["reading_date"]: d for d in sketches.distinct_keys(df).collect()}
    exact = {row["d"]: row["n"] for row in df.groupBy(F.to_date("timestamp").alias("d")).agg(F.countDistinct("timestamp", "turbine_id").alias("n")).collect()}
    for d, n in exact.items():
        assert abs(by_day[d]["approx_keys"] - n) <= 0.05 * n
    assert total == sum(exact.values())


def test_stage_identities(spark):
    from tests.test_cleanse_split import ODD_ROWS

    raw = builders.raw(spark, ODD_ROWS + [("2026-03-01 00:00:00", "7", "5.0", "180", "100.0", builders.RUN2, builders.FILE2)])
    counts = {r["stage"]: r["rows"] for r in quality.outcome_counts(raw).collect()}
    assert counts["raw"] == counts["cleansed"] + counts["cast_quarantine"] + counts["blank_only"]
    cleansed = pipeline.cleanse(raw)
    facts = summaries.day_facts(pipeline.scored(cleansed))
    assert facts.agg(F.sum("readings")).first()[0] + 1 + 2 == cleansed.count()


def test_days_on_which_nothing_landed_are_reported(spark):
    fleet = spark.createDataFrame(
        [(1, "A", 1, dt.date(2026, 1, 1), None, 600)],
        "turbine_id long, site_code string, data_group int, commissioned_on date, decommissioned_on date, report_interval_s int",
    )
    landed = spark.createDataFrame([("A", 1, dt.date(2026, 3, 2))], "site_code string, data_group int, file_date date")
    missing = registry.missing_files(fleet, landed, dt.date(2026, 3, 1), dt.date(2026, 3, 3)).collect()
    assert sorted(r.file_date.day for r in missing) == [1, 3]


def test_stage_counts_are_zero_without_cleansed_rows(spark, scratch):
    builders.raw(spark, [("bad", "x", "y", "z", "w")]).write.parquet(f"{scratch}/landed_readings.parquet")
    counts = {r.stage: r.rows for r in jobs.stage_counts(spark, scratch).collect()}
    assert counts["raw"] == counts["cast_quarantine"] == 1 and sum(counts.values()) == 2
