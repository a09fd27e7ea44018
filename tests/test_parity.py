"""Typing, dedupe, bounds and scoring on small fixtures built here, plus the accounting identities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from windward.operators import anomalies, casting, duplicates
from windward.plans import jobs, pipeline

from tests import builders


def _wind_rows():
    """Five turbines, ten hourly readings each; one direction -1 and one 366."""
    rows = []
    for t in range(1, 6):
        for h in range(10):
            direction = 180
            if (t, h) == (2, 3):
                direction = -1
            if (t, h) == (4, 7):
                direction = 366
            rows.append((f"2026-03-01 {h:02d}:00:00", str(t), f"{5 + h * 0.5}", str(direction), f"{100.0 * h}"))
    return rows


def test_valid_rows_convert_every_field(spark):
    typed = casting.add_typed(builders.raw(spark, _wind_rows()))
    for f in casting.READING_TYPES:
        assert typed.filter(F.col(casting.typed_name(f)).isNull()).count() == 0


def test_blank_measures_pass_through_as_null(spark):
    rows = [
        ("2026-03-01 00:00:00", "1", "5.0", "180", "100.0"),
        ("2026-03-01 01:00:00", "1", None, "180", "100.0"),
        ("2026-03-01 02:00:00", "1", "5.0", None, "100.0"),
        ("2026-03-01 03:00:00", "1", "5.0", "180", None),
    ]
    typed = casting.add_typed(builders.raw(spark, rows))
    for f in ("wind_speed", "wind_direction", "power_output"):
        assert typed.filter(F.col(casting.typed_name(f)).isNull()).count() >= 1


def test_dedupe_collapses_duplicates(spark):
    rows = []
    for minute, copies in ((0, 10), (10, 6), (20, 5), (30, 1)):
        rows += [(f"2026-03-01 00:{minute:02d}:00", 1, 4.0, 90, 50.0)] * copies
    df = builders.cleansed(spark, rows)
    assert df.count() == 22
    assert duplicates.dedupe(df).count() == 4
    assert pipeline.rule_quarantine(df).count() == 21


def test_bounds_drop_out_of_range(spark):
    df = pipeline.cleanse(builders.raw(spark, _wind_rows()))
    kept = pipeline.within_bounds(df)
    assert df.count() == 50 and kept.count() == 48
    assert kept.filter(~F.col("wind_direction").between(0, 360)).count() == 0


def test_scoring_keeps_rows_adds_two_columns_and_never_null_flags(spark):
    df = anomalies.with_day(pipeline.cleanse(builders.raw(spark, _wind_rows() + [("2026-03-02 00:00:00", "9", "1", "1", "1")])))
    scored = anomalies.score(df)
    assert scored.count() == df.count()
    assert set(scored.columns) - set(df.columns) == {"deviation_sigmas", "is_anomaly"}
    assert scored.filter(F.col("is_anomaly").isNull()).count() == 0


def test_accounting_identities_hold_on_the_landed_table(spark, sf001):
    n = {r["stage"]: r["rows"] for r in jobs.stage_counts(spark, sf001).collect()}
    assert n["raw"] == n["cleansed"] + n["cast_quarantine"] + n["blank_only"]
    assert n["cleansed"] == n["validated"] + n["duplicates_collapsed"] + n["bounds_dropped"]
    assert n["validated"] == jobs.validated_readings(spark, sf001).count()
    assert n["summary_rows"] == jobs.daily_summary(spark, sf001).count()


def test_results_do_not_depend_on_input_partitioning(spark):
    rows = builders.day_of([1, 1, 1, 1, 1, 100, 3, 3], turbine=1) + builders.day_of([5] * 7 + [90], turbine=2)
    rows += rows[:4]
    df = builders.cleansed(spark, rows)
    a = pipeline.validated_readings(df).collect()
    b = pipeline.validated_readings(df.repartition(7).orderBy(F.rand(5))).collect()
    def key(r):
        return (r["turbine_id"], r["timestamp"])

    assert sorted(a, key=key) == sorted(b, key=key)
    assert dt.date(2026, 3, 5) in {r["timestamp"].date() for r in a}
