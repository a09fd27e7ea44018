"""Z-scores against each turbine-day: edges of the sample deviation and the threshold."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from windward.operators import anomalies
from windward.plans import pipeline

from tests import builders


def _scores(spark, powers, bounds_first=False):
    df = builders.cleansed(spark, builders.day_of(powers))
    out = pipeline.scored(df, bounds_first).orderBy("timestamp").collect()
    return [(r["power_output"], r["deviation_sigmas"], r["is_anomaly"]) for r in out]


def test_single_reading_is_not_scored(spark):
    assert _scores(spark, [1]) == [(1.0, None, False)]


def test_constant_day_gives_null_not_an_error(spark):
    assert all(z is None and not flag for _, z, flag in _scores(spark, [0.1, 0.1, 0.1]))


def test_five_readings_can_never_flag(spark):
    z = _scores(spark, [1, 1, 1, 1, 100])[-1]
    assert z[1] == pytest.approx(1.788854, abs=1e-6) and not z[2]


def test_six_readings_can_flag(spark):
    z = _scores(spark, [1, 1, 1, 1, 1, 100])[-1]
    assert z[1] == pytest.approx(2.041241, abs=1e-6) and z[2]


def test_low_side_keeps_its_sign(spark):
    z = _scores(spark, [10, 10, 10, 10, 10, 0])[-1]
    assert z[1] == pytest.approx(-2.041241, abs=1e-6) and z[2]


def test_threshold_is_strict(spark):
    z = _scores(spark, [0, 0, 0, 0, 1, 5])[-1]
    assert z[1] == pytest.approx(2.0, abs=1e-9) and not z[2]


def test_out_of_bounds_row_masks_an_anomaly_unless_bounds_come_first(spark):
    powers = [2, 2, 2, 2, 2, 2, 9, -50]
    default = {p: z for p, z, _ in _scores(spark, powers)}
    first = {p: z for p, z, _ in _scores(spark, powers, bounds_first=True)}
    assert -50.0 not in default and -50.0 not in first
    assert default[9.0] == pytest.approx(0.668069, abs=1e-6)
    assert first[9.0] == pytest.approx(2.267787, abs=1e-6)


def test_nan_power_flags_its_whole_day(spark):
    rows = _scores(spark, [1, 2, 3, float("nan"), 4, 5])
    assert all(flag for _, _, flag in rows)
    assert all(math.isnan(z) for _, z, _ in rows)


def test_days_are_scored_separately(spark):
    a = builders.day_of([1, 1, 1, 1, 1, 100], day="2026-03-05")
    b = builders.day_of([50] * 6, day="2026-03-06")
    df = builders.cleansed(spark, a + b)
    flagged = pipeline.scored(df).filter("is_anomaly").collect()
    assert [r["power_output"] for r in flagged] == [100.0]


def test_report_carries_count_and_baseline(spark):
    powers = [2, 2, 2, 2, 2, 2, 2, 90, -50]
    df = builders.cleansed(spark, builders.day_of(powers))
    rep = pipeline.anomaly_report(pipeline.scored(df)).collect()
    assert len(rep) == 1
    assert rep[0]["observations"] == 8
    assert rep[0]["mean_power_output"] == pytest.approx(sum(powers) / len(powers))


def test_most_extreme_keeps_ties_at_the_cut(spark):
    rows = []
    for t in range(5):
        rows += builders.day_of([1, 1, 1, 1, 1, 100], turbine=t)
    df = builders.cleansed(spark, rows)
    top = anomalies.most_extreme(pipeline.scored(df), k=2).collect()
    assert len(top) == 5 and {r["rank"] for r in top} == {1}


def test_scoring_holds_no_turbine_day_in_one_task(spark):
    rows = builders.day_of([1, 2, 3]) + builders.day_of([10.0] * 80 + [500.0], turbine=8)
    df = anomalies.with_day(builders.cleansed(spark, rows))
    scored = anomalies.score(df)
    assert "Window" not in scored._jdf.queryExecution().executedPlan().toString()
    flagged = scored.filter("is_anomaly").select("turbine_id", "power_output").collect()
    assert [tuple(r) for r in flagged] == [(8, 500.0)]
