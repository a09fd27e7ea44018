"""Period summaries: arithmetic direction mean, UTC day and hour edges, roll-ups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from windward.functions.rules import Rule, bounds
from windward.operators import summaries
from windward.plans import pipeline

from tests import builders


def test_direction_is_an_arithmetic_mean(spark):
    rows = [("2026-03-01 00:00:00", 1, 1.0, 350, 1.0), ("2026-03-01 01:00:00", 1, 1.0, 10, 1.0)]
    s = pipeline.daily_summary(pipeline.scored(builders.cleansed(spark, rows))).first()
    assert s["avg_wind_direction"] == 180.0


def test_midnight_separates_days(spark):
    rows = [("2026-03-01 23:59:59", 1, 1.0, 10, 1.0), ("2026-03-02 00:00:00", 1, 1.0, 10, 1.0)]
    s = pipeline.daily_summary(pipeline.scored(builders.cleansed(spark, rows))).collect()
    assert sorted(r["date"] for r in s) == [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]


def test_hours_add_up_to_days_and_weeks_start_monday(spark):
    rows = builders.day_of(range(1, 100), day="2026-03-08") + builders.day_of(range(1, 40), day="2026-03-09")
    scored = pipeline.scored(builders.cleansed(spark, rows))
    daily = {r["date"]: r["reading_count"] for r in summaries.summarize(scored, "day").collect()}
    hourly = summaries.summarize(scored, "hour").collect()
    for d, n in daily.items():
        assert sum(r["reading_count"] for r in hourly if r["hour"].date() == d) == n
    weeks = {r["week_start"]: r["reading_count"] for r in summaries.summarize(scored, "week").collect()}
    assert weeks == {dt.date(2026, 3, 2): 99, dt.date(2026, 3, 9): 39}


def test_nan_is_the_maximum_and_spreads_into_means(spark):
    rows = builders.day_of([1, 2, float("nan")])
    s = pipeline.daily_summary(pipeline.scored(builders.cleansed(spark, rows))).first()
    assert s["min_power_output"] == 1.0
    assert s["max_power_output"] != s["max_power_output"]
    assert s["avg_power_output"] != s["avg_power_output"]


def test_fleet_totals_weight_turbines_by_readings(spark):
    rows = builders.day_of([10, 10], turbine=1) + builders.day_of([40], turbine=2)
    facts = summaries.day_facts(pipeline.scored(builders.cleansed(spark, rows)))
    t = summaries.fleet_totals(facts).first()
    assert (t["turbines_reporting"], t["readings"]) == (2, 3)
    assert t["avg_power_output"] == pytest.approx(20.0)
    assert t["max_power_output"] == 40.0


def test_previous_day_delta_skips_missing_days(spark):
    rows = builders.day_of([10, 20], day="2026-03-01") + builders.day_of([40], day="2026-03-04")
    summary = pipeline.daily_summary(pipeline.scored(builders.cleansed(spark, rows)))
    out = sorted(summaries.previous_day_delta(summary).collect(), key=lambda r: r["date"])
    assert out[0]["prev_date"] is None and out[0]["avg_power_change"] is None
    assert out[1]["prev_date"] == dt.date(2026, 3, 1)
    assert out[1]["avg_power_change"] == 25.0 and out[1]["reading_count_change"] == -1


def test_callers_add_rules_and_measures(spark):
    rows = builders.day_of([100.0, 110.0, 120.0, float("nan")])
    cleansed = builders.cleansed(spark, rows)
    rules = [*bounds(), Rule.sql("known_power", "NOT isnan(power_output)"), Rule.sql("not_too_much", "power_output < 115")]
    scored = pipeline.scored(cleansed, bounds_first=True, rules=rules)
    (day,) = pipeline.daily_summary(scored, {"spread": F.max("power_output") - F.min("power_output")}).collect()
    assert (day["reading_count"], day["avg_power_output"], day["spread"]) == (2, 105.0, 10.0)
    reasons = [r["validation_errors_summary"] for r in pipeline.rule_quarantine(cleansed, rules).collect()]
    assert sorted(reasons) == ["known_power,not_too_much", "not_too_much"]
