"""Gaps, runs and neighbours against brute-force versions over whole turbine histories."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from windward.operators import sequences
from windward.plans import pipeline
from windward.schema import CLEANSED_SCHEMA

from tests import builders


def _random_validated(spark, seed=11, turbines=3, days=4):
    """Readings with repeated values, gaps, anomalies and sparse days (some days hold 1-3 rows)."""
    rnd = random.Random(seed)
    rows = []
    for t in range(1, turbines + 1):
        for d in range(days):
            n = rnd.choice([1, 2, 3, 8, 20, 40])
            start = dt.datetime(2026, 3, 1 + d, tzinfo=dt.timezone.utc)
            minute = 0
            value = 50.0
            for _ in range(n):
                minute += rnd.choice([1, 1, 1, 5, 30])
                if minute >= 1440:
                    break
                if rnd.random() < 0.3:
                    value = rnd.choice([0.0, 50.0, 60.0, 500.0, float("nan")])
                rows.append((start + dt.timedelta(minutes=minute), t, 5.0, 10, value, builders.RUN1, builders.FILE1))
    df = spark.createDataFrame(rows, CLEANSED_SCHEMA)
    return pipeline.scored(df)


def _frame(validated):
    pdf = validated.select("turbine_id", "timestamp", "power_output", "is_anomaly", "deviation_sigmas").toPandas()
    return pdf.sort_values(["turbine_id", "timestamp"]).reset_index(drop=True)


def _runs(pdf, member, same):
    out = []
    for t, g in pdf.groupby("turbine_id"):
        cur = None
        prev = None
        for _, r in g.iterrows():
            if member(r) and cur is not None and same(prev, r):
                cur.append(r)
            else:
                if cur:
                    out.append((t, cur))
                cur = [r] if member(r) else None
            prev = r
        if cur:
            out.append((t, cur))
    return out


@pytest.mark.parametrize("seed", [11, 12])
def test_stuck_runs_match_brute_force(spark, seed):
    validated = _random_validated(spark, seed)
    pdf = _frame(validated)
    def member(r):
        return r.power_output > 0 and r.power_output == r.power_output

    def same(p, r):
        return member(p) and p.power_output == r.power_output

    want = sorted((t, rs[0].timestamp, rs[-1].timestamp, len(rs)) for t, rs in _runs(pdf, member, same) if len(rs) >= 2)
    got = sorted(
        (r["turbine_id"], pd.Timestamp(r["run_start"]), pd.Timestamp(r["run_end"]), r["readings"])
        for r in sequences.stuck_runs(validated, min_length=2).collect()
    )
    assert got == [(t, pd.Timestamp(a), pd.Timestamp(b), n) for t, a, b, n in want]


@pytest.mark.parametrize("seed", [11, 13])
def test_anomaly_runs_match_brute_force(spark, seed):
    validated = _random_validated(spark, seed)
    pdf = _frame(validated)
    def member(r):
        return bool(r.is_anomaly)

    def same(p, r):
        return bool(p.is_anomaly)

    want = sorted((t, pd.Timestamp(rs[0].timestamp), len(rs)) for t, rs in _runs(pdf, member, same))
    got = sorted(
        (r["turbine_id"], pd.Timestamp(r["run_start"]), r["readings"]) for r in sequences.anomaly_runs(validated).collect()
    )
    assert got == want


def test_neighbours_match_brute_force(spark):
    validated = _random_validated(spark, 14)
    pdf = _frame(validated)
    want = set()
    for t, g in pdf.groupby("turbine_id"):
        g = g.reset_index(drop=True)
        for i, r in g.iterrows():
            if not r.is_anomaly:
                continue
            for k in range(-5, 6):
                if k and 0 <= i + k < len(g):
                    want.add((t, pd.Timestamp(r.timestamp), k, pd.Timestamp(g.timestamp[i + k])))
    got = {
        (r["turbine_id"], pd.Timestamp(r["anomaly_timestamp"]), r["position"], pd.Timestamp(r["neighbor_timestamp"]))
        for r in sequences.neighbours(validated, 5).collect()
    }
    assert got == want and len(want) > 0


def test_gaps_cross_midnight_and_use_the_nominal_interval(spark):
    rows = [
        ("2026-03-01 23:00:00", 1, 1.0, 10, 1.0),
        ("2026-03-01 23:10:00", 1, 1.0, 10, 1.0),
        ("2026-03-02 00:20:00", 1, 1.0, 10, 1.0),
        ("2026-03-02 00:40:00", 1, 1.0, 10, 1.0),
        ("2026-03-02 00:50:00", 2, 1.0, 10, 1.0),
        ("2026-03-02 05:50:00", 2, 1.0, 10, 1.0),
    ]
    registry = spark.createDataFrame([(1, 600)], "turbine_id bigint, report_interval_s int")
    scored = pipeline.scored(builders.cleansed(spark, rows))
    got = sorted((r["turbine_id"], r["gap_seconds"]) for r in sequences.gaps(scored, registry).collect())
    assert got == [(1, 4200.0)]


def test_series_fills_gaps_on_a_straight_line(spark):
    rows = [
        ("2026-03-01 23:40:00", 1, 1.0, 10, 10.0),
        ("2026-03-01 23:49:59.999999", 1, 3.0, 10, 30.0),
        ("2026-03-02 00:00:00", 1, 9.0, 10, float("nan")),  # takes no part
        ("2026-03-02 00:10:00", 1, 5.0, 10, 50.0),
        ("2026-03-02 00:10:00", 2, 5.0, 10, 7.0),
    ]
    found = sequences.regular_series(builders.cleansed(spark, rows)).orderBy("turbine_id", "slot_start").collect()
    minutes = [(r.turbine_id, r.slot_start.hour * 60 + r.slot_start.minute, r.readings, r.gap_slots) for r in found]
    assert minutes == [(1, 1420, 2, 0), (1, 1430, 0, 2), (1, 0, 0, 2), (1, 10, 1, 0), (2, 10, 1, 0)]
    assert [r.wind_speed for r in found[:4]] == pytest.approx([2, 3, 4, 5])
    assert [r.power_output for r in found[:4]] == pytest.approx([20, 30, 40, 50])
