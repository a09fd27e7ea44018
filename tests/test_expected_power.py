"""Expected power follows each turbine type's own curve and ignores what is scored."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from windward.operators import expected_power

from tests import builders

REGISTRY = [(1, "A ", 1000.0), (2, "a", 1000.0), (3, "B", 3000.0), (4, "new", 500.0)]


def _power(turbine, speed):
    rated = {1: 1000.0, 2: 1000.0, 3: 3000.0, 4: 500.0}.get(turbine, 1.0)
    return rated * min(1.0, (speed / 12) ** (3 if turbine < 3 else 2))


def test_model_is_stored_and_scores_new_readings(spark, scratch):
    registry = spark.createDataFrame(REGISTRY, "turbine_id long, model string, rated_power_kw double")
    speeds = [i / 200 for i in range(4000)]  # a leaf then spans about 0.1 m/s
    rows = [("2026-03-01 00:00:00", t, s, 0, _power(t, s)) for t in (1, 2, 3) for s in speeds]
    rows += [("2026-03-01 00:00:00", 1, float("nan"), 0, 5.0), ("2026-03-01 00:00:00", 1, 5.0, 0, float("inf")), ("2026-03-01 00:00:00", 9, 5.0, 0, 1.0)]
    history = expected_power.usable(builders.cleansed(spark, rows), registry)
    assert history.count() == 12_000
    path = os.path.join(scratch, "model")
    for _ in range(2):
        expected_power.train(history, path)
    new = [("2026-03-02 00:00:00", t, s, 0, 0.0) for t in (1, 3) for s in (0.5, 6.0, 9.0, 30.0)] + [("2026-03-02 00:00:00", 4, 6.0, 0, 0.0)]
    scored = expected_power.score(expected_power.usable(builders.cleansed(spark, new), registry), path).collect()
    assert len(scored) == 9 and all(r.expected_power >= 0 and r.shortfall == r.expected_power for r in scored)
    for r in scored:
        if r.turbine_id != 4:
            assert abs(r.expected_power - _power(r.turbine_id, r.wind_speed)) < 0.03 * _power(r.turbine_id, 30)


def test_training_tasks_follow_the_number_of_readings(spark, scratch, monkeypatch):
    tasks = []
    fit = expected_power.Pipeline.fit
    monkeypatch.setattr(expected_power.Pipeline, "fit", lambda self, rows: tasks.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    monkeypatch.setattr(expected_power, "TASK_READINGS", 100)
    history = spark.range(0, 1001, 1, 2).selectExpr("id / 50 AS wind_speed", "'a' AS kind", "id * 1.0D AS power_output", "1000.0D AS rated_power_kw")
    expected_power.train(history, os.path.join(scratch, "model"))
    assert tasks == [11]
