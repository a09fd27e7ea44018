"""Every landed row lands in exactly one of cleansed, cast quarantine and blank-only."""

from __future__ import annotations

from windward.operators import casting
from windward.plans import pipeline

from tests import builders

ODD_ROWS = [
    ("2026-03-01 00:00:00", "7", "5.0", "180", "100.0"),
    (" 2026-03-01T00:10:00 ", " 7 ", "1.52e3", " 90", "NaN"),
    ("2026-03-01 00:20:00", "7", None, "180", "1.0"),
    (None, None, None, None, None),
    ("2026-02-30 00:00:00", "12.0", "7,43", "NNE", "err"),
    ("2026-03-01 00:30:00", None, "n/a", "180", None),
    ("2026-03-01 00:40:00", "7", "inf", "-30", "-Infinity"),
    ("2026-03-01 00:40:00", "7", "inf", "-30", "-Infinity"),
    (" ", "7", "5", "180", "1"),
    ("ERR|" + "x" * 3000, "7", "5", "180", "1"),
]


def test_three_way_split(spark):
    raw = builders.raw(spark, ODD_ROWS)
    cleansed = pipeline.cleanse(raw)
    quarantined = pipeline.cast_quarantine(raw)
    outcomes = [r["outcome"] for r in casting.with_outcome(raw).collect()]
    assert cleansed.count() == outcomes.count("cleansed") == 4
    assert quarantined.count() == outcomes.count("cast_quarantine") == 4
    assert outcomes.count("blank_only") == 2


def test_reasons_name_only_malformed_fields_in_field_order(spark):
    raw = builders.raw(spark, ODD_ROWS)
    reasons = sorted(r["validation_errors_summary"] for r in pipeline.cast_quarantine(raw).collect())
    assert reasons == ["timestamp", "timestamp", "timestamp,turbine_id,wind_speed,wind_direction,power_output", "wind_speed"]


def test_quarantine_keeps_original_text(spark):
    raw = builders.raw(spark, ODD_ROWS)
    rows = pipeline.cast_quarantine(raw).filter("validation_errors_summary = 'wind_speed'").collect()
    assert rows[0]["wind_speed"] == "n/a" and rows[0]["turbine_id"] is None


def test_repeated_rows_stay_repeated(spark):
    raw = builders.raw(spark, ODD_ROWS)
    typed = pipeline.cleanse(raw).filter("wind_direction = -30").collect()
    assert len(typed) == 2


def test_lenient_cast_keeps_every_row(spark):
    raw = builders.raw(spark, ODD_ROWS)
    assert casting.add_typed(raw).count() == len(ODD_ROWS)


def test_field_audit_adds_up(spark):
    raw = builders.raw(spark, ODD_ROWS)
    for r in casting.field_audit(raw).collect():
        assert r["nulls"] + r["invalid"] + r["valid"] == len(ODD_ROWS)
