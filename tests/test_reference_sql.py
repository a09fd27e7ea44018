"""Jobs against their reference SQL on DuckDB, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from windward.plans import incremental, jobs, reference_sql

CASES = [
    (jobs.cleansed_readings, reference_sql.CLEANSED_READINGS_SQL),
    (jobs.cast_quarantined_readings, reference_sql.CAST_QUARANTINE_SQL),
    (jobs.typed_landed_readings, reference_sql.LENIENT_CAST_SQL),
    (jobs.validated_readings, reference_sql.VALIDATED_READINGS_SQL),
    (jobs.in_bounds_readings, reference_sql.BOUNDS_FILTER_SQL),
    (jobs.bounds_dropped_rows, reference_sql.DROPPED_ROWS_SQL),
    (jobs.deduplicated_readings, reference_sql.DEDUPE_BY_KEY_SQL),
    (jobs.rule_quarantined_readings, reference_sql.RULE_QUARANTINE_SQL),
    (jobs.scored_cleansed_readings, reference_sql.ZSCORE_ANOMALIES_SQL),
    (jobs.bounds_first_validated_readings, reference_sql.BOUNDS_FIRST_VALIDATED_SQL),
    (jobs.repeated_reading_keys, reference_sql.DUPLICATE_KEYS_SQL),
    (jobs.daily_summary, reference_sql.DAILY_SUMMARY_SQL),
    (jobs.hourly_summary, reference_sql.HOURLY_SUMMARY_SQL),
    (jobs.weekly_summary, reference_sql.WEEKLY_SUMMARY_SQL),
    (jobs.anomaly_report, reference_sql.ANOMALY_REPORT_SQL),
    (jobs.anomaly_day_context, reference_sql.ANOMALY_DAY_CONTEXT_SQL),
    (jobs.anomaly_extremes, reference_sql.TOP_ANOMALIES_SQL),
    (jobs.anomaly_rates, reference_sql.ANOMALY_RATE_BY_TURBINE_SQL),
    (jobs.anomaly_stretches, reference_sql.ANOMALY_RUNS_SQL),
    (jobs.anomaly_neighbourhoods, reference_sql.ANOMALY_NEIGHBORS_SQL),
    (jobs.nonfinite_validated_readings, reference_sql.NONFINITE_READINGS_SQL),
    (jobs.turbine_profiles, reference_sql.TURBINE_PROFILE_SQL),
    (jobs.fleet_daily_totals, reference_sql.FLEET_DAILY_TOTALS_SQL),
    (jobs.site_daily_summary, reference_sql.SITE_DAILY_SUMMARY_SQL),
    (jobs.capacity_factor_daily, reference_sql.CAPACITY_FACTOR_DAILY_SQL),
    (jobs.turbine_day_completeness, reference_sql.TURBINE_DAY_COMPLETENESS_SQL),
    (jobs.missing_daily_files, reference_sql.MISSING_FILES_SQL),
    (jobs.reading_gaps, reference_sql.READING_GAPS_SQL),
    (jobs.stuck_sensor_runs, reference_sql.STUCK_SENSOR_RUNS_SQL),
    (jobs.power_curve_bins, reference_sql.POWER_CURVE_BINS_SQL),
    (jobs.wind_direction_rose, reference_sql.WIND_DIRECTION_ROSE_SQL),
    (jobs.orphan_readings, reference_sql.ORPHAN_READINGS_SQL),
    (jobs.daily_summary_delta, reference_sql.DAILY_SUMMARY_DELTA_SQL),
    (jobs.turbine_quality_scorecard, reference_sql.TURBINE_QUALITY_SCORECARD_SQL),
    (jobs.expectation_metrics, reference_sql.EXPECTATION_METRICS_SQL),
    (jobs.column_null_audit, reference_sql.COLUMN_NULL_AUDIT_SQL),
    (jobs.stage_counts, reference_sql.STAGE_COUNTS_SQL),
    (jobs.quarantine_reason_counts, reference_sql.QUARANTINE_REASON_COUNTS_SQL),
    (jobs.ingest_run_quality, reference_sql.INGEST_RUN_QUALITY_SQL),
    (jobs.file_reconciliation, reference_sql.FILE_RECONCILIATION_SQL),
    (jobs.late_files, reference_sql.LATE_FILES_SQL),
    (jobs.late_arrivals, reference_sql.LATE_ARRIVALS_SQL),
    (jobs.clock_faults, reference_sql.CLOCK_FAULTS_SQL),
    (jobs.header_drift_check, reference_sql.HEADER_DRIFT_CHECK_SQL),
    (jobs.csv_bad_lines, reference_sql.CSV_BAD_LINES_SQL),
    (jobs.csv_batch_scan, reference_sql.CSV_BATCH_SCAN_SQL),
    (incremental.refreshed_changed_days, reference_sql.REFRESH_CHANGED_DAYS_SQL),
    (incremental.flag_changes_after_new_files, reference_sql.FLAG_CHANGES_AFTER_LATE_DATA_SQL),
    (jobs.resend_rate_daily, reference_sql.RESEND_RATE_DAILY_SQL),
    (jobs.typed_readings, reference_sql.TYPED_PROJECTION_SQL),
    (jobs.key_copy_counts, reference_sql.DUPLICATE_COUNT_SQL),
    (jobs.rejected_files_by_run, reference_sql.REJECTED_FILES_BY_RUN_SQL),
    (jobs.turbine_day_resends, reference_sql.TURBINE_DAY_RESENDS_SQL),
    (jobs.daily_summary_by_rules, reference_sql.DAILY_SUMMARY_BY_RULES_SQL),
    (jobs.energy_availability_daily, reference_sql.ENERGY_AVAILABILITY_DAILY_SQL),
    (jobs.quarantine_repeat_offenders, reference_sql.QUARANTINE_REPEAT_OFFENDERS_SQL),
    (jobs.ten_minute_series, reference_sql.TEN_MINUTE_SERIES_SQL),
    (jobs.summary_versions, reference_sql.SUMMARY_VERSIONS_SQL),
    (jobs.power_curve_shortfalls, reference_sql.POWER_CURVE_SHORTFALLS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)
