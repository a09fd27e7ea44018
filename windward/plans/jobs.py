"""Jobs over a folder of stored tables.

Each job takes a Spark session and the folder holding the workspace tables
(``landed_readings``, ``landing_lines``, ``landing_files``, ``turbines``, each
``<name>.parquet``) and returns a DataFrame; the caller decides where the result
goes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windward.functions.rules import all_hold, bounds
from windward.operators import (
    anomalies,
    casting,
    duplicates,
    expectations,
    quality,
    registry,
    sequences,
    sketches,
    summaries,
)
from windward.plans import pipeline
from windward.schema import CLEANSED_COLUMNS
from windward.sources import landing, tables

#: First and last day that the turbines report for, whether or not files landed.
REPORTED = (dt.date(2026, 3, 1), dt.date(2026, 3, 28))

#: Rules that keep one non-finite reading from spoiling a whole day's means.
FINITE = {
    "finite_wind_speed": "NOT isnan(wind_speed) AND abs(wind_speed) < double('infinity')",
    "finite_power_output": "NOT isnan(power_output) AND abs(power_output) < double('infinity')",
}
#: Measures that a day's summary can have beside the standard ones.
PEAK_AND_ANOMALIES = {"max_wind_speed": "max(wind_speed)", "anomalies": "count_if(is_anomaly)"}


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.landed_readings(spark, tables_dir)


def _cleansed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.cleanse(_raw(spark, tables_dir))


def _scored(spark: SparkSession, tables_dir: str, bounds_first: bool = False) -> DataFrame:
    return pipeline.scored(_cleansed(spark, tables_dir), bounds_first)


# --- typing and splitting -------------------------------------------------


def cleansed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose five fields all convert, typed, with lineage."""
    return _cleansed(spark, tables_dir)


def cast_quarantined_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with a non-blank field that fails to convert, as text, with reasons."""
    return pipeline.cast_quarantine(_raw(spark, tables_dir))


def typed_landed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with a converted column beside each field."""
    typed = casting.add_typed(_raw(spark, tables_dir))
    names = ["timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output"]
    return typed.select(*names, *[casting.typed_name(n) for n in names], "_ingested_at", "_source_file")


def typed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with typed values under the original names, NULL where conversion fails."""
    return casting.project_typed(casting.add_typed(_raw(spark, tables_dir)))


# --- validation -------------------------------------------------------------


def validated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, scored, then bounds-checked readings."""
    return pipeline.public(_scored(spark, tables_dir))


def bounds_first_validated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated readings with the bounds applied before deduplication and scoring."""
    return pipeline.public(_scored(spark, tables_dir, bounds_first=True))


def rule_quarantined_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed rows out of bounds or sharing their key, with reasons."""
    return pipeline.rule_quarantine(_cleansed(spark, tables_dir))


def in_bounds_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed rows within the physical bounds, copies kept."""
    return pipeline.within_bounds(_cleansed(spark, tables_dir))


def bounds_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleansed rows the bounds filter removes."""
    return pipeline.out_of_bounds(_cleansed(spark, tables_dir)).distinct()


def deduplicated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleansed reading per key, chosen repeatably."""
    return pipeline.survivors(_cleansed(spark, tables_dir)).select(*CLEANSED_COLUMNS)


def key_copy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleansed row with the number of cleansed rows sharing its reading key."""
    return duplicates.with_key_count(_cleansed(spark, tables_dir), ("timestamp", "turbine_id"), "copies").select(
        *CLEANSED_COLUMNS, "copies"
    )


def repeated_reading_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys sent more than once, with copies, payloads, files and ingestion span."""
    return duplicates.repeated_keys(_cleansed(spark, tables_dir))


def scored_cleansed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleansed row scored against its turbine-day, nothing dropped."""
    scored = anomalies.score(anomalies.with_day(_cleansed(spark, tables_dir)))
    return scored.select(*CLEANSED_COLUMNS, "deviation_sigmas", "is_anomaly")


# --- summaries ----------------------------------------------------------------


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine and UTC day over validated readings."""
    return pipeline.daily_summary(_scored(spark, tables_dir))


def daily_summary_by_rules(
    spark: SparkSession,
    tables_dir: str,
    rules: Mapping[str, str] = FINITE,
    measures: Mapping[str, str] = PEAK_AND_ANOMALIES,
) -> DataFrame:
    """The daily summary with the caller's own rules and measures, as SQL by name, beside the standard ones.

    All rules are applied first, so that rows which break one affect no score.
    """
    every_rule = [*bounds(), *expectations.as_rules(rules)]
    validated = pipeline.scored(_cleansed(spark, tables_dir), bounds_first=True, rules=every_rule)
    return pipeline.daily_summary(validated, {name: F.expr(sql) for name, sql in measures.items()})


def hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine and UTC clock hour over validated readings."""
    return summaries.summarize(_scored(spark, tables_dir), "hour")


def weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine and UTC week starting Monday over validated readings."""
    return summaries.summarize(_scored(spark, tables_dir), "week")


# --- anomalies ----------------------------------------------------------------


def anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalous validated readings with the day's count and baseline mean."""
    return pipeline.anomaly_report(_scored(spark, tables_dir))


def anomaly_day_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each anomaly with its turbine's daily summary for the same day."""
    scored = _scored(spark, tables_dir)
    return anomalies.day_context(pipeline.anomaly_report(scored), pipeline.daily_summary(scored))


def anomaly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most extreme anomalies by |score|, ties at the cut kept, ranked."""
    return anomalies.most_extreme(_scored(spark, tables_dir), 100)


def anomaly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, anomalies, rate and flagged days per turbine."""
    totals = summaries.turbine_totals(summaries.day_facts(_scored(spark, tables_dir)))
    return totals.select(
        "turbine_id",
        "readings",
        "anomalies",
        (F.col("anomalies") / F.col("readings")).alias("anomaly_rate"),
        "flagged_days",
    )


def anomaly_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive anomalous readings per turbine."""
    return sequences.anomaly_runs(_scored(spark, tables_dir))


def anomaly_neighbourhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five readings before and after each anomaly of the same turbine."""
    return sequences.neighbours(_scored(spark, tables_dir), 5)


def nonfinite_validated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated readings with NaN or infinite speed or power, with their day's flag counts."""
    return anomalies.nonfinite_with_day_flags(_scored(spark, tables_dir))


# --- fleet and registry ------------------------------------------------------


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.turbines(spark, tables_dir)


def turbine_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting turbine: registry attributes, activity, anomalies and mean power."""
    facts = summaries.day_facts(_scored(spark, tables_dir))
    return registry.profile(facts, _registry(spark, tables_dir))


def fleet_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day across the fleet."""
    return summaries.fleet_totals(summaries.day_facts(_scored(spark, tables_dir)))


def site_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wind farm and UTC day, for turbines the registry knows."""
    facts = summaries.day_facts(_scored(spark, tables_dir))
    return summaries.site_totals(facts, _registry(spark, tables_dir))


def capacity_factor_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily power over rated power per turbine-day."""
    return registry.capacity_factors(daily_summary(spark, tables_dir), _registry(spark, tables_dir))


def turbine_day_completeness(spark: SparkSession, tables_dir: str, span: tuple[dt.date, dt.date] = REPORTED) -> DataFrame:
    """Validated readings against the nominal count per registry turbine and in-service day."""
    return registry.completeness(_registry(spark, tables_dir), daily_summary(spark, tables_dir), *span)


def energy_availability_daily(spark: SparkSession, tables_dir: str, span: tuple[dt.date, dt.date] = REPORTED) -> DataFrame:
    """Energy produced, energy lost while a turbine was silent, and the share delivered, per day."""
    return registry.energy_availability(_scored(spark, tables_dir), _registry(spark, tables_dir), *span)


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences longer than three nominal reporting intervals."""
    return sequences.gaps(_scored(spark, tables_dir), _registry(spark, tables_dir), 3.0)


def ten_minute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed and power of each turbine in ten-minute slots, gaps filled, over the reported days."""
    return sequences.regular_series(_scored(spark, tables_dir).filter(F.col("date").between(*REPORTED)))


def summary_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary as it stood after each ingestion run, with the time each version was valid."""
    return summaries.versions(_scored(spark, tables_dir))


def stuck_sensor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of six or more consecutive equal positive power values."""
    return sequences.stuck_runs(_scored(spark, tables_dir), 6)


def power_curve_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empirical power curve per model in 1 m/s bins."""
    return registry.power_curve(_scored(spark, tables_dir), _registry(spark, tables_dir))


def wind_direction_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and mean speed per wind farm and 30-degree sector."""
    return registry.direction_rose(_scored(spark, tables_dir), _registry(spark, tables_dir), 30)


def orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed readings of unknown or out-of-service turbines."""
    return registry.orphans(_cleansed(spark, tables_dir), _registry(spark, tables_dir))


def missing_daily_files(spark: SparkSession, tables_dir: str, span: tuple[dt.date, dt.date] = REPORTED) -> DataFrame:
    """Expected daily files that never landed."""
    manifest = tables.landing_files(spark, tables_dir)
    return registry.missing_files(_registry(spark, tables_dir), manifest, *span)


def daily_summary_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each turbine-day summary against the turbine's previous summarized day."""
    return summaries.previous_day_delta(daily_summary(spark, tables_dir))


# --- quality accounting --------------------------------------------------------


def turbine_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine: cleansed, duplicated, out-of-bounds, validated, anomalous rows, quarantine share.

    One pass: the dedupe aggregation also counts each key's copies and
    out-of-bounds copies, scoring runs on its survivors, and every number is
    summed per turbine-day and then per turbine.  A key's rows are all in the
    rule quarantine when it has several copies, else its out-of-bounds copy is.
    """
    scored = anomalies.score(pipeline.survivors(_cleansed(spark, tables_dir), with_copy_counts=True))
    ok = all_hold(bounds())
    copies = F.col("_copies")
    repeated = F.when(copies > 1, copies).otherwise(F.lit(0))
    quarantined = F.when(copies > 1, copies).otherwise(F.col("_out_of_bounds"))
    per_day = scored.groupBy("turbine_id", "date").agg(
        F.sum(copies).alias("cleansed_rows"),
        F.sum(repeated).alias("duplicate_rows"),
        F.sum("_out_of_bounds").alias("out_of_bounds_rows"),
        F.count_if(ok).alias("validated_rows"),
        F.count_if(ok & F.col("is_anomaly")).alias("anomalies"),
        F.sum(quarantined).alias("_quarantined"),
    )
    per_turbine = per_day.groupBy("turbine_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in (
            "cleansed_rows", "duplicate_rows", "out_of_bounds_rows", "validated_rows", "anomalies", "_quarantined",
        )]
    )
    return per_turbine.select(
        "turbine_id",
        "cleansed_rows",
        "duplicate_rows",
        "out_of_bounds_rows",
        "validated_rows",
        "anomalies",
        (F.col("_quarantined") / F.col("cleansed_rows")).alias("quarantine_share"),
    )


def expectation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing and failing rows per rule of the cast and bounds stages."""
    raw = _raw(spark, tables_dir)
    cast_stage = quality.rule_metrics(casting.add_typed(raw), "cleanse", quality.conversion_rules())
    survivors = pipeline.survivors(pipeline.cleanse(raw))
    bounds_stage = quality.rule_metrics(survivors, "bounds", bounds())
    return cast_stage.unionByName(bounds_stage)


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per stage, with the two accounting identities built in.

    Two passes over the landed rows: one counts the split outcomes, the other
    runs dedupe and scoring once and derives every later count from it.
    """
    raw = _raw(spark, tables_dir)
    split = quality.outcome_counts(raw)
    scored = anomalies.score(pipeline.survivors(pipeline.cleanse(raw), with_copy_counts=True))
    later = quality.scoring_counts(scored, bounds()).selectExpr(
        "stack(5, 'survivors', survivors, 'validated', validated, 'anomalies', anomalies, "
        "'rule_quarantine', rule_quarantine, 'summary_rows', summary_rows) AS (stage, rows)"
    )
    numbers = split.unionByName(later.select("stage", F.col("rows").cast("long").alias("rows")))
    v = {
        name: F.coalesce(F.sum(F.when(F.col("stage") == name, F.col("rows"))), F.lit(0))
        for name in (
            "raw", "cast_quarantine", "blank_only", "cleansed", "survivors", "validated",
            "rule_quarantine", "anomalies", "summary_rows",
        )
    }
    v["duplicates_collapsed"] = v["cleansed"] - v["survivors"]
    v["bounds_dropped"] = v["survivors"] - v["validated"]
    names = [
        "raw", "cast_quarantine", "blank_only", "cleansed", "duplicates_collapsed",
        "bounds_dropped", "validated", "rule_quarantine", "anomalies", "summary_rows",
    ]
    one_row = numbers.agg(*[v[n].alias(n) for n in names])
    stack = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {stack}) AS (stage, rows)")


def column_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank, malformed and convertible values per landed field."""
    return casting.field_audit(_raw(spark, tables_dir))


def _pooled_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    cast = pipeline.cast_quarantine(raw).select(
        F.lit("cast").alias("quarantine"), "validation_errors_summary", "_ingested_at", "_source_file"
    )
    rule = pipeline.rule_quarantine(pipeline.cleanse(raw)).select(
        F.lit("rule").alias("quarantine"), "validation_errors_summary", "_ingested_at", "_source_file"
    )
    return cast.unionByName(rule)


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per quarantine, single reason and UTC ingestion day."""
    return quality.reason_counts(_pooled_quarantine(spark, tables_dir))


def sampled_quarantine_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random sample of up to 50 quarantined rows per quarantine and leading reason."""
    return quality.review_sample(_pooled_quarantine(spark, tables_dir), 50)


def ingest_run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingestion run: files, rows and their outcome split."""
    return quality.run_quality(_raw(spark, tables_dir))


def file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest file against the rows ingested from it."""
    return quality.file_reconciliation(tables.landing_files(spark, tables_dir), _raw(spark, tables_dir))


def quarantine_repeat_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with far more unreadable rows than is usual at their site, and how often their sender did so."""
    return quality.quarantine_outliers(tables.landing_files(spark, tables_dir), _raw(spark, tables_dir))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed after the run due to ingest them, and by how many hours."""
    return quality.late_files(tables.landing_files(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed rows per reading date and days until ingestion."""
    return quality.arrival_lags(_cleansed(spark, tables_dir))


def clock_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed readings stamped after ingestion or over 30 days before it."""
    return quality.clock_faults(_cleansed(spark, tables_dir), 30)


# --- sketches --------------------------------------------------------------------


def approx_power_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of validated power per turbine-day."""
    return sketches.power_quantiles(_scored(spark, tables_dir))


def approx_distinct_keys_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reading keys and turbines per UTC day of cleansed readings."""
    return sketches.distinct_keys(_cleansed(spark, tables_dir))


# --- newly landed files --------------------------------------------------------------


def header_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each newly landed file's header against the pinned one: accepted, and why not."""
    return landing.header_status(landing.headers(tables.landing_lines(spark, tables_dir)))


def csv_batch_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every newly landed file read with its own header, values bound by name, as text."""
    lines = tables.landing_lines(spark, tables_dir)
    return landing.bind_by_name(lines, landing.headers(lines))


def csv_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of accepted new files whose field count differs from the header's."""
    return landing.bad_lines(tables.landing_lines(spark, tables_dir))


# --- further questions of the same data ------------------------------------------------


def resend_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC reading day: cleansed rows, distinct keys, resent rows and conflicting resends."""
    return duplicates.resend_rates(_cleansed(spark, tables_dir))


def power_curve_shortfalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated readings under half their model's empirical power at the same wind speed."""
    return registry.curve_shortfalls(_scored(spark, tables_dir), _registry(spark, tables_dir))


def rejected_files_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that the header check refused in each ingestion run, to watch header drift over time."""
    read = tables.read_table(spark, tables_dir, "file_headers")
    first_lines = read.select("file_path", F.lit(1).alias("line_no"), F.col("header").alias("line"))
    refused = landing.header_status(landing.headers(first_lines)).filter(~F.col("accepted"))
    return refused.join(read.select("file_path", "read_at", "data_lines"), "file_path").select(
        "read_at", "file_path", "header", "problem", "data_lines"
    )


def turbine_day_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of resent rows per turbine-day, by same or other file: a chatty logger or a retry storm."""
    return duplicates.day_resends(_cleansed(spark, tables_dir))
