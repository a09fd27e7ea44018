"""Joining readings with the turbine registry.

The registry has one row per turbine, so it grows with the fleet, not with the
readings.  Joins against it are left to Spark's size-checked strategy choice:
a broadcast when the registry's measured size is under the broadcast
threshold, a sort-merge join otherwise (with adaptive skew splitting for a busy
turbine).  No join forces a broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.functions.parsing import is_finite, utc_date
from windward.operators.anomalies import with_group_measures
from windward.operators.summaries import turbine_totals


def _registry(registry: DataFrame, *cols: str) -> DataFrame:
    return registry.select(F.col("turbine_id").alias("_reg_id"), *cols)


def in_service(day: Column) -> Column:
    """A turbine is in service from its commissioning day until the day before decommissioning."""
    return (F.col("commissioned_on") <= day) & (
        F.col("decommissioned_on").isNull() | (F.col("decommissioned_on") > day)
    )


def service_days(registry: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per registry turbine and each in-service date within ``[start, end]``.

    Each turbine row generates its own dates (at most the span's length), so
    no join with a calendar is needed.
    """
    lo = F.greatest(F.col("commissioned_on"), F.lit(start))
    hi = F.least(F.lit(end), F.date_sub(F.col("decommissioned_on"), 1))
    hi = F.coalesce(hi, F.lit(end))
    return registry.withColumn("date", F.explode(F.when(lo <= hi, F.sequence(lo, hi))))


def profile(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Per reporting turbine over the span, with registry attributes (NULL when unknown)."""
    totals = turbine_totals(facts)
    reg = _registry(registry, "site_code", "model", "rated_power_kw")
    return totals.join(reg, totals["turbine_id"] == reg["_reg_id"], "left").select(
        "turbine_id",
        "site_code",
        "model",
        "rated_power_kw",
        "first_reading",
        "last_reading",
        "days_reported",
        "readings",
        "anomalies",
        "avg_power_output",
    )


def capacity_factors(summary: DataFrame, registry: DataFrame) -> DataFrame:
    """Mean daily power as a share of rated power, for turbines the registry knows."""
    reg = _registry(registry, "site_code", "rated_power_kw")
    return summary.join(reg, summary["turbine_id"] == reg["_reg_id"], "inner").select(
        "turbine_id",
        "date",
        "site_code",
        "avg_power_output",
        "rated_power_kw",
        F.try_divide(F.col("avg_power_output"), F.col("rated_power_kw")).alias("capacity_factor"),
    )


def completeness(registry: DataFrame, summary: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Validated readings against the nominal number, per turbine and in-service day."""
    days = service_days(registry, start, end).select(
        "turbine_id",
        "date",
        F.floor(F.try_divide(F.lit(86400), F.col("report_interval_s"))).cast("long").alias("expected_readings"),
    )
    counts = summary.select(F.col("turbine_id").cast("long").alias("turbine_id"), "date", "reading_count")
    return (
        days.join(counts, ["turbine_id", "date"], "left")
        .withColumn("reading_count", F.coalesce(F.col("reading_count"), F.lit(0)).cast("long"))
        .withColumn("completeness", F.try_divide(F.col("reading_count"), F.col("expected_readings")))
        .select("turbine_id", "date", "expected_readings", "reading_count", "completeness")
    )


def energy_availability(validated: DataFrame, registry: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Energy produced and lost to silence, per turbine and in-service day.

    A reading stands for one nominal interval.  In the time that no reading
    covers, a turbine is taken to have missed the mean load that its site's
    reporting turbines had that day; without any, the loss is unknown (NULL).
    Readings without finite power are left out, and so are turbines whose rated
    power or interval is not positive and finite.  ``validated`` must carry ``date``.
    """
    usable = registry.filter((F.col("rated_power_kw") > 0) & is_finite("rated_power_kw") & (F.col("report_interval_s") > 0))
    days = service_days(usable, start, end).select("turbine_id", "date", "site_code", "rated_power_kw", "report_interval_s")
    power = (
        validated.filter(is_finite("power_output"))
        .groupBy(F.col("turbine_id").cast("long").alias("turbine_id"), "date")
        .agg(F.sum("power_output").alias("power"), F.count(F.lit(1)).alias("readings"))
    )
    load = F.avg(F.col("power") / F.col("readings") / F.col("rated_power_kw"))
    loaded = with_group_measures(days.join(power, ["turbine_id", "date"], "left"), ["site_code", "date"], {"site_load": load})
    silent = F.greatest(86400 - F.coalesce("readings", F.lit(0)) * F.col("report_interval_s"), F.lit(0)).cast("long")
    lost = F.col("silent_seconds") / 3600 * F.col("rated_power_kw") * F.col("site_load")
    return (
        loaded.withColumn("produced_kwh", F.coalesce(F.col("power") * F.col("report_interval_s") / 3600, F.lit(0.0)))
        .withColumn("silent_seconds", silent)
        .withColumn("lost_kwh", F.when(F.col("silent_seconds") == 0, 0.0).otherwise(lost))
        .withColumn("availability", F.try_divide("produced_kwh", F.col("produced_kwh") + F.col("lost_kwh")))
        .select("turbine_id", "date", "produced_kwh", "silent_seconds", "site_load", "lost_kwh", "availability")
    )


def orphans(cleansed: DataFrame, registry: DataFrame) -> DataFrame:
    """Cleansed rows of unknown turbines or of turbines out of service that day."""
    reg = _registry(registry, "commissioned_on", "decommissioned_on")
    day = utc_date("timestamp")
    reason = (
        F.when(F.col("_reg_id").isNull(), F.lit("unknown_turbine"))
        .when(~in_service(day), F.lit("out_of_service"))
    )
    return (
        cleansed.join(reg, cleansed["turbine_id"] == reg["_reg_id"], "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*cleansed.columns, "reason")
    )


def power_curve(validated: DataFrame, registry: DataFrame) -> DataFrame:
    """Mean power and load per normalised model name and 1 m/s wind-speed bin."""
    reg = _registry(registry, "model", "rated_power_kw")
    rows = validated.filter(is_finite("wind_speed") & is_finite("power_output"))
    return (
        rows.join(reg, rows["turbine_id"] == reg["_reg_id"], "inner")
        .groupBy(
            F.lower(F.btrim("model")).alias("model_key"),
            F.floor("wind_speed").try_cast("int").alias("speed_bin"),
        )
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("power_output").alias("avg_power_output"),
            F.avg(F.try_divide(F.col("power_output"), F.col("rated_power_kw"))).alias("avg_load"),
        )
    )


def direction_rose(validated: DataFrame, registry: DataFrame, sector_deg: int = 30) -> DataFrame:
    """Readings and mean wind speed per wind farm and direction sector (360 joins sector 0)."""
    reg = _registry(registry, "site_code")
    sectors = 360 // sector_deg
    return (
        validated.join(reg, validated["turbine_id"] == reg["_reg_id"], "inner")
        .groupBy(
            "site_code",
            F.pmod(F.floor(F.col("wind_direction") / sector_deg), F.lit(sectors)).cast("int").alias("sector"),
        )
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("wind_speed").alias("avg_wind_speed"))
    )


def missing_files(registry: DataFrame, manifest: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Expected daily files (site, data group, day with an in-service turbine) that never landed."""
    expected = (
        service_days(registry, start, end)
        .groupBy("site_code", "data_group", F.col("date").alias("file_date"))
        .agg(F.count(F.lit(1)).alias("turbines_expected"))
    )
    landed = manifest.select("site_code", "data_group", "file_date")
    return expected.join(landed, ["site_code", "data_group", "file_date"], "left_anti")


def curve_shortfalls(
    validated: DataFrame, registry: DataFrame, share: float = 0.5, min_readings: int = 30, min_load: float = 0.1
) -> DataFrame:
    """Readings producing less than ``share`` of their model's empirical power at that wind speed.

    The expected power is the mean of the reading's model and 1 m/s speed
    bin (as in :func:`power_curve`).  Only bins with at least
    ``min_readings`` readings and a mean load of at least ``min_load`` are
    judged, so thin or near-idle bins flag nothing.  The curve has one row
    per model and speed bin, so it is small; it is joined back by Spark's
    size-checked choice.
    """
    reg = _registry(registry, "model", "rated_power_kw")
    rows = (
        validated.filter(is_finite("wind_speed") & is_finite("power_output"))
        .join(reg, validated["turbine_id"] == reg["_reg_id"], "inner")
        .withColumns(
            {
                "model_key": F.lower(F.btrim("model")),
                "speed_bin": F.floor("wind_speed").try_cast("int"),
            }
        )
    )
    curve = power_curve(validated, registry).filter(
        (F.col("readings") >= min_readings) & (F.col("avg_load") >= min_load)
    )
    judged = rows.join(
        curve.select("model_key", "speed_bin", F.col("avg_power_output").alias("expected_power")),
        ["model_key", "speed_bin"],
        "inner",
    ).withColumn("power_ratio", F.try_divide(F.col("power_output"), F.col("expected_power")))
    return judged.filter(F.col("power_ratio") < share).select(
        "timestamp", "turbine_id", "model_key", "speed_bin", "wind_speed", "power_output", "expected_power", "power_ratio"
    )
