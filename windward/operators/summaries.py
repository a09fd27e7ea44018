"""Period summaries of validated readings, and roll-ups built from them.

The daily summary is one aggregation keyed by turbine and UTC day.  Coarser
roll-ups (fleet, site, turbine) start from per-turbine-day partial results,
so each is a second, small aggregation rather than a new pass over readings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windward.functions.parsing import utc_date, utc_hour, week_start

# The measures of a period summary, in output order.
def summary_aggs() -> list[Column]:
    return [
        F.min("power_output").alias("min_power_output"),
        F.max("power_output").alias("max_power_output"),
        F.avg("power_output").alias("avg_power_output"),
        F.avg("wind_speed").alias("avg_wind_speed"),
        F.avg("wind_direction").alias("avg_wind_direction"),
        F.count(F.lit(1)).cast("long").alias("reading_count"),
    ]


GRAINS = {
    "day": ("date", lambda ts: utc_date(ts)),
    "hour": ("hour", lambda ts: utc_hour(ts)),
    "week": ("week_start", lambda ts: week_start(utc_date(ts))),
}


def summarize(
    df: DataFrame,
    grain: str = "day",
    entity: str = "turbine_id",
    ts: str = "timestamp",
    more: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per entity and UTC period: power min, max and mean, mean speed and direction, count.

    Direction is a plain arithmetic mean (350 and 10 give 180).  Spark orders
    NaN above every number, so NaN is the maximum and makes the means NaN.
    A period with no row has no output row.  ``more`` names further aggregates,
    which follow the standard ones.
    """
    try:
        name, bucket = GRAINS[grain]
    except KeyError as exc:
        raise ValueError(f"unknown grain {grain!r}; use one of {sorted(GRAINS)}") from exc
    period = F.col(name) if name in df.columns else bucket(F.col(ts))
    return df.groupBy(entity, period.alias(name)).agg(*summary_aggs(), *[a.alias(n) for n, a in (more or {}).items()])


def day_facts(validated: DataFrame) -> DataFrame:
    """Per turbine-day partial results that coarser roll-ups combine.

    ``validated`` must carry ``date``.  Keyed like the scoring window, so on a
    validated frame this aggregation needs no exchange of its own.
    """
    return validated.groupBy("turbine_id", "date").agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.count_if(F.col("is_anomaly")).cast("long").alias("anomalies"),
        F.sum("power_output").alias("sum_power"),
        F.max("power_output").alias("max_power"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
    )


def fleet_totals(facts: DataFrame) -> DataFrame:
    """Per UTC day across the fleet: turbines reporting, readings, anomalies, power."""
    return facts.groupBy("date").agg(
        F.count(F.lit(1)).cast("long").alias("turbines_reporting"),
        F.sum("readings").cast("long").alias("readings"),
        F.sum("anomalies").cast("long").alias("anomalies"),
        (F.sum("sum_power") / F.sum("readings")).alias("avg_power_output"),
        F.max("max_power").alias("max_power_output"),
    )


def site_totals(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Per wind farm and UTC day, over turbines the registry knows."""
    reg = registry.select(F.col("turbine_id").alias("_tid"), "site_code", "rated_power_kw")
    joined = facts.join(reg, facts["turbine_id"] == reg["_tid"], "inner")
    return joined.groupBy("site_code", "date").agg(
        F.count(F.lit(1)).cast("long").alias("turbines_reporting"),
        F.sum("readings").cast("long").alias("readings"),
        F.sum("anomalies").cast("long").alias("anomalies"),
        (F.sum("sum_power") / F.sum("readings")).alias("avg_power_output"),
        F.sum("rated_power_kw").alias("reporting_rated_kw"),
    )


def turbine_totals(facts: DataFrame) -> DataFrame:
    """Per turbine over the whole span, from its turbine-day results."""
    return facts.groupBy("turbine_id").agg(
        F.min("first_reading").alias("first_reading"),
        F.max("last_reading").alias("last_reading"),
        F.count(F.lit(1)).cast("long").alias("days_reported"),
        F.sum("readings").cast("long").alias("readings"),
        F.sum("anomalies").cast("long").alias("anomalies"),
        (F.sum("sum_power") / F.sum("readings")).alias("avg_power_output"),
        F.count_if(F.col("anomalies") > 0).cast("long").alias("flagged_days"),
    )


def previous_day_delta(summary: DataFrame) -> DataFrame:
    """Each turbine-day summary against the turbine's previous summarized day.

    The window is keyed by turbine over summary rows, of which a turbine has
    one per reporting day, so its size is bounded by the calendar.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("turbine_id").orderBy("date")
    return summary.select(
        "turbine_id",
        "date",
        "avg_power_output",
        F.lag("date").over(w).alias("prev_date"),
        (F.col("avg_power_output") - F.lag("avg_power_output").over(w)).alias("avg_power_change"),
        (F.col("reading_count") - F.lag("reading_count").over(w)).cast("long").alias("reading_count_change"),
    )


def versions(validated: DataFrame) -> DataFrame:
    """Every version of each turbine-day's summary, with the time it was valid.

    A validated reading keeps its measures when later rows arrive, so the summary after
    a run covers the readings ingested up to it.  Readings are reduced by run first; a
    version then sums up the runs so far.  ``valid_to`` is NULL for the latest version.
    """
    measures = {"power": "power_output", "speed": "wind_speed", "direction": "wind_direction"}
    runs = validated.groupBy("turbine_id", "date", F.col("_ingested_at").alias("valid_from")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("power_output").alias("least"),
        F.max("power_output").alias("most"),
        *[F.sum(F.col(c).cast("double")).alias(name) for name, c in measures.items()],
    )
    order = Window.partitionBy("turbine_id", "date").orderBy("valid_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count = F.sum("n").over(so_far)
    return runs.select(
        "turbine_id",
        "date",
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        F.min("least").over(so_far).alias("min_power_output"),
        F.max("most").over(so_far).alias("max_power_output"),
        *[(F.sum(name).over(so_far) / count).alias(f"avg_{c}") for name, c in measures.items()],
        count.alias("reading_count"),
    )
