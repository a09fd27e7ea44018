"""Approximate aggregates with bounded error and bounded state.

Both are mergeable sketches (a quantile summary and HyperLogLog++), so Spark
aggregates them partially on the map side and no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.functions.parsing import utc_date


def power_quantiles(validated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of power per turbine-day.

    ``percentile_approx`` returns a value present in the group whose rank is
    within ``readings / accuracy`` of the exact one.  NaN rows are left out.
    """
    rows = validated.filter(~F.isnan("power_output"))
    q = F.percentile_approx("power_output", [0.5, 0.95], accuracy)
    return (
        rows.groupBy("turbine_id", "date")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "turbine_id",
            "date",
            "readings",
            F.col("_q").getItem(0).alias("p50_power"),
            F.col("_q").getItem(1).alias("p95_power"),
        )
    )


def distinct_keys(cleansed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows, and estimated distinct reading keys and turbines, per UTC reading day."""
    return cleansed.groupBy(utc_date("timestamp").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("timestamp", "turbine_id"), rsd).cast("double").alias("approx_keys"),
        F.approx_count_distinct("turbine_id", rsd).cast("double").alias("approx_turbines"),
    )
