"""Power anomalies: z-scores against each turbine-day, and reports built on them.

The baseline is one turbine on one UTC day.  A group's measures are aggregated,
partially on each map task, and joined back to its rows, so that no task has to
hold a whole turbine-day however many readings it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windward.functions.parsing import is_finite, utc_date
from windward.sources import storage

DAY_KEY = ("turbine_id", "date")


def with_day(df: DataFrame, ts: str = "timestamp", name: str = "date") -> DataFrame:
    """Add the UTC date of the reading as a named column.

    Windows and groupings then key on a plain column, which lets Spark share
    one exchange between them.
    """
    return df if name in df.columns else df.withColumn(name, utc_date(ts))


def with_group_measures(df: DataFrame, by: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Add each group's aggregates to its rows.

    The small table of aggregates is joined back by Spark's size-checked choice;
    where it has to shuffle, adaptive execution splits a large group's rows.
    Rows with a NULL in ``by`` belong to no group and are left out.
    """
    grouped = df.groupBy(*by).agg(*[m.alias(name) for name, m in measures.items()])
    return df.join(grouped, list(by)).select(*df.columns, *measures)


def score(
    df: DataFrame,
    value: str = "power_output",
    by: Sequence[str] = DAY_KEY,
    threshold: float = 2.0,
    keep_baseline: bool = False,
) -> DataFrame:
    """Add ``deviation_sigmas`` and ``is_anomaly`` against each group.

    ``deviation_sigmas = (value - mean) / sample stddev`` over the group, the
    scored row included.  It is NULL for a one-row group or a zero deviation
    (``try_divide``), and ``is_anomaly`` is then false.  Spark orders NaN above
    every number, so a NaN or infinite value makes its group's scores NaN and
    flagged.
    With ``keep_baseline`` the group mean is kept as ``baseline_mean``.
    """
    x = F.col(value)
    out = with_group_measures(df, by, {"baseline_mean": F.avg(x), "_sd": F.stddev_samp(x)})
    z = F.try_divide(x - F.col("baseline_mean"), F.col("_sd"))
    out = out.withColumn("deviation_sigmas", z).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("deviation_sigmas")) > F.lit(threshold), F.lit(False))
    )
    out = out.drop("_sd")
    return out if keep_baseline else out.drop("baseline_mean")


def report(validated: DataFrame, by: Sequence[str] = DAY_KEY) -> DataFrame:
    """Anomalous validated readings with the day's count and the baseline used.

    ``validated`` must carry ``date`` and ``baseline_mean`` (the mean that
    produced the score).  ``observations`` counts the day's validated rows.
    """
    return (
        with_group_measures(validated, by, {"observations": F.count(F.lit(1))})
        .filter(F.col("is_anomaly"))
        .select(
            "timestamp",
            "turbine_id",
            "wind_speed",
            "wind_direction",
            "power_output",
            "date",
            "deviation_sigmas",
            F.col("observations").cast("long").alias("observations"),
            F.col("baseline_mean").alias("mean_power_output"),
        )
    )


def day_context(anomalies: DataFrame, summary: DataFrame) -> DataFrame:
    """Each anomaly joined to its turbine's summary row for the same day.

    Many-to-one on ``(turbine_id, date)``; the summary has one row per key.
    """
    s = summary.select(
        "turbine_id", "date", "min_power_output", "max_power_output", "avg_power_output", "reading_count"
    )
    return anomalies.join(s, ["turbine_id", "date"], "inner").select(
        "timestamp",
        "turbine_id",
        "date",
        "power_output",
        "deviation_sigmas",
        "mean_power_output",
        "min_power_output",
        "max_power_output",
        "avg_power_output",
        "reading_count",
    )


def most_extreme(validated: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` anomalies with the largest ``|deviation_sigmas|``, ties at the cut kept.

    Candidates are anomalies with a finite score.  The cut is the k-th largest
    absolute score, found by a distributed top-k (each task keeps k rows).
    At most k distinct scores lie at or above the cut, so ranks are computed
    on that bounded set and broadcast back.  The candidates feed three
    branches and are checkpointed once.
    """
    cand = storage.materialize(
        validated.filter(F.col("is_anomaly") & is_finite("deviation_sigmas")).select(
            "timestamp", "turbine_id", "power_output", "deviation_sigmas", F.abs("deviation_sigmas").alias("_abs")
        )
    )
    cut = cand.select("_abs").orderBy(F.col("_abs").desc()).limit(k).agg(F.min("_abs").alias("_cut"))
    kept = cand.join(F.broadcast(cut), F.col("_abs") >= F.col("_cut"), "inner").drop("_cut")
    levels = kept.groupBy("_abs").agg(F.count(F.lit(1)).alias("_n"))
    # At most k distinct levels exist, so this one-partition window is bounded.
    greater = Window.orderBy(F.col("_abs").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.withColumn("rank", (F.coalesce(F.sum("_n").over(greater), F.lit(0)) + 1).cast("int"))
    return kept.join(F.broadcast(ranks.select("_abs", "rank")), "_abs", "inner").select(
        "timestamp", "turbine_id", "power_output", "deviation_sigmas", "rank"
    )


def nonfinite_with_day_flags(validated: DataFrame, by: Sequence[str] = DAY_KEY) -> DataFrame:
    """Validated rows with NaN or infinite speed or power, with their day's flag counts."""
    measures = {"day_rows": F.count(F.lit(1)), "day_flagged_rows": F.count_if(F.col("is_anomaly"))}
    return (
        with_group_measures(validated, by, measures)
        .filter(~is_finite("wind_speed") | ~is_finite("power_output"))
        .select(
            "timestamp",
            "turbine_id",
            "wind_speed",
            "power_output",
            F.col("day_flagged_rows").cast("long"),
            F.col("day_rows").cast("long"),
        )
    )
