"""Incremental refresh: recompute only the turbine-days that new rows touch.

No operator of the pipeline crosses a turbine-day: the dedupe key holds its
day, scoring and summaries are keyed by turbine-day.  So when new cleansed
rows arrive, only the turbine-days they fall in can change, and recomputing
those days over old and new rows together gives exactly the full refresh.
Late rows simply mark their own, earlier day as changed.

The set of changed turbine-days grows with the new data, not with history.
Old rows are restricted to it with a semi-join, and stored tables are
partitioned by date so that only the touched dates are read (dynamic
partition pruning) and rewritten (dynamic partition overwrite).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windward.operators import anomalies, summaries
from windward.plans import pipeline
from windward.sources import landing, storage, tables

DAY = ["turbine_id", "date"]


def landed_rows(spark: SparkSession, tables_dir: str, ingested_at: Column | None = None) -> DataFrame:
    """The raw rows an ingestion run takes from the newly landed files."""
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return landing.readings_from_lines(tables.landing_lines(spark, tables_dir), stamp)


def changed_days(new_cleansed: DataFrame) -> DataFrame:
    """Turbine-days holding at least one new cleansed row."""
    return anomalies.with_day(new_cleansed).select(*DAY).distinct()


def on_days(cleansed: DataFrame, days: DataFrame) -> DataFrame:
    """Cleansed rows (with ``date``) falling in the given turbine-days.

    Rows are first narrowed to the touched dates (a partition filter on a
    date-partitioned table, a row filter otherwise), so only those dates'
    rows reach the semi-join on turbine-day.
    """
    return on_dates(cleansed, days).join(days.select(*DAY), DAY, "left_semi")


class TouchedDates:
    """The dates some new rows fall on, used to read and rewrite only those dates.

    The set is bounded by the calendar (under 3.7 million days for four-digit
    years, a few megabytes), so it is broadcast; on a date-partitioned table
    Spark then reads only the partitions it names.  It is checkpointed, since
    the tables it is computed from change during a refresh.
    """

    def __init__(self, dates: DataFrame):
        self.frame = dates.select("date").distinct().checkpoint()

    def rows_of(self, table: DataFrame) -> DataFrame:
        # Spark prunes partitions by a joined set only if that set is filtered.
        dates = self.frame.filter(F.col("date") >= F.lit("0001-01-01").cast("date"))
        return anomalies.with_day(table).join(F.broadcast(dates), "date", "left_semi")


class TouchedDays:
    """Some turbine-days, for reading them or their dates' other rows from date-partitioned tables."""

    def __init__(self, days: DataFrame):
        self.frame = days.select(*DAY).distinct().checkpoint()
        self.dates = TouchedDates(self.frame)

    def rows_of(self, table: DataFrame) -> DataFrame:
        return self.dates.rows_of(table).join(self.frame, DAY, "left_semi")

    def others_of(self, table: DataFrame) -> DataFrame:
        """Rows of the same dates that fall in none of the turbine-days."""
        return self.dates.rows_of(table).join(self.frame, DAY, "left_anti")


def on_dates(table: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of a date-partitioned table on the given dates, reading only those partitions."""
    return TouchedDates(dates).rows_of(table)


def rescored_days(old_cleansed: DataFrame, new_cleansed: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Validated rows (internal form) of the changed turbine-days, over old and new rows."""
    days = days if days is not None else changed_days(new_cleansed)
    rows = on_days(old_cleansed, days).unionByName(anomalies.with_day(new_cleansed))
    return pipeline.scored(rows)


def changed_summaries(old_cleansed: DataFrame, new_cleansed: DataFrame) -> DataFrame:
    """Daily summary rows of the changed turbine-days, over old and new rows."""
    return pipeline.daily_summary(rescored_days(old_cleansed, new_cleansed))


def merge_by_key(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: a change replaces the stored row with its key, new keys are added.

    Other stored rows are kept as they are.  Merging the same changes again
    gives the same table.
    """
    kept = stored.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes.select(*stored.columns))


def replace_days(stored: DataFrame, recomputed: DataFrame, days: DataFrame) -> DataFrame:
    """Stored rows outside ``days``, plus ``recomputed`` rows for those days.

    ``stored`` and ``recomputed`` carry ``date``; rows of a changed day that
    are no longer produced disappear with it.
    """
    kept = stored.join(days, DAY, "left_anti")
    return kept.unionByName(recomputed.select(*stored.columns))


def flag_changes(old_cleansed: DataFrame, new_cleansed: DataFrame) -> DataFrame:
    """Readings validated before whose flag changes, or which stop being validated.

    Only changed turbine-days can differ, so both sides are computed on those
    days alone.
    """
    days = changed_days(new_cleansed)
    before = pipeline.scored(on_days(old_cleansed, days)).select(
        "timestamp",
        "turbine_id",
        F.col("deviation_sigmas").alias("before_deviation"),
        F.col("is_anomaly").alias("before_flag"),
    )
    after = rescored_days(old_cleansed, new_cleansed, days).select(
        "timestamp",
        "turbine_id",
        F.col("deviation_sigmas").alias("after_deviation"),
        F.col("is_anomaly").alias("after_flag"),
    )
    joined = before.join(after, ["timestamp", "turbine_id"], "left")
    differs = F.col("after_flag").isNull() | (F.col("after_flag") != F.col("before_flag"))
    return joined.filter(differs).select(
        "timestamp", "turbine_id", "before_deviation", "after_deviation", "before_flag", "after_flag"
    )


# --- jobs over a folder of stored tables -------------------------------------------


def _old_and_new_cleansed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    old = pipeline.cleanse(tables.landed_readings(spark, tables_dir))
    new = pipeline.cleanse(landed_rows(spark, tables_dir))
    return old, new


def refreshed_changed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summaries recomputed for the turbine-days that newly landed files touch."""
    old, new = _old_and_new_cleansed(spark, tables_dir)
    return changed_summaries(old, new)


def flag_changes_after_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated readings whose anomaly flag changes once the newly landed files are taken in."""
    old, new = _old_and_new_cleansed(spark, tables_dir)
    return flag_changes(old, new)


# --- stored tables, partitioned by date ----------------------------------------------


def upsert_table(spark: SparkSession, path: str, changes: DataFrame, keys: Sequence[str]) -> None:
    """Merge ``changes`` into the stored table at ``path`` by ``keys``, rewriting touched dates only.

    The table is partitioned by ``date`` and ``keys`` include it.  The merged
    rows of the touched dates are checkpointed before the overwrite, since
    they are computed from the partitions being replaced.
    """
    stored = spark.read.parquet(path)
    touched = on_dates(stored, changes)
    merged = merge_by_key(touched, changes.select(*stored.columns), keys).checkpoint()
    storage.overwrite_partitions(merged, path, ["date"])


def replace_days_in_table(spark: SparkSession, path: str, recomputed: DataFrame, days: DataFrame) -> None:
    """Replace the rows of ``days`` (turbine-days) in the stored table at ``path``.

    Only the dates of ``days`` are read and rewritten; other turbines' rows on
    those dates are carried over unchanged.
    """
    stored = spark.read.parquet(path)
    touched = on_dates(stored, days)
    merged = replace_days(touched, recomputed.select(*stored.columns), days).checkpoint()
    storage.overwrite_partitions(merged, path, ["date"])


def refresh_versions(spark: SparkSession, path: str, validated: DataFrame, days: DataFrame) -> None:
    """Bring the stored summary versions at ``path`` up to date on ``days`` (turbine-days).

    ``validated`` holds all readings.  Replaced versions are closed and new ones added;
    without a new reading nothing changes.
    """
    changes = summaries.versions(on_days(validated, days)).checkpoint()
    upsert_table(spark, path, changes, [*DAY, "valid_from"])
