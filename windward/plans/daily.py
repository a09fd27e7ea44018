"""The daily run: ingest new files, split them, refresh the derived tables.

::

    landing ─ ingest ─► raw ─ split ─► cleansed ─┬─► validated ─┬─► daily summary
                               └────► cast quarantine  │              └─► anomaly report
                                                       └─► rule quarantine

Ingest and split are triggered streams with their own checkpoints, so each
landed file and each raw row is taken exactly once.  The derived tables are
partitioned by date and refreshed incrementally: the turbine-days on which raw
batches not yet refreshed have rows are recomputed over all their cleansed rows, old
and new.  Only the partitions of those dates are rewritten, other turbines'
rows as they are stored.  Since no operator crosses a turbine-day, this equals a full
refresh over all history.  A run with no new files changes no table but the record
of runs (see :mod:`windward.plans.run_log`).
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.operators import anomalies
from windward.plans import incremental, pipeline, run_log
from windward.schema import CLEANSED_SCHEMA, READING_FIELDS, SUMMARY_COLUMNS
from windward.sources import storage
from windward.streaming import ingest as ingestion
from windward.streaming.ingest import Workspace

VALIDATED_TABLE = "validated"
RULE_QUARANTINE_TABLE = "rule_quarantine"
ANOMALY_TABLE = "anomaly_report"
SUMMARY_TABLE = "daily_summary"
PROGRESS_TABLE = "_refresh_progress"


def _with(schema: T.StructType, **more: T.DataType) -> T.StructType:
    return T.StructType([*schema.fields, *[T.StructField(name, kind) for name, kind in more.items()]])


_READING = T.StructType([f for f in CLEANSED_SCHEMA if f.name in READING_FIELDS])
_DATE, _NUMBER, _COUNT = T.DateType(), T.DoubleType(), T.LongType()

#: The derived tables and their columns, all partitioned by date.
DERIVED = {
    VALIDATED_TABLE: _with(CLEANSED_SCHEMA, deviation_sigmas=_NUMBER, is_anomaly=T.BooleanType(), mean_power_output=_NUMBER, date=_DATE),
    RULE_QUARANTINE_TABLE: _with(CLEANSED_SCHEMA, validation_errors_summary=T.StringType(), date=_DATE),
    ANOMALY_TABLE: _with(_READING, date=_DATE, deviation_sigmas=_NUMBER, observations=_COUNT, mean_power_output=_NUMBER),
    SUMMARY_TABLE: _with(
        T.StructType(), turbine_id=T.IntegerType(), date=_DATE, **{n: _COUNT if n == "reading_count" else _NUMBER for n in SUMMARY_COLUMNS}
    ),
}

PROGRESS_SCHEMA = T.StructType([T.StructField("refreshed_through", T.LongType())])


def _progress(spark: SparkSession, ws: Workspace) -> int | None:
    """The last raw batch whose rows are in the derived tables (None before the first refresh)."""
    done = storage.read_batches(spark, ws.path(PROGRESS_TABLE), PROGRESS_SCHEMA)
    row = done.agg(F.max("refreshed_through").alias("m")).first()
    return None if row["m"] is None else int(row["m"])


def _store(
    spark: SparkSession, ws: Workspace, name: str, rows: DataFrame, days: incremental.TouchedDays | None, grown: Counter
) -> DataFrame:
    """Replace the ``days`` (or all) of a derived table by ``rows``; returns these as stored."""
    path, stored = ws.path(name), derived_table(spark, ws, name)
    rows = rows.select(*stored.columns)
    if days is None:
        grown[name] += storage.overwrite_partitions(rows, path, ["date"])
        return derived_table(spark, ws, name)
    grown[name] -= days.dates.rows_of(stored).count()
    grown[name] += storage.replace_dates(days.others_of(stored).unionByName(rows), path, days.dates.frame)
    return days.rows_of(derived_table(spark, ws, name))


def refresh_days(spark: SparkSession, ws: Workspace, days: incremental.TouchedDays | None, grown: Counter) -> None:
    """Recompute the derived tables on some turbine-days, or from scratch, from the cleansed table.

    The validated table is written first and is the stored input of the summary and
    the anomaly report, so the scored rows are computed once.
    """
    cleansed = ingestion.cleansed_table(spark, ws)
    cleansed = cleansed if days is None else days.rows_of(cleansed)
    scored = pipeline.scored(cleansed).withColumnRenamed("baseline_mean", "mean_power_output")
    validated = _store(spark, ws, VALIDATED_TABLE, scored, days, grown)
    _store(spark, ws, SUMMARY_TABLE, pipeline.daily_summary(validated), days, grown)
    report = pipeline.anomaly_report(validated.withColumnRenamed("mean_power_output", "baseline_mean"))
    _store(spark, ws, ANOMALY_TABLE, report, days, grown)
    quarantine = anomalies.with_day(pipeline.rule_quarantine(cleansed.drop("date")))
    _store(spark, ws, RULE_QUARANTINE_TABLE, quarantine, days, grown)


def refresh(spark: SparkSession, ws: Workspace, grown: Counter | None = None) -> bool:
    """Bring the derived tables up to date with every raw batch; False when nothing was new."""
    done = _progress(spark, ws)
    latest = storage.latest_batch_id(spark, ws.raw)
    if latest is None or (done is not None and latest <= done):
        return False
    days = None
    if done is not None:
        raw = storage.read_batches(spark, ws.raw, storage.numbered(ingestion.RAW_SCHEMA))
        pending = raw.filter(F.col(storage.BATCH_COLUMN) > done).drop(storage.BATCH_COLUMN)
        days = incremental.TouchedDays(incremental.changed_days(pipeline.cleanse(pending)))
    if days is None or not days.frame.isEmpty():
        refresh_days(spark, ws, days, Counter() if grown is None else grown)
    marker = spark.createDataFrame([(latest,)], PROGRESS_SCHEMA)
    storage.publish_batch(marker, ws.path(PROGRESS_TABLE), storage.next_batch_id(spark, ws.path(PROGRESS_TABLE)))
    return True


def count_tables(spark: SparkSession, ws: Workspace) -> dict[str, int]:
    """The number of rows in every table of the workspace."""
    found = {
        "raw": ingestion.raw_table(spark, ws),
        "cleansed": ingestion.cleansed_table(spark, ws),
        "cast_quarantine": ingestion.cast_quarantine_table(spark, ws),
        "rejected_files": ingestion.rejected_files(spark, ws),
    }
    found |= {name: derived_table(spark, ws, name) for name in DERIVED}
    return {name: table.count() for name, table in found.items()}


def bring_up_to_date(spark: SparkSession, ws: Workspace, grown: Counter) -> None:
    """Split raw rows not yet split, and refresh the derived tables."""
    grown.update(ingestion.split(spark, ws))
    refresh(spark, ws, grown)


def run(spark: SparkSession, landing_dir: str | None, ws: Workspace, csv: bool = False) -> DataFrame:
    """One daily run; returns the refreshed daily summary.

    ``landing_dir`` holds line records, or the CSV files themselves with ``csv``;
    without it the run only processes raw rows stored by others.
    """
    with run_log.recorded(spark, ws, lambda: count_tables(spark, ws)) as grown:
        if landing_dir:
            ingestion.ingest(spark, landing_dir, ws, csv=csv, counts=grown)
        bring_up_to_date(spark, ws, grown)
    return daily_summary_table(spark, ws)


def derived_table(spark: SparkSession, ws: Workspace, name: str) -> DataFrame:
    """A derived table as stored; without rows before its first refresh."""
    return storage.read_sink(spark, ws.path(name), DERIVED[name])


def daily_summary_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    return derived_table(spark, ws, SUMMARY_TABLE)


def validated_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    return derived_table(spark, ws, VALIDATED_TABLE).select(*pipeline.VALIDATED_COLUMNS)


def scored_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The stored validated rows in the form the operators take (with ``date`` and ``baseline_mean``).

    Analytics (summaries, sequences, roll-ups, sketches) can start here
    instead of recomputing validation from the raw table.
    """
    return derived_table(spark, ws, VALIDATED_TABLE).withColumnRenamed("mean_power_output", "baseline_mean")


def anomaly_report_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The stored anomaly report."""
    return derived_table(spark, ws, ANOMALY_TABLE)
