"""Corrections of stored tables: files withdrawn, rows repaired, refused files taken in.

Each correction stores what it changes first, under a number of its own, then
recomputes the derived tables on the turbine-days it touches, and marks the number as
done last.  A correction that was cut short is finished by the next call, and a
repeated call with nothing new changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.functions.parsing import convert
from windward.operators import anomalies, casting
from windward.plans import daily, incremental, run_log
from windward.schema import CLEANSED_COLUMNS, LANDING_LINES_SCHEMA, READING_FIELDS, READING_TYPES
from windward.sources import landing, storage
from windward.streaming import ingest as ingestion
from windward.streaming.ingest import Workspace

#: Fields whose numbers may have been written with a decimal comma.
COMMA_FIELDS = ("wind_speed", "power_output")
#: White space, no-break spaces included, as a Java pattern.
_SPACE = r"[\s\x0B\x1C-\x1F\x85\p{Z}]"

REPLAYED_SCHEMA = T.StructType(
    [*ingestion.CLEANSED_TABLE_SCHEMA.fields, T.StructField("repaired_fields", T.StringType()), T.StructField("through", T.TimestampType())]
)


def _recorded(spark: SparkSession, ws: Workspace):
    return run_log.recorded(spark, ws, lambda: daily.count_tables(spark, ws))


def _steps(spark: SparkSession, table_dir: str, store_new: Callable[[], None]) -> Iterator[int]:
    """Numbers of corrections to carry through: one that was cut short, then what is new, if anything.

    ``store_new`` publishes new corrections to the table.  A number counts as done
    once the caller asks for the next.
    """
    for store in (lambda: None, store_new):
        store()
        last = storage.latest_batch_id(spark, table_dir)
        if last is not None and last != storage.marked(spark, table_dir, "done"):
            yield last
            storage.mark(spark, table_dir, "done", last)


def _batches(spark: SparkSession, table_dir: str, schema: T.StructType, numbers: list[int]) -> DataFrame:
    rows = storage.read_batches(spark, table_dir, storage.numbered(schema))
    return rows.where(F.col(storage.BATCH_COLUMN).isin(numbers)).drop(storage.BATCH_COLUMN)


# --- files withdrawn -----------------------------------------------------------------


def withdraw_files(spark: SparkSession, ws: Workspace, files: DataFrame) -> DataFrame:
    """Take the rows of ``files`` (file_path) out of every table but the raw one.

    The raw table is an audit trail and keeps them.  The cleansed and cast-quarantine
    tables leave out withdrawn files wherever they are read, so that no stored file
    of theirs has to be rewritten.  A reading that another file also sent stays, with that
    file's values; a date may be left without rows.

    Returns the affected turbine-days with their reading count and mean power
    before and after.  Files withdrawn before change nothing.
    """

    def store() -> None:
        known = ingestion.withdrawn_files(spark, ws)
        new = files.select("file_path").distinct().join(known, "file_path", "left_anti").checkpoint()
        if not new.isEmpty():
            storage.publish_batch(new, ws.withdrawn_files, storage.next_batch_id(spark, ws.withdrawn_files))

    columns = [ingestion.CLEANSED_TABLE_SCHEMA[c] for c in incremental.DAY]
    affected, before = spark.createDataFrame([], T.StructType(columns)), daily.daily_summary_table(spark, ws).limit(0)
    with _recorded(spark, ws) as grown:
        daily.bring_up_to_date(spark, ws, grown)
        for number in _steps(spark, ws.withdrawn_files, store):
            gone = _batches(spark, ws.withdrawn_files, ingestion.FILES_SCHEMA, [number]).withColumnRenamed("file_path", "_source_file")
            withdrawn = ingestion.split_rows(spark, ws).join(gone, "_source_file", "left_semi")
            counted = withdrawn.groupBy(*incremental.DAY).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
            quarantined = storage.read_sink(spark, ws.cast_quarantine, ingestion.CAST_QUARANTINE_SCHEMA).join(gone, "_source_file", "left_semi")
            grown.subtract(cleansed=counted.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0], cast_quarantine=quarantined.count())
            days = incremental.TouchedDays(counted)
            before = before.union(days.rows_of(daily.daily_summary_table(spark, ws)).select(*before.columns).checkpoint())
            affected = affected.union(days.frame)
            daily.refresh_days(spark, ws, days, grown)
    return _changes(before.dropDuplicates(incremental.DAY), incremental.TouchedDays(affected), daily.daily_summary_table(spark, ws))


def _changes(before: DataFrame, days: incremental.TouchedDays, after: DataFrame) -> DataFrame:
    """Reading count and mean power of ``days`` in two summaries."""

    def side(summary: DataFrame, name: str) -> DataFrame:
        return summary.select(*incremental.DAY, F.col("reading_count").alias(f"{name}_readings"), F.col("avg_power_output").alias(f"{name}_avg_power"))

    both = days.frame.join(side(before, "before"), incremental.DAY, "left").join(side(days.rows_of(after), "after"), incremental.DAY, "left")
    return both.fillna(0, ["before_readings", "after_readings"]).select(
        *incremental.DAY, "before_readings", "after_readings", "before_avg_power", "after_avg_power"
    )


# --- quarantined rows repaired -------------------------------------------------------


def decimal_point(value: Column) -> Column:
    """A number written with a decimal comma, as ``1 523,7``, with a point; NULL for any other text."""
    plain = F.regexp_replace(value, _SPACE, "")
    return F.when(plain.rlike(r"^[+-]?[0-9]+,[0-9]+\z"), F.translate(plain, ",", "."))


def repaired(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows that are valid once decimal commas are read as points.

    Returns the cleansed columns and ``repaired_fields``.  Only fields that do not
    convert as they are get repaired; repeated rows stay repeated.
    """
    fixed = {f: F.when(convert(F.col(f), READING_TYPES[f]).isNull(), decimal_point(F.col(f))) for f in COMMA_FIELDS}
    rows = quarantined.withColumns({f"_{f}": c for f, c in fixed.items()})
    names = F.concat_ws(",", *[F.when(F.col(f"_{f}").isNotNull(), F.lit(f)) for f in COMMA_FIELDS])
    rows = rows.withColumn("repaired_fields", names).where("repaired_fields != ''")
    rows = rows.withColumns({f: F.coalesce(f"_{f}", f) for f in COMMA_FIELDS})
    typed = casting.add_typed(rows).where(casting.all_converted())
    values = [F.col(casting.typed_name(f)).alias(f) for f in READING_FIELDS]
    return typed.select(*values, "_ingested_at", "_source_file", "repaired_fields")


def replay_quarantine(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Repair quarantined rows and take them into the cleansed and the derived tables.

    Returns the rows that this call recovered.  No row is recovered twice: a call
    starts after the ingestion instant up to which the last one that recovered any
    had read.  The raw table and the quarantine stay as they are.
    """

    def store() -> None:
        waiting = ingestion.cast_quarantine_table(spark, ws)
        instant = F.unix_micros("_ingested_at")
        seen = storage.read_batches(spark, ws.replayed, REPLAYED_SCHEMA).agg(F.max(F.unix_micros("through"))).first()[0]
        if seen is not None:
            waiting = waiting.where(instant > seen)
        through = waiting.agg(F.max(instant)).first()[0]
        rows = anomalies.with_day(repaired(waiting)).withColumn("through", F.timestamp_micros(F.lit(through).cast("long")))
        rows = rows.select(*REPLAYED_SCHEMA.fieldNames()).checkpoint()
        if not rows.isEmpty():
            storage.publish_batch(rows, ws.replayed, storage.next_batch_id(spark, ws.replayed))

    numbers = []
    with _recorded(spark, ws) as grown:
        daily.bring_up_to_date(spark, ws, grown)
        for number in _steps(spark, ws.replayed, store):
            recovered = _batches(spark, ws.replayed, REPLAYED_SCHEMA, [number])
            grown["cleansed"] += recovered.count()
            daily.refresh_days(spark, ws, incremental.TouchedDays(recovered), grown)
            numbers.append(number)
    return _batches(spark, ws.replayed, REPLAYED_SCHEMA, numbers).select(*CLEANSED_COLUMNS, "repaired_fields")


# --- refused files taken in ----------------------------------------------------------


def recovered_files(spark: SparkSession, ws: Workspace) -> DataFrame:
    return storage.read_batches(spark, ws.recovered_files, ingestion.FILES_SCHEMA)


def still_refused(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The report of refused files without those recovered since."""
    return ingestion.rejected_files(spark, ws).join(recovered_files(spark, ws), "file_path", "left_anti")


def recover_files(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Take in refused files that have every reading field, in another order or beside others.

    Each field must occur exactly once in the header.  Values are bound by name, and the
    rows join the raw table as a batch of their own, later than all others; the
    split and the refresh go on from there.  :func:`still_refused` reports the rest.
    Returns the daily summary of the turbine-days on which recovered rows fall.
    """
    heads = storage.read_batches(spark, ws.headers, ingestion.HEADERS_SCHEMA)

    def store() -> None:
        complete = F.lit(True)
        for field in READING_FIELDS:
            complete &= F.size("names") - F.size(F.array_remove("names", field)) == 1
        files = heads.where(complete).join(still_refused(spark, ws), "file_path", "left_semi").select("file_path").checkpoint()
        if not files.isEmpty():
            storage.publish_batch(files, ws.recovered_files, ingestion.next_number(spark, ws))

    numbers = []
    with _recorded(spark, ws) as grown:
        for number in _steps(spark, ws.recovered_files, store):
            files = _batches(spark, ws.recovered_files, ingestion.FILES_SCHEMA, [number])
            lines = storage.read_batches(spark, ws.rejected_lines, LANDING_LINES_SCHEMA)
            stamp = F.lit(ingestion.run_instant(ingestion.latest_instant(spark, ws))).cast("timestamp")
            bound = landing.bind_by_name(lines, heads.join(files, "file_path", "left_semi"))
            rows = bound.select(*READING_FIELDS, stamp.alias("_ingested_at"), F.col("file_path").alias("_source_file"))
            late = number < storage.next_batch_id(spark, ws.raw)  # others may have gone ahead since it was cut short
            grown["raw"] += storage.publish_batch(rows, ws.raw, number) or 0
            daily.bring_up_to_date(spark, ws, grown)
            if late:
                daily.refresh_days(spark, ws, _days_of(spark, ws, [number]), grown)
            numbers.append(number)
        daily.bring_up_to_date(spark, ws, grown)
    return _days_of(spark, ws, numbers).rows_of(daily.daily_summary_table(spark, ws))


def _days_of(spark: SparkSession, ws: Workspace, numbers: list[int]) -> incremental.TouchedDays:
    """Turbine-days on which cleansed rows of some raw batches fall."""
    return incremental.TouchedDays(incremental.changed_days(casting.cleanse(_batches(spark, ws.raw, ingestion.RAW_SCHEMA, numbers))))
