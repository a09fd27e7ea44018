"""Stateful streaming queries over the cleansed table.

All keep their state in the stream checkpoint or in the table they write, so they
resume after a restart without recounting:

* :func:`first_arrivals` keeps the first-arriving copy of each reading key, with no
  watermark.  A key is remembered for ever by the table of first arrivals, on disk
  and not on any executor's heap;
* :func:`turbine_day_counts` keeps running counts per turbine-day with no
  watermark, so late rows still count; after each micro-batch the changed
  turbine-days are appended to a change log, which is also what the next one
  counts on from; the current table is the latest entry per turbine-day;
* :func:`hourly_power` closes UTC hours by an event-time watermark and drops
  rows that arrive after their hour closed.  Readings stamped after their own
  ingestion are clock faults and are left out before the watermark, since one
  far-future stamp would otherwise close every hour at once;
* :func:`latest_readings` keeps a table of every turbine's latest reading, whatever
  the order in which rows arrive.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.functions.parsing import utc_date
from windward.functions.rules import bounds
from windward.operators import duplicates, expectations
from windward.schema import CLEANSED_SCHEMA, READING_KEY
from windward.sources import storage


def cleansed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CLEANSED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def first_arrivals(
    spark: SparkSession,
    cleansed_path: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append each reading key the first time it arrives, then stop.

    Micro-batches must follow ingestion order; inside one, which may hold many runs,
    the copy with the least ``_ingested_at`` is kept, of several the first one read.
    Keys appended before are looked up in the table itself, so a micro-batch that is
    repeated after a restart, or after the checkpoint was lost, adds nothing.
    """

    def store(batch: DataFrame, _: int) -> None:
        arrived = batch.withColumn("arrived", F.monotonically_increasing_id())
        first = duplicates.dedupe(arrived, order=["_ingested_at", "arrived"]).drop("arrived")
        known = storage.read_batches(spark, out_path, CLEANSED_SCHEMA).select(*[F.col(k).alias(f"known_{k}") for k in READING_KEY])
        new = first.join(known, [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in READING_KEY], "left_anti")
        storage.publish_batch(new, out_path, storage.next_batch_id(spark, out_path))

    query = (
        cleansed_stream(spark, cleansed_path, max_files_per_trigger)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("turbine_id", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("last_ingested_at", T.TimestampType()),
        T.StructField("_epoch", T.LongType()),
    ]
)


def turbine_day_counts(
    spark: SparkSession,
    cleansed_path: str,
    log_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Update running cleansed-row counts per turbine-day from new rows, then stop.

    A micro-batch adds its rows to the counts last logged, and is logged at most once.
    A stream whose checkpoint was lost reads all rows anew, so it also counts anew.
    """
    if not storage.exists(spark, checkpoint):
        storage.mark(spark, checkpoint, "first_batch", storage.next_batch_id(spark, log_path))
    first = storage.marked(spark, checkpoint, "first_batch") or 0
    day = ["turbine_id", "date"]

    def store(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("turbine_id", utc_date("timestamp").alias("date")).agg(
            F.count(F.lit(1)).alias("rows"), F.max("_ingested_at").alias("last_ingested_at")
        )
        known = current_counts(spark, log_path, first).withColumn("changed", F.lit(False))
        totals = known.unionByName(new.withColumn("changed", F.lit(True))).groupBy(*day).agg(
            F.sum("rows").alias("rows"), F.max("last_ingested_at").alias("last_ingested_at"), F.max("changed").alias("changed")
        )
        epoch = first + batch_id
        changes = totals.where("changed").drop("changed").withColumn("_epoch", F.lit(epoch).cast("long"))
        storage.publish_batch(changes, log_path, epoch)

    query = (
        cleansed_stream(spark, cleansed_path, max_files_per_trigger)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_counts(spark: SparkSession, log_path: str, since: int = 0) -> DataFrame:
    """The latest count of every turbine-day from the change log, or from its entries ``since`` a batch."""
    log = storage.read_batches(spark, log_path, COUNTS_SCHEMA).where(F.col("_epoch") >= since)
    latest = F.max_by(F.struct("rows", "last_ingested_at"), "_epoch")
    return log.groupBy("turbine_id", "date").agg(latest.alias("_v")).select(
        "turbine_id", "date", F.col("_v.rows").alias("rows"), F.col("_v.last_ingested_at").alias("last_ingested_at")
    )


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("turbine_id", T.IntegerType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("readings", T.LongType()),
        T.StructField("min_power_output", T.DoubleType()),
        T.StructField("max_power_output", T.DoubleType()),
        T.StructField("avg_power_output", T.DoubleType()),
    ]
)


#: Partitions of a stream's state, at most, where the caller names no other number.
STATE_PARTITIONS = 12


@contextmanager
def _shuffle_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Streams started in the block get ``most`` shuffle partitions, or fewer; the session's setting is put back."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def hourly_power(
    spark: SparkSession,
    cleansed_path: str,
    out_path: str,
    checkpoint: str,
    lateness: str = "1 day",
    max_files_per_trigger: int | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Append the power summary of each UTC hour once the watermark closes it, then stop.

    Rows later than ``lateness`` behind the newest reading seen are dropped.
    Each micro-batch writes files for every partition of the state, which holds only
    the open hours; a stream keeps the number of partitions it began with.
    """
    stream = cleansed_stream(spark, cleansed_path, max_files_per_trigger)
    plausible = stream.filter(F.col("timestamp") <= F.col("_ingested_at"))
    hourly = (
        plausible.withWatermark("timestamp", lateness)
        .groupBy("turbine_id", F.window("timestamp", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("power_output").alias("min_power_output"),
            F.max("power_output").alias("max_power_output"),
            F.avg("power_output").alias("avg_power_output"),
        )
        .select("turbine_id", F.col("w.start").alias("hour"), *HOURLY_SCHEMA.fieldNames()[2:])
    )
    writer = hourly.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    with _shuffle_partitions(spark, state_partitions):
        query = writer.outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()


def _keep_latest(readings: DataFrame) -> DataFrame:
    """Each turbine's latest reading; of copies the preferred one, as everywhere.

    Only rows with their turbine's latest timestamp are sorted by preference.  Those
    timestamps are one row a turbine, so they are broadcast.
    """
    latest = readings.groupBy("turbine_id").agg(F.max("timestamp").alias("timestamp"))
    readings = readings.join(F.broadcast(latest), ["turbine_id", "timestamp"], "left_semi").select(*readings.columns)
    return duplicates.dedupe(readings, ["turbine_id"], duplicates.preference())


def latest_readings(spark: SparkSession, cleansed_path: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Bring the table of every turbine's latest reading up to date with new rows, then stop.

    Rows out of bounds or stamped after their ingestion don't count.  Each micro-batch
    stores the table anew, one row per turbine, from its last version and the new rows.
    A late row replaces nothing, and a micro-batch that is repeated after a restart, or
    after the checkpoint was lost, changes nothing.
    """

    def store(batch: DataFrame, _: int) -> None:
        merged = _keep_latest(latest_table(spark, table_path).unionByName(_keep_latest(batch)))
        storage.publish_batch(merged, table_path, storage.next_batch_id(spark, table_path))

    stream = expectations.expect_all_or_drop(cleansed_stream(spark, cleansed_path, max_files_per_trigger), bounds())
    query = (
        stream.filter(F.col("timestamp") <= F.col("_ingested_at"))
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Every turbine's latest reading as last stored."""
    last = storage.latest_batch_id(spark, table_path)
    if last is None:
        return spark.createDataFrame([], CLEANSED_SCHEMA)
    return spark.read.schema(CLEANSED_SCHEMA).parquet(storage.batch_path(table_path, last))
