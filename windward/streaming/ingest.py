"""Incremental ingestion of landed files into the raw table, and the split after it.

Ingestion is a Structured Streaming query over the landing area, run as a
triggered job (``availableNow``): it takes every landed file not yet seen,
checks each file's header against the pinned one, and appends the rows of
accepted files to the raw table with lineage.  The lines of refused files are
kept beside it, so that they can be recovered later.

Each micro-batch has a number of its own in the workspace.  The files it takes are
listed under that number first and its raw rows are published last, atomically and
at most once (see :mod:`windward.sources.storage`).  A run stopped part way, even
mid-write, therefore resumes without losing or repeating a file.  The list
outlives the stream's checkpoint: should that be lost, an unfinished batch is
finished from the list, and files on it are left out when the stream lists the
landing area anew.

The landing area holds the landed CSV files themselves, read as lines so that a large
file is shared among tasks, or their line records as Parquet.  A landed file's
records may be spread over several Parquet files and arrive in any order: headers
are remembered, and lines whose header has not arrived yet wait for it in a table
of their own.

The split reads the raw table as a stream and appends its rows to the
cleansed and cast-quarantine tables through Spark's file sink, whose commit
log gives exactly-once output; each destination has its own checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.operators import anomalies, casting
from windward.schema import CLEANSED_SCHEMA, LANDING_LINES_SCHEMA, RAW_SCHEMA
from windward.sources import landing, storage

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

HEADERS_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("names", T.ArrayType(T.StringType())),
    ]
)

#: Landing files that each batch took, with the stream (named by its first batch) that listed them.
TAKEN_SCHEMA = T.StructType(
    [
        T.StructField("landed_file", T.StringType()),
        T.StructField("stream", T.LongType()),
        T.StructField("stream_batch", T.LongType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

# The cleansed table is partitioned by the UTC date of the reading, so that a
# refresh of some days reads only those days.
CLEANSED_TABLE_SCHEMA = T.StructType(CLEANSED_SCHEMA.fields + [T.StructField("date", T.DateType())])

CAST_QUARANTINE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output")]
    + [
        T.StructField("validation_errors_summary", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_source_file", T.StringType()),
    ]
)


FILES_SCHEMA = T.StructType([T.StructField("file_path", T.StringType())])

#: Files that one micro-batch adds to a date of the cleansed table, at most.
FILES_PER_DATE = 8


@dataclass(frozen=True)
class Workspace:
    """Where the pipeline keeps its tables and stream checkpoints."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw(self) -> str:
        return self.path("raw")

    @property
    def rejected_files(self) -> str:
        return self.path("rejected_files")

    @property
    def rejected_lines(self) -> str:
        return self.path("rejected_lines")

    @property
    def taken_files(self) -> str:
        return self.path("taken_files")

    @property
    def headers(self) -> str:
        return self.path("file_headers")

    @property
    def waiting_lines(self) -> str:
        return self.path("waiting_lines")

    @property
    def withdrawn_files(self) -> str:
        return self.path("withdrawn_files")

    @property
    def recovered_files(self) -> str:
        return self.path("recovered_files")

    @property
    def replayed(self) -> str:
        return self.path("replayed")

    @property
    def cleansed(self) -> str:
        return self.path("cleansed")

    @property
    def cast_quarantine(self) -> str:
        return self.path("cast_quarantine")

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")


def run_instant(after: dt.datetime | None = None) -> dt.datetime:
    """The ingestion instant shared by every row of one run, as an aware UTC time later than ``after``."""
    now = dt.datetime.now(dt.timezone.utc)
    return now if after is None else max(now, after + dt.timedelta(microseconds=1))


def _taken(spark: SparkSession, ws: Workspace) -> DataFrame:
    return storage.read_batches(spark, ws.taken_files, storage.numbered(TAKEN_SCHEMA))


def latest_instant(spark: SparkSession, ws: Workspace) -> dt.datetime | None:
    """The latest ingestion instant: that of the last batch on the list of taken files, or the raw table's."""
    last = storage.latest_batch_id(spark, ws.taken_files)
    latest = storage.latest_batch_id(spark, ws.raw)
    rows = _taken(spark, ws).where(F.col(storage.BATCH_COLUMN) == last) if last is not None and last == latest else raw_table(spark, ws)
    micros = rows.agg(F.unix_micros(F.max("_ingested_at"))).first()[0]
    return None if micros is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)


def next_number(spark: SparkSession, ws: Workspace) -> int:
    """The number of the next batch of raw rows, above all that are begun or done."""
    return max(storage.next_batch_id(spark, path) for path in (ws.raw, ws.taken_files, ws.recovered_files))


@dataclass(frozen=True)
class LandingStream:
    """What one checkpoint of the ingestion has listed: its name is the number of its first batch."""

    name: int
    #: The last batch it began: its own count and the workspace's number.
    last: tuple[int, int] | None
    #: Whether other streams took files before it.
    follows: bool

    @classmethod
    def of(cls, spark: SparkSession, ws: Workspace) -> "LandingStream":
        name = storage.marked(spark, ws.checkpoint("ingest"), "first_batch") or 0
        own = F.max(F.when(F.col("stream") == name, F.struct("stream_batch", storage.BATCH_COLUMN)))
        row = _taken(spark, ws).agg(own.alias("last"), F.count_if(F.col("stream") != name).alias("others")).first()
        return cls(name, row["last"] and tuple(row["last"]), row["others"] > 0)

    def number(self, spark: SparkSession, ws: Workspace, batch_id: int) -> int:
        """The number of the stream's batch; a repeated batch keeps the one it had."""
        if self.last and self.last[0] == batch_id:
            return self.last[1]
        return next_number(spark, ws)


def _last_before(spark: SparkSession, table_dir: str, schema: T.StructType, number: int) -> DataFrame:
    """Rows of the last batch published to a table before ``number``."""
    last = storage.latest_batch_id(spark, table_dir, below=number)
    return storage.read_batches(spark, table_dir, storage.numbered(schema)).where(F.col(storage.BATCH_COLUMN) == last).drop(storage.BATCH_COLUMN)


def _with_line_numbers(batch: DataFrame) -> DataFrame:
    """Lines of CSV files as line records: the header is line 1, all others are line 2.

    A task reads its part of a file in order, so the header is the first line of
    the part that begins at byte 0.
    """
    lines = batch.withColumn("at", F.monotonically_increasing_id()).persist()
    heads = lines.where("part_start = 0").groupBy(F.col("file_path").alias("head_of")).agg(F.min("at").alias("head"))
    joined = lines.join(heads, (F.col("file_path") == F.col("head_of")) & (F.col("at") == F.col("head")), "left")
    number = F.when(F.col("head").isNotNull(), 1).otherwise(2).cast(LANDING_LINES_SCHEMA["line_no"].dataType)
    return joined.select("file_path", number.alias("line_no"), "line", "landed_file")


def ingest_batch(batch: DataFrame, batch_id: int, ws: Workspace, ingested_at: dt.datetime, stream: LandingStream | None = None, counts: Counter | None = None) -> None:
    """One micro-batch of landing lines: publish accepted rows and what was refused.

    Rows written to the raw table and files refused are added to ``counts``.
    """
    spark = batch.sparkSession
    stream = stream or LandingStream.of(spark, ws)
    number = stream.number(spark, ws, batch_id)
    if stream.follows:
        before = _taken(spark, ws).where(F.col("stream") != stream.name).select("landed_file").distinct()
        batch = batch.join(before, "landed_file", "left_anti")
    taken = batch.select("landed_file").distinct().withColumns(
        {"stream": F.lit(stream.name).cast("long"), "stream_batch": F.lit(batch_id).cast("long"), "_ingested_at": F.lit(ingested_at).cast("timestamp")}
    )
    storage.publish_batch(taken, ws.taken_files, number)
    _publish(spark, batch, ws, number, ingested_at, counts)


def _publish(spark: SparkSession, batch: DataFrame, ws: Workspace, number: int, ingested_at: dt.datetime, counts: Counter | None) -> None:
    """Publish a batch's refused files, headers and waiting lines, and its raw rows last."""
    numbered = _with_line_numbers(batch) if "part_start" in batch.columns else batch
    names = LANDING_LINES_SCHEMA.fieldNames()
    lines = numbered.select(*names).unionByName(_last_before(spark, ws.waiting_lines, LANDING_LINES_SCHEMA, number)).persist()
    try:
        stamp = F.lit(ingested_at).cast("timestamp")
        new_heads = heads = landing.headers(lines)
        if not lines.join(new_heads, "file_path", "left_anti").isEmpty():
            # Lines whose header came with an earlier batch, or has yet to come.
            stored = storage.read_batches(spark, ws.headers, storage.numbered(HEADERS_SCHEMA)).where(F.col(storage.BATCH_COLUMN) < number)
            heads = new_heads.unionByName(stored.drop(storage.BATCH_COLUMN))
        status = landing.header_status(new_heads).filter(~F.col("accepted"))
        rejects = storage.publish_batch(status.select("file_path", "header", "problem", stamp.alias("_ingested_at")), ws.rejected_files, number)
        storage.publish_batch(new_heads, ws.headers, number)
        refused = landing.header_status(heads).filter(~F.col("accepted")).select("file_path")
        storage.publish_batch(landing.data_lines(lines).join(refused, "file_path", "left_semi").select(*names), ws.rejected_lines, number)
        waiting = landing.data_lines(lines).join(heads.select("file_path"), "file_path", "left_anti")
        storage.publish_batch(waiting.select(*names), ws.waiting_lines, number)
        rows = storage.publish_batch(landing.readings_from_lines(lines, stamp, heads=heads), ws.raw, number)
        if counts is not None:
            counts.update(raw=rows or 0, rejected_files=rejects or 0)
    finally:
        lines.unpersist()


def _landing_lines(reader, csv: bool, files: str | list[str]) -> DataFrame:
    """Line records of landing files, each with the file it was read from."""
    landed = F.col("_metadata.file_path")
    if not csv:
        return reader.schema(LANDING_LINES_SCHEMA).format("parquet").load(files).select("*", landed.alias("landed_file"))
    lines = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", True).load(files)
    start = F.col("_metadata.file_block_start")
    return lines.select(landed.alias("file_path"), F.col("value").alias("line"), landed.alias("landed_file"), start.alias("part_start"))


def landing_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, csv: bool = False
) -> DataFrame:
    """The landing area's lines as a stream of newly landed files.

    With ``csv`` the folder (nested ones included) holds the CSV files
    themselves.  Only a line feed ends a line, as in the line records.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _landing_lines(reader, csv, landing_dir)


def _resume_without_checkpoint(spark: SparkSession, ws: Workspace, csv: bool, counts: Counter | None) -> None:
    """Finish the last batch if it was cut short, and name the new checkpoint's stream."""
    last = storage.latest_batch_id(spark, ws.taken_files)
    if last is not None and not storage.exists(spark, storage.batch_path(ws.raw, last)):
        files = _taken(spark, ws).where(F.col(storage.BATCH_COLUMN) == last).select("landed_file", F.unix_micros("_ingested_at")).collect()
        if files:
            stamp = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=files[0][1])
            _publish(spark, _landing_lines(spark.read, csv, [unquote(f.landed_file) for f in files]), ws, last, stamp, counts)
    storage.mark(spark, ws.checkpoint("ingest"), "first_batch", next_number(spark, ws))


def ingest(
    spark: SparkSession,
    landing_dir: str,
    ws: Workspace,
    max_files_per_trigger: int | None = None,
    ingested_at: dt.datetime | None = None,
    csv: bool = False,
    counts: Counter | None = None,
) -> dt.datetime:
    """Take every landed file not yet ingested into the raw table, then stop.

    The numbers of new ``raw`` rows and ``rejected_files`` are added to ``counts``.

    Returns the run's ingestion instant.  It is bound as an aware datetime,
    so the stored instant does not depend on any time-zone setting.
    """
    if not storage.exists(spark, ws.checkpoint("ingest")):
        _resume_without_checkpoint(spark, ws, csv, counts)
    stamp = ingested_at or run_instant(latest_instant(spark, ws))
    taken = LandingStream.of(spark, ws)
    query = (
        landing_stream(spark, landing_dir, max_files_per_trigger, csv)
        .writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, ws, stamp, taken, counts))
        .option("checkpointLocation", ws.checkpoint("ingest"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stamp


def raw_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Every row appended to the raw table so far."""
    return storage.read_batches(spark, ws.raw, RAW_SCHEMA)


def rejected_files(spark: SparkSession, ws: Workspace) -> DataFrame:
    return storage.read_batches(spark, ws.rejected_files, REJECTS_SCHEMA)


def split(spark: SparkSession, ws: Workspace, max_files_per_trigger: int | None = None) -> dict[str, int]:
    """Append raw rows not yet split to the cleansed and cast-quarantine tables, then stop.

    Returns the number of rows appended to each, observed while they were written
    (of the last hundred micro-batches, which is what Spark remembers of a stream;
    a run without ``max_files_per_trigger`` has one).
    """
    if not storage.has_data(spark, ws.raw):
        return {"cleansed": 0, "cast_quarantine": 0}
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(ws.raw)
    cleansed = anomalies.with_day(casting.cleanse(raw))
    part = F.pmod(F.xxhash64("timestamp", "turbine_id"), F.lit(FILES_PER_DATE))
    outputs = {
        "cleansed": (cleansed.repartition("date", part), ws.cleansed, ["date"]),
        "cast_quarantine": (casting.cast_failures(raw), ws.cast_quarantine, []),
    }
    queries = {}
    for name, (df, path, parts) in outputs.items():
        writer = df.observe(name, F.count(F.lit(1)).alias("rows")).writeStream.format("parquet")
        if parts:
            writer = writer.partitionBy(*parts)
        queries[name] = (
            writer.option("path", path)
            .option("checkpointLocation", ws.checkpoint(f"split_{name}"))
            .trigger(availableNow=True)
            .start()
        )
    # The destinations are independent streams; they run side by side.
    for query in queries.values():
        query.awaitTermination()
    return {name: sum(p.observedMetrics[name]["rows"] for p in q.recentProgress if name in p.observedMetrics) for name, q in queries.items()}


def _without_withdrawn(spark: SparkSession, ws: Workspace, rows: DataFrame) -> DataFrame:
    """Rows but those of withdrawn files; the list of these is small and joined as its size allows."""
    if not storage.has_data(spark, ws.withdrawn_files):
        return rows
    gone = withdrawn_files(spark, ws).select(F.col("file_path").alias("_source_file"))
    return rows.join(gone, "_source_file", "left_anti").select(*rows.columns)


def withdrawn_files(spark: SparkSession, ws: Workspace) -> DataFrame:
    return storage.read_batches(spark, ws.withdrawn_files, FILES_SCHEMA)


def split_rows(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Every row ever cleansed: by the split, or replayed from the cast quarantine after repair."""
    rows = storage.read_sink(spark, ws.cleansed, CLEANSED_TABLE_SCHEMA)
    if storage.has_data(spark, ws.replayed):
        rows = rows.unionByName(storage.read_batches(spark, ws.replayed, CLEANSED_TABLE_SCHEMA))
    return rows


def cleansed_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The cleansed table, with its ``date`` partition column: all rows but those of withdrawn files."""
    return _without_withdrawn(spark, ws, split_rows(spark, ws))


def cast_quarantine_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    return _without_withdrawn(spark, ws, storage.read_sink(spark, ws.cast_quarantine, CAST_QUARANTINE_SCHEMA))


def split_counts(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Rows held by each split destination: ``(destination, rows)``."""
    c = cleansed_table(spark, ws).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("cleansed").alias("destination"), "rows"
    )
    q = cast_quarantine_table(spark, ws).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("cast_quarantine").alias("destination"), "rows"
    )
    return c.unionByName(q)
