"""Stored tables as Parquet folders: append by batch, read, refresh by partition.

Parquet has no transactions, so appends are made atomic per batch: a batch is
written to a fresh attempt folder (hidden from readers by its ``_`` prefix)
and then renamed to ``batch=<id>``.  A batch folder that already exists was
published by an earlier attempt, and the batch is not written again; a crash
mid-write leaves only an unread attempt folder.  Rename is atomic on HDFS and
local file systems; on object stores use a table format with a commit log.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one visible file or batch folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the session's checkpoint folder.

    The checkpoint folder is the shared location the cluster names for
    durable intermediate data; it must be set on the session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return f"{base.rstrip('/')}/windward-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate that several branches read.

    Uses a reliable checkpoint in the session's checkpoint folder, which
    survives the loss of executors.  Spark raises an error when none is set.
    """
    return df.checkpoint(eager=True)


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def _observed(df: DataFrame, write: Callable[[DataFrame], None], **more: Column) -> dict:
    """Write ``df``; its number of ``rows``, and ``more`` aggregates, are taken on the way."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in more.items()]))
    return seen.get


def publish_batch(df: DataFrame, table_dir: str, batch_id: int) -> int | None:
    """Append ``df`` to ``table_dir`` as batch ``batch_id``, at most once.

    Returns the number of rows, or None when the batch had already been published.
    """
    spark = df.sparkSession
    target = batch_path(table_dir, batch_id)
    if exists(spark, target):
        return None
    attempt = f"{table_dir.rstrip('/')}/_attempts/{batch_id}-{uuid.uuid4().hex}"
    written = _observed(df, lambda rows: rows.write.parquet(attempt))
    fs, src = _fs(spark, attempt)
    _, dst = _fs(spark, target)
    if not fs.rename(src, dst):
        if exists(spark, target):
            return None
        raise OSError(f"could not publish {attempt} as {target}")
    return written["rows"]


def latest_batch_id(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    """The largest published batch id, from the folder listing (None if there is none, or none ``below``)."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return None
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(f"{BATCH_COLUMN}="):
            ids.append(int(name.split("=", 1)[1]))
    return max((i for i in ids if below is None or i < below), default=None)


def next_batch_id(spark: SparkSession, table_dir: str) -> int:
    """One more than the largest published batch id (0 for a new table)."""
    latest = latest_batch_id(spark, table_dir)
    return 0 if latest is None else latest + 1


def numbered(schema: T.StructType) -> T.StructType:
    """A table's columns with the number of the batch that brought each row."""
    return T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])


def mark(spark: SparkSession, folder: str, name: str, value: int) -> None:
    """Leave a number under a name in a folder, as an empty file."""
    fs, p = _fs(spark, f"{folder.rstrip('/')}/_{name}={value}")
    fs.create(p).close()


def marked(spark: SparkSession, folder: str, name: str) -> int | None:
    """The number last left under that name in a folder."""
    fs, p = _fs(spark, folder)
    found = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return max((int(n.split("=", 1)[1]) for n in found if n.startswith(f"_{name}=")), default=None)


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All published batches of a table, with the given columns (empty if none)."""
    if not has_data(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir).select(*schema.fieldNames())


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A folder written by a streaming file sink (its commit log decides what is visible)."""
    if not has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def overwrite_partitions(df: DataFrame, table_dir: str, partition_by: list[str]) -> int:
    """Replace only the partitions present in ``df``; other partitions stay as stored.

    Returns the number of rows written.

    Rows are first gathered by partition, so that the number of files follows
    the size of a partition and not the number of tasks; adaptive execution
    splits a partition that is too large for one task.
    Uses dynamic partition overwrite as a write option, so the session
    setting is left alone.
    """
    return _overwritten(df, table_dir, partition_by)["rows"]


def _overwritten(df: DataFrame, table_dir: str, partition_by: list[str], **more: Column) -> dict:
    def write(rows: DataFrame) -> None:
        writer = rows.write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(table_dir)

    # Rows are observed after they are gathered: Spark drops what lies below an empty shuffle.
    return _observed(df.hint("rebalance", *partition_by), write, **more)


def replace_dates(df: DataFrame, table_dir: str, dates: DataFrame) -> int:
    """Replace a date-partitioned table's rows on ``dates`` by ``df``, which may have none for some of them.

    Returns the number of rows written.  ``df`` may read the partitions it replaces:
    Spark moves the new files into place once all are written.
    """
    spark = df.sparkSession
    written = _overwritten(df, table_dir, ["date"], dates=F.collect_set("date"))
    emptied = {r.date for r in dates.select("date").collect()} - set(written["dates"])  # bounded by the calendar
    nothing = spark.createDataFrame([], T.StructType([f for f in df.schema if f.name != "date"]))
    for date in sorted(emptied):
        if exists(spark, partition := f"{table_dir.rstrip('/')}/date={date}"):
            nothing.write.mode("overwrite").parquet(partition)
    return written["rows"]


def refresh(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> None:
    """Replace a stored table with the current result of a batch query."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_dir)
