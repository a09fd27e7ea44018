"""A record of every run: how many rows each table had before and after it.

Rows are counted by Spark while a run writes them, and added to the counts of the run
before.  Only where there is no such record, or a run stopped before it wrote its
own, are the tables counted anew.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from windward.sources import storage
from windward.streaming.ingest import Workspace

SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_after", T.LongType()),
    ]
)


def _folder(ws: Workspace) -> str:
    return ws.path("run_log")


def runs(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Every run's record; ``batch`` numbers the runs."""
    return storage.read_batches(spark, _folder(ws), storage.numbered(SCHEMA))


def last_run(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The record of the last run: table_name, rows_before, rows_after."""
    last = storage.latest_batch_id(spark, _folder(ws))
    return runs(spark, ws).where(f"{storage.BATCH_COLUMN} <=> {'NULL' if last is None else last}").drop(storage.BATCH_COLUMN)


@contextmanager
def recorded(spark: SparkSession, ws: Workspace, count_all: Callable[[], dict[str, int]]) -> Iterator[Counter]:
    """Run the block and store its record.

    The block adds to the counter by how many rows each table grew or, below
    zero, shrank.
    """
    number = storage.next_batch_id(spark, _folder(ws))
    before = {r.table_name: r.rows_after for r in last_run(spark, ws).collect()}
    if not before or storage.marked(spark, _folder(ws), "begun") == number:
        before = count_all()
    storage.mark(spark, _folder(ws), "begun", number)
    grown: Counter = Counter()
    yield grown
    record = [(name, rows, rows + grown[name]) for name, rows in before.items()]
    storage.publish_batch(spark.createDataFrame(record, SCHEMA).coalesce(1), _folder(ws), number)
