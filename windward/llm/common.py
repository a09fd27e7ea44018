"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.sources import storage

#: What the text scanners find: places in code points, the end exclusive.
SPANS = T.ArrayType(
    T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("end", T.LongType())])
)


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Working column names that no column of ``df`` has, whatever the caller's columns are called."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        name = f"_{name}"
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found


def column(df: DataFrame, name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return df["`" + name.replace("`", "``") + "`"]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage as a checkpoint does, and later steps read only the
    columns they use.  The folder is named by ``spark.checkpoint.dir``.
    """
    path = storage.work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(rows: DataFrame, number: int) -> DataFrame:
    """About ``number`` rows, drawn evenly and repeatably; all of them if there are fewer."""
    return rows.sample(min(1.0, number / max(1, rows.count())), seed=17)


def number_within(rows: DataFrame, keys: list[str], order: list[str], name: str, slices: int = 4096) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps inside each group of equal ``keys``.

    A group may hold any share of the rows: it is cut into ``slices`` by the
    hash of the ``order`` columns, each slice is numbered on its own, and the
    slice's start comes from the counts of the slices before it.  ``keys``
    must not be NULL.
    """
    part, count, start = fresh(rows, "slice", "count", "start")
    sliced = rows.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(*keys, part)
        .agg(F.count(F.lit(1)).alias(count))
        .select(*keys, part, F.coalesce(F.sum(count).over(before), F.lit(0)).alias(start))
    )
    inside = F.row_number().over(Window.partitionBy(*keys, part).orderBy(*order))
    numbered = sliced.withColumn(name, inside - 1).join(starts, [*keys, part])
    return numbered.select(*rows.columns, (F.col(name) + F.col(start)).cast("long").alias(name))
