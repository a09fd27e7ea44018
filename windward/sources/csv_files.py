"""Landed CSV files read directly from a folder, every field kept as text.

For a landing area of plain CSV files (rather than line records), Spark's CSV
reader does the work: the pinned header gives the column names and every
type is string; ``enforceSchema=false`` makes Spark compare each file's
header with the pinned names and fail on a mismatch instead of binding
values by position, so a reordered header can never swap columns silently.
The stream form remembers the files it has read in its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.schema import READING_FIELDS


def pinned_schema(names: Sequence[str] = READING_FIELDS) -> T.StructType:
    """All-text schema under the pinned header names."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _options(reader, names: Sequence[str], recursive: bool):
    reader = (
        reader.schema(pinned_schema(names))
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    return reader.option("recursiveFileLookup", True) if recursive else reader


def read_csv(spark: SparkSession, path: str, names: Sequence[str] = READING_FIELDS, recursive: bool = False) -> DataFrame:
    """Every CSV file under ``path`` as text rows; blank fields are NULL.

    With ``recursive`` files in nested folders are read too (one folder per
    site and day, say), without taking folder names as columns.
    """
    return _options(spark.read, names, recursive).csv(path)


def stream_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str] = READING_FIELDS,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """CSV files arriving under ``path`` as a stream of text rows."""
    reader = _options(spark.readStream, names, recursive)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def with_lineage(df: DataFrame, ingested_at=None) -> DataFrame:
    """Add the ingestion instant and the full path of the source file."""
    stamp = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return df.withColumns({"_ingested_at": stamp, "_source_file": F.col("_metadata.file_path")})
