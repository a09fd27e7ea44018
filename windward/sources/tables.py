"""Reading the stored tables of a telemetry workspace.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Reads name the columns they need so that only those are scanned; filters
applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from windward.schema import RAW_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    """Whole stored table, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def landed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table: one row per data line of every ingested file, as text."""
    return read_table(spark, tables_dir, "landed_readings", RAW_COLUMNS)


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of files that landed after the last ingestion run."""
    return read_table(spark, tables_dir, "landing_lines", ["file_path", "line_no", "line"])


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of every landed file, ingested or not."""
    return read_table(spark, tables_dir, "landing_files")


def turbines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turbine registry, one row per turbine."""
    return read_table(spark, tables_dir, "turbines")
