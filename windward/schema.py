"""Column names and types of the telemetry data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The five fields of a reading, in the order they appear in a landed file.
READING_FIELDS = ("timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output")

# Target type of each reading field once converted.
READING_TYPES = {
    "timestamp": "timestamp",
    "turbine_id": "int",
    "wind_speed": "double",
    "wind_direction": "int",
    "power_output": "double",
}

# Measures are the three non-key fields.
MEASURES = ("wind_speed", "wind_direction", "power_output")

# A reading is identified by its time and its turbine.
READING_KEY = ("timestamp", "turbine_id")

# Lineage added at ingestion.
LINEAGE = ("_ingested_at", "_source_file")

RAW_COLUMNS = READING_FIELDS + LINEAGE
CLEANSED_COLUMNS = READING_FIELDS + LINEAGE

RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in READING_FIELDS]
    + [
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_source_file", T.StringType()),
    ]
)

CLEANSED_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("turbine_id", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_direction", T.IntegerType()),
        T.StructField("power_output", T.DoubleType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_source_file", T.StringType()),
    ]
)

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SUMMARY_COLUMNS = (
    "min_power_output",
    "max_power_output",
    "avg_power_output",
    "avg_wind_speed",
    "avg_wind_direction",
    "reading_count",
)
