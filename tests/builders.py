"""Small input frames built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from windward.schema import CLEANSED_SCHEMA, LANDING_LINES_SCHEMA, RAW_SCHEMA

UTC = dt.timezone.utc
RUN1 = dt.datetime(2026, 3, 2, 10, 15, tzinfo=UTC)
RUN2 = dt.datetime(2026, 3, 3, 10, 15, tzinfo=UTC)
FILE1 = "/landing/site-a/2026-03-01/data_group_1.csv"
FILE2 = "/landing/site-a/2026-03-02/data_group_1.csv"


def raw(spark, rows):
    """Raw text rows ``(timestamp, turbine_id, speed, direction, power[, ingested_at, source_file])``."""
    full = [tuple(r) + (RUN1, FILE1)[len(r) - 5 :] if len(r) < 7 else tuple(r) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def cleansed(spark, rows):
    """Typed rows ``(timestamp text, turbine_id, speed, direction, power[, ingested_at, source_file])``."""
    out = []
    for r in rows:
        r = tuple(r)
        if len(r) == 5:
            r = r + (RUN1, FILE1)
        out.append((ts(r[0]),) + r[1:])
    return spark.createDataFrame(out, CLEANSED_SCHEMA)


def lines(spark, files: dict[str, list[str]]):
    """Landing line records from file texts given as lists of lines."""
    rows = [(path, i + 1, text) for path, ls in files.items() for i, text in enumerate(ls)]
    return spark.createDataFrame(rows, LANDING_LINES_SCHEMA)


def day_of(power_values, turbine=7, day="2026-03-05", start_hour=0):
    """One turbine-day of readings with the given power values, ten minutes apart."""
    base = dt.datetime.fromisoformat(day).replace(hour=start_hour)
    return [
        ((base + dt.timedelta(minutes=10 * i)).isoformat(sep=" "), turbine, 5.0, 180, float(p))
        for i, p in enumerate(power_values)
    ]
