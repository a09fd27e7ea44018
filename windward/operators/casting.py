"""Typing landed text rows, and splitting them into cleansed and cast-quarantined.

Every landed row ends in exactly one of three places:

* **cleansed**: all five fields convert; the typed values replace the text;
* **cast quarantine**: some non-blank field fails to convert; the original text
  is kept and the failing fields are named;
* **blank-only**: the only faults are blank (NULL) fields; such a row has no bad
  value to inspect and is counted, not stored.

All of it is row-local: no shuffle, and it works on batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.functions.parsing import convert
from windward.functions.rules import failed_names
from windward.schema import LINEAGE, READING_FIELDS, READING_TYPES

CLEANSED = "cleansed"
CAST_QUARANTINE = "cast_quarantine"
BLANK_ONLY = "blank_only"


def typed_name(field: str) -> str:
    return f"{field}_typed"


def add_typed(df: DataFrame, types: dict[str, str] = READING_TYPES) -> DataFrame:
    """Add ``<field>_typed`` beside each field; NULL where conversion fails."""
    return df.withColumns({typed_name(f): convert(F.col(f), t) for f, t in types.items()})


def project_typed(df: DataFrame, types: dict[str, str] = READING_TYPES) -> DataFrame:
    """Replace the text fields by their typed values, keeping lineage."""
    keep = [c for c in LINEAGE if c in df.columns]
    return df.select(*[F.col(typed_name(f)).alias(f) for f in types], *keep)


def all_converted(types: dict[str, str] = READING_TYPES) -> Column:
    out = F.lit(True)
    for f in types:
        out = out & F.col(typed_name(f)).isNotNull()
    return out


def conversion_failures(types: dict[str, str] = READING_TYPES) -> Column:
    """Names of the non-blank fields that failed to convert, comma-joined."""
    return failed_names(
        [(f, F.col(typed_name(f)).isNull() & F.col(f).isNotNull()) for f in types]
    )


def cleanse(raw: DataFrame, types: dict[str, str] = READING_TYPES) -> DataFrame:
    """Rows whose fields all convert, typed, with lineage unchanged.

    A filter on the converted values would be pushed below the projection
    and convert every field twice.  Instead each valid row yields a
    one-element array (an invalid one yields NULL, which ``inline`` expands to
    no row), so each field is converted once.
    """
    keep = [c for c in LINEAGE if c in raw.columns]
    typed = add_typed(raw, types)
    row = F.struct(*[F.col(typed_name(f)).alias(f) for f in types], *[F.col(c) for c in keep])
    return typed.select(F.inline(F.when(all_converted(types), F.array(row))))


def cast_failures(raw: DataFrame, types: dict[str, str] = READING_TYPES) -> DataFrame:
    """Rows with a non-blank field that fails to convert, as the original text.

    ``validation_errors_summary`` names each such field in field order.
    """
    keep = [c for c in LINEAGE if c in raw.columns]
    return (
        add_typed(raw, types)
        .withColumn("validation_errors_summary", conversion_failures(types))
        .filter(F.col("validation_errors_summary") != "")
        .select(*types.keys(), "validation_errors_summary", *keep)
    )


def row_outcome(types: dict[str, str] = READING_TYPES) -> Column:
    """Which of cleansed, cast quarantine and blank-only a typed row falls in."""
    return (
        F.when(all_converted(types), F.lit(CLEANSED))
        .when(conversion_failures(types) != "", F.lit(CAST_QUARANTINE))
        .otherwise(F.lit(BLANK_ONLY))
    )


def with_outcome(raw: DataFrame, types: dict[str, str] = READING_TYPES) -> DataFrame:
    """The raw rows with an ``outcome`` column, for counting."""
    return add_typed(raw, types).withColumn("outcome", row_outcome(types))


def field_audit(raw: DataFrame, fields=READING_FIELDS, types: dict[str, str] = READING_TYPES) -> DataFrame:
    """Blank, malformed and convertible value counts of each field.

    One aggregation pass, then an unpivot into one row per field.
    """
    typed = add_typed(raw, types)
    aggs = []
    for f in fields:
        t = F.col(typed_name(f))
        aggs += [
            F.count_if(F.col(f).isNull()).alias(f"{f}__nulls"),
            F.count_if(F.col(f).isNotNull() & t.isNull()).alias(f"{f}__invalid"),
            F.count_if(t.isNotNull()).alias(f"{f}__valid"),
        ]
    wide = typed.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__nulls`, `{f}__invalid`, `{f}__valid`" for f in fields)
    return wide.selectExpr(f"stack({len(fields)}, {stack}) AS (column_name, nulls, invalid, valid)")
