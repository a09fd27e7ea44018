"""Landed CSV files held as line records ``(file_path, line_no, line)``.

A file is its lines in ``line_no`` order; line 1 is the header.  Everything
here is expressed with built-in column functions on those records, so a file
is never gathered into one row or one task: the header of each file (one
short row per file) is joined to the file's data lines.

Tokenizing follows the usual CSV rules: commas inside double quotes do not
split, enclosing quotes are removed (a doubled quote inside stands for one),
an empty field is NULL, a trailing carriage return is not data.  Values keep
their white space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.functions.parsing import stripped
from windward.schema import READING_FIELDS

# The header every accepted file must carry, in this order.
PINNED_HEADER = READING_FIELDS

# One field, preceded by a comma: unquoted characters and quoted parts, the last of
# which may be cut off at the end of the line.  Possessive, so that the length of a
# field costs no stack.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'

def _text(line: Column) -> Column:
    """The line without its trailing carriage return (one only; others before it are data)."""
    return F.regexp_replace(line, r"\r\z", "")


def tokens(line: Column) -> Column:
    """Raw fields of a CSV line, quotes still in place.

    A comma is put in front so that every field match starts with one and is
    never empty; the regular-expression engine then cannot skip a field.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _text(line)), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Field value: enclosing quotes removed, doubled quotes undone, empty as NULL."""
    inner = F.regexp_replace(F.regexp_replace(field, r'^"', ""), r'"$', "")
    value = F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(value != "", value)


def header_names(line: Column) -> Column:
    """Normalised names of a header line: BOM and CR removed, trimmed, lower-cased."""
    text = F.regexp_replace(_text(line), "^\ufeff", "")
    return F.transform(F.split(text, ",", -1), lambda n: F.lower(stripped(n)))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file from its line 1: the cleaned header text and its names."""
    first = lines.filter(F.col("line_no") == 1)
    return first.select(
        "file_path",
        F.regexp_replace(_text(F.col("line")), "^\ufeff", "").alias("header"),
        header_names(F.col("line")).alias("names"),
    )


def header_status(heads: DataFrame, pinned: Sequence[str] = PINNED_HEADER) -> DataFrame:
    """Whether each file's header lists exactly the pinned names in order, and why not.

    ``problem`` is NULL when accepted, else ``reordered`` (same names, other
    order), ``extra_columns`` (all pinned names plus others) or
    ``missing_columns`` (a pinned name absent).
    """
    want = F.array(*[F.lit(n) for n in pinned])
    names = F.col("names")
    has_all = F.forall(want, lambda n: F.array_contains(names, n))
    accepted = names == want
    problem = (
        F.when(accepted, F.lit(None).cast("string"))
        .when(has_all & (F.size(names) == len(pinned)), F.lit("reordered"))
        .when(has_all, F.lit("extra_columns"))
        .otherwise(F.lit("missing_columns"))
    )
    return heads.select("file_path", "header", accepted.alias("accepted"), problem.alias("problem"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header."""
    return lines.filter((F.col("line_no") > 1) & (_text(F.col("line")) != ""))


def bind_by_position(lines: DataFrame, names: Sequence[str] = PINNED_HEADER) -> DataFrame:
    """Fields of each line under ``names`` by position; missing trailing fields NULL, extras dropped."""
    t = tokens(F.col("line"))
    return lines.withColumn("_t", t).select(
        *[c for c in lines.columns if c != "line"],
        *[unquote(F.try_element_at(F.col("_t"), F.lit(i + 1))).alias(n) for i, n in enumerate(names)],
    )


def bind_by_name(lines: DataFrame, heads: DataFrame, names: Sequence[str] = PINNED_HEADER) -> DataFrame:
    """Fields of each data line under its own file's header names; NULL where a name is absent.

    The per-file header table is joined to the lines on ``file_path``; it has
    one short row per file, so Spark may broadcast it when its measured size
    allows and shuffle it otherwise.
    """
    h = heads.select(F.col("file_path").alias("_hf"), F.col("names").alias("_names"))
    joined = data_lines(lines).join(h, F.col("file_path") == F.col("_hf"), "inner")
    t = tokens(F.col("line"))

    def pick(name: str) -> Column:
        pos = F.array_position(F.col("_names"), F.lit(name)).cast("int")
        return F.when(pos > 0, unquote(F.try_element_at(F.col("_t"), pos)))

    return joined.withColumn("_t", t).select("file_path", "line_no", *[pick(n).alias(n) for n in names])


def accepted_files(lines: DataFrame, pinned: Sequence[str] = PINNED_HEADER, heads: DataFrame | None = None) -> DataFrame:
    """Paths of files whose header (in ``lines``, or given as ``heads``) matches the pinned one."""
    return header_status(headers(lines) if heads is None else heads, pinned).filter(F.col("accepted")).select("file_path")


def readings_from_lines(
    lines: DataFrame, ingested_at: Column, pinned: Sequence[str] = PINNED_HEADER, heads: DataFrame | None = None
) -> DataFrame:
    """Raw reading rows of accepted files, as text, with lineage.

    Rejected files contribute nothing.  Each non-empty data line gives one row;
    repeated lines give repeated rows.  ``heads`` gives the files' headers where
    ``lines`` does not hold them all.
    """
    ok = accepted_files(lines, pinned, heads).withColumnRenamed("file_path", "_ok")
    kept = data_lines(lines).join(ok, F.col("file_path") == F.col("_ok"), "left_semi")
    bound = bind_by_position(kept, pinned)
    return bound.select(
        *pinned,
        ingested_at.alias("_ingested_at"),
        F.col("file_path").alias("_source_file"),
    )


def bad_lines(lines: DataFrame, width: int = len(PINNED_HEADER), pinned: Sequence[str] = PINNED_HEADER) -> DataFrame:
    """Data lines of accepted files whose field count differs from ``width``."""
    ok = accepted_files(lines, pinned).withColumnRenamed("file_path", "_ok")
    kept = data_lines(lines).join(ok, F.col("file_path") == F.col("_ok"), "left_semi")
    n = F.size(tokens(F.col("line")))
    return kept.withColumn("fields", n.cast("int")).filter(F.col("fields") != width).select(
        "file_path", "line_no", "fields", "line"
    )
