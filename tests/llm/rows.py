"""Small document tables that the corpus tests build themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Documents 0, 1, 2, ... with the given texts."""
    rows = [(i, t, "en", f"src{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


#: Made-up texts with the odd cases every operator has to take: none, empty,
#: blank, one character, repeated, non-Latin, control characters, very long.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "the same words twice over here",
    "the same words twice over here",
    "Größe und Maß, çà et là",
    "日本語のテキスト 12345",
    "line\r\nline\x00\x85 end",
    "word " * 30_000,
    "x" * 100_000,
    "7" * 60_000,
]
