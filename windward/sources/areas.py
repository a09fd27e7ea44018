"""Landing areas whose column names nobody declared.

An area learns its names from the header of its first file and stores them.  Later
files, in this run and all others, must list the same names in the same order;
others are refused whole and reported.  Every area may have names of its own, so the
rows of all areas share one table that keeps a row's values as an array, and
:func:`area_table` gives an area's rows one column for each name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.functions.parsing import stripped
from windward.sources import landing, storage

_TEXT, _TEXTS = T.StringType(), T.ArrayType(T.StringType())


def _schema(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


NAMES_SCHEMA = _schema(area=_TEXT, names=_TEXTS)
REFUSED_SCHEMA = _schema(file_path=_TEXT, area=_TEXT, header=_TEXT, _ingested_at=T.TimestampType())
ROWS_SCHEMA = _schema(area=_TEXT, file_path=_TEXT, line_no=T.IntegerType(), values=_TEXTS, _ingested_at=T.TimestampType())


def learned_names(spark: SparkSession, folder: str) -> DataFrame:
    """The names that each area has learned: area, names."""
    return storage.read_batches(spark, f"{folder}/names", NAMES_SCHEMA)


def refused_files(spark: SparkSession, folder: str) -> DataFrame:
    return storage.read_batches(spark, f"{folder}/refused", REFUSED_SCHEMA)


def rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows of all areas, each with its values in the order of its area's names."""
    return storage.read_batches(spark, f"{folder}/rows", ROWS_SCHEMA)


def area_table(spark: SparkSession, folder: str, area: str) -> DataFrame:
    """One area's rows with lineage and a column for each learned name."""
    names = learned_names(spark, folder).where(F.col("area") == area).first()["names"]
    columns = [F.try_element_at("values", F.lit(i + 1)).alias(name) for i, name in enumerate(names)]
    return rows(spark, folder).where(F.col("area") == area).select(*columns, F.col("file_path").alias("_source_file"), "_ingested_at")


def _same(a: Column, b: Column) -> Column:
    return F.transform(a, F.lower) == F.transform(b, F.lower)


def ingest(spark: SparkSession, lines: DataFrame, files: DataFrame, folder: str) -> None:
    """Take in the files of ``lines`` (file_path, line_no, line) not taken before.

    ``files`` (file_path, area, file_date) says which area a file belongs to;
    files it lacks are left out.  An area's first file is that with the smallest date,
    then path, whose header has neither an empty name nor one name twice in any
    case.  Tables under ``folder`` are appended to in the order names, refused files,
    rows, so a run stopped between them goes on where it was.
    """
    known = refused_files(spark, folder).select("file_path").union(rows(spark, folder).select("file_path"))
    new = files.select("file_path", "area", "file_date").join(known, "file_path", "left_anti")
    text = F.regexp_replace(F.regexp_replace("line", r"\r\z", ""), "^\ufeff", "")
    heads = lines.where("line_no = 1").select("file_path", text.alias("header"))
    heads = heads.withColumn("own", F.transform(F.split("header", ",", -1), stripped)).join(new, "file_path").checkpoint()

    sound = ~F.array_contains("own", "") & (F.size("own") == F.size(F.array_distinct(F.transform("own", F.lower))))
    first = F.min_by("own", F.struct("file_date", "file_path")).alias("names")
    fresh = heads.where(sound).join(learned_names(spark, folder), "area", "left_anti").groupBy("area").agg(first)
    _append(fresh, f"{folder}/names")

    judged = heads.join(learned_names(spark, folder), "area", "left").withColumn("accepted", F.coalesce(_same(F.col("own"), F.col("names")), F.lit(False)))
    stamp = F.current_timestamp().alias("_ingested_at")
    _append(judged.where("not accepted").select("file_path", "area", "header", stamp), f"{folder}/refused")

    taken = judged.where("accepted").select("file_path", "area", F.size("names").alias("width"))
    fields = landing.tokens(F.col("line"))
    places = F.sequence(F.lit(1), F.col("width"))
    found = landing.data_lines(lines).join(taken, "file_path").withColumn("fields", fields)
    values = F.transform(places, lambda i: landing.unquote(F.try_element_at("fields", i)))
    _append(found.select("area", "file_path", "line_no", values.alias("values"), stamp), f"{folder}/rows")


def _append(df: DataFrame, table_dir: str) -> None:
    """Append a batch, if there is anything in it."""
    if not (df := df.checkpoint()).isEmpty():
        storage.publish_batch(df, table_dir, storage.next_batch_id(df.sparkSession, table_dir))
