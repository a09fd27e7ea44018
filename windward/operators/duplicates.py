"""Resent readings: picking one copy per key, and describing repeated keys.

A key can repeat many times (a resend storm), so every operator here reduces
copies with an aggregation, whose partial step runs before the shuffle.  No
window ever holds all copies of one key in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windward.functions.parsing import utc_date

from windward.functions.rules import Rule, all_hold
from windward.schema import MEASURES, READING_KEY


def preference(in_bounds: list[Rule] | None = None) -> list[Column | str]:
    """Order in which resent copies of a reading are preferred.

    In-bounds copies first (when rules are given), then the earliest ingestion,
    the smallest source file, then the smallest measures.  Every column of a
    cleansed row takes part, so copies that tie are identical.
    """
    order: list[Column | str] = []
    if in_bounds:
        order.append(F.when(all_hold(in_bounds), F.lit(0)).otherwise(F.lit(1)))
    order += ["_ingested_at", "_source_file", *MEASURES]
    return order


def dedupe(
    df: DataFrame,
    keys: Sequence[str] = READING_KEY,
    order: Sequence[Column | str] | None = None,
    group_by: Sequence[str] = (),
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per key: the first by ``order`` (a repeatable choice).

    ``order`` lists column names or expressions, most significant first.
    Implemented as ``min(struct(order..., rest of row...))`` grouped by key,
    which Spark evaluates partially on each map task, so a hot key is
    collapsed before it is shuffled.  ``group_by`` adds columns that are
    functions of the key (such as the reading's day) so they survive the
    grouping.  ``extra`` adds further per-key aggregates (such as the number
    of copies) computed in the same aggregation.  Applying it to its own
    output changes nothing.
    """
    order = list(order) if order is not None else preference()
    grouped = [*keys, *group_by]
    named = [o for o in order if isinstance(o, str)]
    fields = []
    for i, o in enumerate(order):
        fields.append(F.col(o) if isinstance(o, str) else o.alias(f"_rank{i}"))
    rest = [c for c in df.columns if c not in grouped and c not in named]
    fields += [F.col(c) for c in rest]
    extra = extra or {}
    picked = df.groupBy(*grouped).agg(
        F.min(F.struct(*fields)).alias("_pick"), *[agg.alias(name) for name, agg in extra.items()]
    )
    return picked.select(
        *[F.col(c) if c in grouped else F.col(f"_pick.{c}").alias(c) for c in df.columns], *extra
    )


def key_counts(df: DataFrame, keys: Sequence[str] = READING_KEY) -> DataFrame:
    """Number of rows per key (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def with_key_count(df: DataFrame, keys: Sequence[str] = READING_KEY, name: str = "copies") -> DataFrame:
    """Each row with the number of rows sharing its key.

    Counts are aggregated first (partial results before the shuffle) and
    only keys held more than once are joined back, a small share of all
    keys; other rows get 1.  Adaptive execution splits a skewed key on the
    row side of the join, so a hot key does not sit in one task.
    """
    repeated = key_counts(df, keys).filter(F.col("copies") > 1).withColumnRenamed("copies", name)
    joined = df.join(repeated, list(keys), "left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(1).cast("long")))


def repeated_keys(cleansed: DataFrame, keys: Sequence[str] = READING_KEY) -> DataFrame:
    """Every key held by more than one row, with how its copies differ.

    ``payloads`` counts distinct measure triples (NaN equals NaN), ``files``
    distinct source files.  Identical copies are first collapsed by an
    aggregation whose partial step runs before the shuffle, and keys held once are
    left out, so the distinct counts work on one row per payload and file of the others.
    """
    collapsed = cleansed.groupBy(*keys, *MEASURES, "_source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )
    copies = F.sum("n").over(Window.partitionBy(*keys))
    repeated = collapsed.withColumn("copies", copies).filter(F.col("copies") > 1)
    return repeated.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("copies"),
        F.count_distinct(F.struct(*MEASURES)).cast("long").alias("payloads"),
        F.count_distinct("_source_file").cast("long").alias("files"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )


def resend_rates(cleansed: DataFrame, by: str = "reading_date") -> DataFrame:
    """Per UTC reading day: rows, distinct keys, resent rows and conflicting keys.

    ``resent_rows`` is rows minus keys; a key conflicts when its copies carry
    more than one measure triple (NaN equal to NaN).  Copies are collapsed
    per payload and then per key by aggregations with map-side partial
    results, so a resend storm of one key costs one row after the first step.
    """
    from windward.functions.parsing import utc_date

    per_payload = cleansed.groupBy(*READING_KEY, *MEASURES).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_payload.groupBy(*READING_KEY).agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("payloads")
    )
    return (
        per_key.groupBy(utc_date("timestamp").alias(by))
        .agg(
            F.sum("copies").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("keys"),
            F.count_if(F.col("payloads") > 1).cast("long").alias("conflicting_keys"),
        )
        .withColumn("resent_rows", F.col("rows") - F.col("keys"))
        .withColumn("resend_share", F.col("resent_rows") / F.col("rows"))
        .select(by, "rows", "keys", "resent_rows", "conflicting_keys", "resend_share")
    )


def day_resends(cleansed: DataFrame) -> DataFrame:
    """Resent rows per turbine and UTC day, split into repeats within a file and across files.

    Counts per reading and file are aggregated first, so a storm of one reading
    is one row before the turbine-day is summed.
    """
    key = ["turbine_id", utc_date("timestamp").alias("date"), "timestamp"]
    per_file = cleansed.groupBy(*key, "_source_file").agg(F.count(F.lit(1)).alias("rows"))
    per_reading = per_file.groupBy("turbine_id", "date", "timestamp").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files")
    )
    per_day = per_reading.groupBy("turbine_id", "date").agg(
        F.sum("rows").alias("cleansed_rows"),
        (F.sum("rows") - F.count(F.lit(1))).alias("resent_rows"),
        (F.sum("rows") - F.sum("files")).alias("same_file_resends"),
    )
    return per_day.select(
        "*",
        (F.col("resent_rows") - F.col("same_file_resends")).alias("other_file_resends"),
        (F.col("resent_rows") / F.col("cleansed_rows")).alias("resent_share"),
    )
