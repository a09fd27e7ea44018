"""Data-quality accounting: rule metrics, stage counts, rejects and files.

Every count is an aggregation with partial results on the map side; wide
results are produced in one pass and unpivoted, not by one job per number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windward.functions.parsing import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from windward.functions.rules import Rule, all_hold, holds
from windward.operators import casting
from windward.operators.anomalies import score, with_group_measures


def _unpivot(wide: DataFrame, rows: list[tuple[str, ...]], names: tuple[str, ...]) -> DataFrame:
    """Stack one wide row into several rows; ``rows`` hold literals then column names."""
    parts = []
    for row in rows:
        parts.append(", ".join(row))
    return wide.selectExpr(f"stack({len(rows)}, {', '.join(parts)}) AS ({', '.join(names)})")


def rule_metrics(df: DataFrame, stage: str, rules: list[Rule]) -> DataFrame:
    """Rows passing and failing each rule; an undecidable rule fails."""
    aggs = []
    for i, r in enumerate(rules):
        aggs += [
            F.count_if(holds(r)).alias(f"p{i}"),
            F.count_if(~holds(r)).alias(f"f{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [(f"'{stage}'", f"'{r.name}'", f"p{i}", f"f{i}") for i, r in enumerate(rules)]
    return _unpivot(wide, rows, ("stage", "rule", "passed", "failed"))


def conversion_rules() -> list[Rule]:
    """One rule per landed field: it converts under the strict grammar."""
    return [
        Rule(f"valid_{f}", F.col(casting.typed_name(f)).isNotNull(), f)
        for f in casting.READING_TYPES
    ]


def outcome_counts(raw: DataFrame) -> DataFrame:
    """raw, cast_quarantine, blank_only and cleansed row counts in one pass."""
    o = casting.with_outcome(raw)
    wide = o.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("outcome") == casting.CAST_QUARANTINE).alias("cast_quarantine"),
        F.count_if(F.col("outcome") == casting.BLANK_ONLY).alias("blank_only"),
        F.count_if(F.col("outcome") == casting.CLEANSED).alias("cleansed"),
    )
    rows = [(f"'{n}'", n) for n in ("raw", "cast_quarantine", "blank_only", "cleansed")]
    return _unpivot(wide, rows, ("stage", "rows"))


def scoring_counts(scored_survivors: DataFrame, in_bounds: list[Rule]) -> DataFrame:
    """Counts of every stage after the split, from scored survivors with copy counts.

    ``scored_survivors`` is the deduplicated, scored frame before the bounds
    filter, each key carrying ``_copies`` and ``_out_of_bounds``.  A key's
    rows are all in the rule quarantine when it has several copies, else its
    out-of-bounds copy is.  Counts are taken per turbine-day first (the frame
    is already partitioned that way), which also gives the summary rows.
    """
    ok = all_hold(in_bounds)
    quarantined = F.when(F.col("_copies") > 1, F.col("_copies")).otherwise(F.col("_out_of_bounds"))
    per_day = scored_survivors.groupBy("turbine_id", "date").agg(
        F.sum("_copies").alias("cleansed"),
        F.count(F.lit(1)).alias("survivors"),
        F.count_if(ok).alias("validated"),
        F.count_if(ok & F.col("is_anomaly")).alias("anomalies"),
        F.sum(quarantined).alias("rule_quarantine"),
    )
    return per_day.agg(
        F.sum("cleansed").alias("cleansed"),
        F.sum("survivors").alias("survivors"),
        F.sum("validated").alias("validated"),
        F.sum("anomalies").alias("anomalies"),
        F.sum("rule_quarantine").alias("rule_quarantine"),
        F.count_if(F.col("validated") > 0).alias("summary_rows"),
    )


def reason_counts(pooled: DataFrame) -> DataFrame:
    """Quarantined rows per quarantine, single reason and UTC ingestion day."""
    return (
        pooled.select(
            "quarantine",
            F.explode(F.split("validation_errors_summary", ",")).alias("reason"),
            utc_date("_ingested_at").alias("ingest_date"),
        )
        .groupBy("quarantine", "reason", "ingest_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def run_quality(raw: DataFrame) -> DataFrame:
    """Per ingestion run: files, rows, and their split into cleansed, cast and blank-only."""
    o = casting.with_outcome(raw)
    per_file = o.groupBy("_ingested_at", "_source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("outcome") == casting.CLEANSED).alias("cleansed_rows"),
        F.count_if(F.col("outcome") == casting.CAST_QUARANTINE).alias("cast_quarantined"),
        F.count_if(F.col("outcome") == casting.BLANK_ONLY).alias("blank_only"),
    )
    return per_file.groupBy(F.col("_ingested_at").alias("ingested_at")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("raw_rows").cast("long").alias("raw_rows"),
        F.sum("cleansed_rows").cast("long").alias("cleansed_rows"),
        F.sum("cast_quarantined").cast("long").alias("cast_quarantined"),
        F.sum("blank_only").cast("long").alias("blank_only"),
        (F.sum("cast_quarantined") / F.sum("raw_rows")).alias("invalid_share"),
    )


def file_reconciliation(manifest: DataFrame, raw: DataFrame) -> DataFrame:
    """Every manifest file against the rows ingested from it."""
    o = casting.with_outcome(raw)
    per_file = o.groupBy(F.col("_source_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(F.col("outcome") == casting.CLEANSED).alias("cleansed_rows"),
        F.count_if(F.col("outcome") == casting.CAST_QUARANTINE).alias("cast_quarantined"),
    )
    joined = manifest.select("file_path", "site_code", "file_date", "declared_rows").join(
        per_file, "file_path", "left"
    )
    landed = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("long")
    missing = F.when(landed > 0, F.col("declared_rows") - landed)
    status = (
        F.when(landed == 0, F.lit("not_ingested"))
        .when(missing > 0, F.lit("short"))
        .when(missing < 0, F.lit("extra"))
        .otherwise(F.lit("complete"))
    )
    return joined.select(
        "file_path",
        "site_code",
        "file_date",
        "declared_rows",
        landed.alias("landed_rows"),
        F.coalesce(F.col("cleansed_rows"), F.lit(0)).cast("long").alias("cleansed_rows"),
        F.coalesce(F.col("cast_quarantined"), F.lit(0)).cast("long").alias("cast_quarantined"),
        missing.cast("long").alias("missing_rows"),
        status.alias("status"),
    )


def quarantine_outliers(manifest: DataFrame, raw: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Files whose cast-quarantine share lies far above the usual share of their site's files.

    ``offences`` counts such files of the same site and data group.  Files
    without landed rows have no share and are not judged.
    """
    files = file_reconciliation(manifest, raw).filter(F.col("landed_rows") > 0)
    files = files.join(manifest.select("file_path", "data_group"), "file_path").withColumns(
        {"quarantined_rows": F.col("cast_quarantined"), "quarantine_share": F.col("cast_quarantined") / F.col("landed_rows")}
    )
    scored = score(files, "quarantine_share", ["site_code"], threshold, keep_baseline=True)
    far = scored.filter(F.col("deviation_sigmas") > threshold).withColumnRenamed("baseline_mean", "site_share")
    return with_group_measures(far, ["site_code", "data_group"], {"offences": F.count(F.lit(1))}).select(
        "file_path",
        "site_code",
        "data_group",
        "landed_rows",
        "quarantined_rows",
        "quarantine_share",
        "site_share",
        "deviation_sigmas",
        "offences",
    )


def late_files(manifest: DataFrame, due_hour: int = 10, due_minute: int = 15) -> DataFrame:
    """Files that landed after the daily run due to ingest them (the next day, UTC)."""
    due_micros = (F.unix_date("file_date").cast("long") + 1) * MICROS_PER_DAY + (
        due_hour * 3600 + due_minute * 60
    ) * 1_000_000
    late_micros = F.unix_micros("landed_at") - due_micros
    return manifest.filter(late_micros > 0).select(
        "file_path",
        "site_code",
        "file_date",
        "landed_at",
        (late_micros / MICROS_PER_HOUR).alias("hours_late"),
    )


def arrival_lags(cleansed: DataFrame) -> DataFrame:
    """Cleansed rows per reading date and whole days until ingestion."""
    reading_date = utc_date("timestamp")
    lag = F.datediff(utc_date("_ingested_at"), reading_date)
    return cleansed.groupBy(reading_date.alias("reading_date"), lag.cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def clock_faults(cleansed: DataFrame, stale_days: int = 30) -> DataFrame:
    """Readings stamped after their ingestion, or more than ``stale_days`` days before it."""
    ts = F.unix_micros("timestamp")
    ing = F.unix_micros("_ingested_at")
    reason = F.when(ts > ing, F.lit("future")).when(ts < ing - stale_days * MICROS_PER_DAY, F.lit("stale"))
    return (
        cleansed.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*cleansed.columns, "reason")
    )


def review_sample(pooled: DataFrame, per_group: int = 50, salts: int = 64, seed: int | None = None) -> DataFrame:
    """Up to ``per_group`` rows drawn uniformly without replacement per quarantine and leading reason.

    Each row draws a uniform key; a group's sample is its rows with the
    smallest keys.  A hot group is first split into ``salts`` buckets, each
    keeping its own smallest ``per_group``; the final pick works on at most
    ``per_group * salts`` rows per group.
    """
    keyed = pooled.withColumns(
        {
            "reason": F.split("validation_errors_summary", ",").getItem(0),
            "_u": F.rand(seed),
            "_salt": F.floor(F.rand(None if seed is None else seed + 1) * salts),
        }
    )
    group = ["quarantine", "reason"]
    first = keyed.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy("_u"))
    ).filter(F.col("_r") <= per_group)
    final = first.withColumn("_r", F.row_number().over(Window.partitionBy(*group).orderBy("_u"))).filter(
        F.col("_r") <= per_group
    )
    return final.select("quarantine", "reason", "validation_errors_summary", "_ingested_at", "_source_file")
