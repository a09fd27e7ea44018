"""Questions about consecutive readings of a turbine: gaps, runs and neighbours.

Consecutive means adjacent in the turbine's timestamp order, across midnight.
Windows over a turbine's whole history would put a busy turbine in one task,
so every row-level window here is keyed by turbine-day (bounded by the sensor
clock), and the links between days are made on a per-turbine-day table, of
which a turbine has one row per reporting day.  That small table is then
joined back on ``(turbine_id, date)``, the key the rows are already
partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windward.functions.parsing import is_finite, seconds_between
from windward.sources import storage

DAY = ("turbine_id", "date")


def _in_day():
    return Window.partitionBy(*DAY).orderBy("timestamp")


def _over_days(preceding_only: bool = False):
    w = Window.partitionBy("turbine_id").orderBy("date")
    return w.rowsBetween(Window.unboundedPreceding, -1) if preceding_only else w


def gaps(validated: DataFrame, registry: DataFrame, factor: float = 3.0) -> DataFrame:
    """Pairs of consecutive readings further apart than ``factor`` nominal intervals.

    Only the timestamps are needed; they are checkpointed once for the
    within-day and across-day branches.
    """
    validated = storage.materialize(validated.select(*DAY, "timestamp"))
    within = validated.select(
        "turbine_id",
        F.lag("timestamp").over(_in_day()).alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
    ).filter(F.col("gap_start").isNotNull())
    days = validated.groupBy(*DAY).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    across = days.select(
        "turbine_id",
        F.lag("last_ts").over(_over_days()).alias("gap_start"),
        F.col("first_ts").alias("gap_end"),
    ).filter(F.col("gap_start").isNotNull())
    reg = registry.select(F.col("turbine_id").alias("_reg_id"), "report_interval_s")
    pairs = within.unionByName(across).withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    return (
        pairs.join(reg, pairs["turbine_id"] == reg["_reg_id"], "inner")
        .filter(F.col("gap_seconds") > F.lit(factor) * F.col("report_interval_s"))
        .select("turbine_id", "gap_start", "gap_end", "gap_seconds")
    )


def with_run_start(rows: DataFrame, value: Column) -> DataFrame:
    """Label maximal stretches of consecutive rows that share a non-NULL ``value``.

    A row continues the stretch of the row before it when both values are
    non-NULL and equal; NaN never continues one.  Each member row gets
    ``run_start``, the timestamp of its stretch's first row; rows whose value
    is NULL get NULL.  Stretches may cross midnight and span many days.
    The labelled rows feed both the per-day table and the join back, so they
    are checkpointed once into the session's checkpoint folder.
    """
    v = F.when(~F.isnan(value.cast("double")), value)
    w = _in_day()
    step = rows.withColumn("_v", v).withColumns(
        {"_prev_v": F.lag("_v").over(w), "_rn": F.row_number().over(w)}
    )
    continues = F.col("_prev_v").isNotNull() & (F.col("_prev_v") == F.col("_v"))
    step = storage.materialize(
        step.withColumn(
            "_inner_start",
            F.when(F.col("_rn") > 1, F.col("_v").isNotNull() & ~F.coalesce(continues, F.lit(False))),
        )
    )
    days = step.groupBy(*DAY).agg(
        F.min("timestamp").alias("_first_ts"),
        F.min_by("_v", "timestamp").alias("_first_v"),
        F.max_by("_v", "timestamp").alias("_last_v"),
        F.max(F.when(F.col("_inner_start"), F.col("timestamp"))).alias("_last_inner_start"),
    )
    prev_last = F.lag("_last_v").over(_over_days())
    first_continues = prev_last.isNotNull() & (prev_last == F.col("_first_v"))
    days = days.withColumn(
        "_first_start", F.col("_first_v").isNotNull() & ~F.coalesce(first_continues, F.lit(False))
    )
    days = days.withColumn(
        "_day_last_start",
        F.greatest(F.col("_last_inner_start"), F.when(F.col("_first_start"), F.col("_first_ts"))),
    ).withColumn(
        "_carried", F.last("_day_last_start", ignorenulls=True).over(_over_days(preceding_only=True))
    )
    linked = step.join(days.select(*DAY, "_first_start", "_carried"), list(DAY), "inner")
    start = F.when(F.col("_rn") == 1, F.col("_first_start")).otherwise(F.col("_inner_start"))
    upto = _in_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_day_start = F.last(F.when(start, F.col("timestamp")), ignorenulls=True).over(upto)
    return linked.withColumn(
        "run_start", F.when(F.col("_v").isNotNull(), F.coalesce(in_day_start, F.col("_carried")))
    ).drop("_v", "_prev_v", "_rn", "_inner_start", "_first_start", "_carried")


def stuck_runs(validated: DataFrame, min_length: int = 6) -> DataFrame:
    """Stretches of at least ``min_length`` consecutive equal positive power values."""
    power = F.col("power_output")
    labelled = with_run_start(validated, F.when(power > 0, power))
    return (
        labelled.filter(F.col("run_start").isNotNull())
        .groupBy("turbine_id", "run_start")
        .agg(
            F.max("timestamp").alias("run_end"),
            F.count(F.lit(1)).alias("readings"),
            F.min("power_output").alias("power_output"),
        )
        .filter(F.col("readings") >= min_length)
        .select("turbine_id", "run_start", "run_end", "readings", "power_output")
    )


def anomaly_runs(validated: DataFrame) -> DataFrame:
    """Stretches of consecutive anomalous readings, with the largest |score| in each."""
    labelled = with_run_start(validated, F.when(F.col("is_anomaly"), F.lit(1)))
    return (
        labelled.filter(F.col("run_start").isNotNull())
        .groupBy("turbine_id", "run_start")
        .agg(
            F.max("timestamp").alias("run_end"),
            F.count(F.lit(1)).alias("readings"),
            F.max(F.abs("deviation_sigmas")).alias("max_abs_deviation"),
        )
        .select("turbine_id", "run_start", "run_end", "readings", "max_abs_deviation")
    )


def neighbours(validated: DataFrame, reach: int = 5) -> DataFrame:
    """The ``reach`` readings before and after each anomaly of the same turbine.

    Rows get a position in their turbine's order from per-day counts.  Only
    rows that can be a neighbour are kept before the join: those within
    ``reach`` of an anomaly on the same day, and the first and last ``reach``
    rows of each day (which can neighbour an anomaly on another day; every day
    has such rows, so the day counts come from them too).  The join is on
    ``(turbine_id, position)``, which is unique, so no key is hot.  The
    candidates are checkpointed into the session's checkpoint folder.
    """
    w = _in_day()
    near = w.rowsBetween(-reach, reach)
    rows = validated.withColumns(
        {
            "_rn": F.row_number().over(w),
            "_n": F.count(F.lit(1)).over(Window.partitionBy(*DAY)),
            "_near": F.max(F.col("is_anomaly").cast("int")).over(near),
        }
    )
    keep = (F.col("_near") == 1) | (F.col("_rn") <= reach) | (F.col("_rn") > F.col("_n") - reach)
    # Candidates are a small share of the readings; materialising them once
    # keeps the branches below from recomputing the readings.
    cand = storage.materialize(
        rows.filter(keep).select(*DAY, "timestamp", "power_output", "is_anomaly", "_rn", "_n")
    )
    days = (
        cand.groupBy(*DAY)
        .agg(F.max("_n").alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(_over_days(preceding_only=True)), F.lit(0)))
        .select(*DAY, "_offset")
    )
    placed = cand.join(days, list(DAY), "inner").withColumn("_pos", F.col("_offset") + F.col("_rn"))
    offsets = [k for k in range(-reach, reach + 1) if k != 0]
    targets = placed.filter(F.col("is_anomaly")).select(
        "turbine_id",
        F.col("timestamp").alias("anomaly_timestamp"),
        F.explode(F.array(*[F.lit(k) for k in offsets])).alias("position"),
        "_pos",
    ).withColumn("_target", F.col("_pos") + F.col("position"))
    found = placed.select(
        F.col("turbine_id").alias("_tid"),
        F.col("_pos").alias("_npos"),
        F.col("timestamp").alias("neighbor_timestamp"),
        "power_output",
        "is_anomaly",
    )
    return targets.join(
        found, (targets["turbine_id"] == found["_tid"]) & (targets["_target"] == found["_npos"]), "inner"
    ).select(
        "anomaly_timestamp",
        "turbine_id",
        F.col("position").cast("int"),
        "neighbor_timestamp",
        "power_output",
        "is_anomaly",
    )


def regular_series(validated: DataFrame, minutes: int = 10) -> DataFrame:
    """Each turbine's mean speed and power in slots of ``minutes``, without a break.

    The series runs from the turbine's first slot with a reading to its last.  An empty
    slot lies on the straight line between the nearest slots with readings, and
    ``gap_slots`` tells how many empty ones lie there in a row.  Readings with a NaN or
    infinite measure take no part.  Readings are reduced to slots first, so a turbine's
    timeline holds one row per slot however often it reports.
    """
    width = minutes * 60 * 1_000_000
    micros = F.unix_micros("timestamp")
    measures = ("wind_speed", "power_output")
    finite = validated.filter(is_finite("wind_speed") & is_finite("power_output"))
    slots = finite.groupBy("turbine_id", (micros - F.pmod(micros, F.lit(width))).alias("slot")).agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(m).alias(m) for m in measures]
    )
    timeline = Window.partitionBy("turbine_id").orderBy("slot")
    after = {f"next_{c}": F.lead(c).over(timeline) for c in ("slot", *measures)}
    steps = F.coalesce(F.call_function("div", F.col("next_slot") - F.col("slot"), F.lit(width)), F.lit(1))
    filled = slots.withColumns(after).withColumn("steps", steps)
    filled = filled.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
    own, share = F.col("step") == 0, F.col("step") / F.col("steps")
    return filled.select(
        "turbine_id",
        F.timestamp_micros(F.col("slot") + F.col("step") * width).alias("slot_start"),
        F.when(own, F.col("readings")).otherwise(0).alias("readings"),
        *[F.when(own, F.col(m)).otherwise(F.col(m) * (1 - share) + F.col(f"next_{m}") * share).alias(m) for m in measures],
        F.when(own, 0).otherwise(F.col("steps") - 1).cast("long").alias("gap_slots"),
    )
