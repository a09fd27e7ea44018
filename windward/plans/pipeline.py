"""The turbine preset: operators wired into the layers of the telemetry pipeline.

::

    raw ─┬─ cleanse ─┬─ dedupe ─ score ─ bounds ─┬─ validated ─┬─ daily summary
         │           │                           │             └─ anomaly report
         │           └─ rule quarantine          └─ (bounds dropped)
         └─ cast quarantine

Scoring runs **before** the bounds filter by default, so out-of-bounds
survivors take part in their day's baseline; ``bounds_first=True`` applies the
bounds before deduplication and scoring instead.

Every step that applies rules takes them as ``rules``: ``Rule`` objects or a
``{name: SQL predicate}`` mapping.  The physical bounds apply where none are given.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.functions.rules import Rule, all_hold, bounds
from windward.operators import anomalies, casting, duplicates, expectations, summaries
from windward.schema import CLEANSED_COLUMNS, READING_KEY

VALIDATED_COLUMNS = CLEANSED_COLUMNS + ("deviation_sigmas", "is_anomaly")

Rules = Sequence[Rule] | Mapping[str, str] | None


def _rules(rules: Rules) -> list[Rule]:
    return bounds() if rules is None else expectations.as_rules(rules)


def cleanse(raw: DataFrame) -> DataFrame:
    return casting.cleanse(raw)


def cast_quarantine(raw: DataFrame) -> DataFrame:
    return casting.cast_failures(raw)


def within_bounds(cleansed: DataFrame, rules: Rules = None) -> DataFrame:
    """Cleansed rows that keep every rule; an undecidable rule fails."""
    return expectations.expect_all_or_drop(cleansed, _rules(rules))


def out_of_bounds(cleansed: DataFrame, rules: Rules = None) -> DataFrame:
    return cleansed.filter(~all_hold(_rules(rules)))


def survivors(
    cleansed: DataFrame, prefer_in_bounds: bool = True, with_copy_counts: bool = False, rules: Rules = None
) -> DataFrame:
    """One row per reading key, with its UTC ``date``.

    The pick prefers in-bounds copies, then the earliest ingestion, the
    smallest source file and the smallest measures.  With
    ``with_copy_counts`` each key also carries ``_copies`` (its cleansed
    rows) and ``_out_of_bounds`` (those failing a bound).
    """
    order = duplicates.preference(_rules(rules) if prefer_in_bounds else None)
    extra = None
    if with_copy_counts:
        extra = {
            "_copies": F.count(F.lit(1)),
            "_out_of_bounds": F.count_if(~all_hold(_rules(rules))),
        }
    return duplicates.dedupe(anomalies.with_day(cleansed), READING_KEY, order, group_by=("date",), extra=extra)


def scored(cleansed: DataFrame, bounds_first: bool = False, rules: Rules = None) -> DataFrame:
    """Validated readings with the internal ``date`` and ``baseline_mean`` columns.

    Dedupe is an aggregation by reading key; scoring joins each turbine-day's
    aggregates to its survivors.
    """
    if bounds_first:
        base = survivors(within_bounds(cleansed, rules), prefer_in_bounds=False)
        return anomalies.score(base, keep_baseline=True)
    base = survivors(cleansed, rules=rules)
    return within_bounds(anomalies.score(base, keep_baseline=True), rules)


def public(validated: DataFrame) -> DataFrame:
    return validated.select(*VALIDATED_COLUMNS)


def validated_readings(cleansed: DataFrame, bounds_first: bool = False, rules: Rules = None) -> DataFrame:
    return public(scored(cleansed, bounds_first, rules))


def rule_quarantine(cleansed: DataFrame, rules: Rules = None) -> DataFrame:
    """Cleansed rows that break a rule or share their key, every copy, with reasons."""
    counted = duplicates.with_key_count(cleansed, READING_KEY, "_copies")
    single = Rule("single_copy", F.col("_copies") == 1, "duplicate")
    failing = expectations.with_reasons(counted, [*_rules(rules), single])
    return failing.select(*CLEANSED_COLUMNS, "validation_errors_summary")


def daily_summary(validated: DataFrame, more: Mapping[str, Column] | None = None) -> DataFrame:
    return summaries.summarize(validated, "day", more=more)


def anomaly_report(validated: DataFrame) -> DataFrame:
    """``validated`` must be the output of :func:`scored` (it keeps the baseline)."""
    return anomalies.report(validated)
