"""Named expectations on rows: keep passing rows, name failures, show what was dropped.

Rules are :class:`windward.functions.rules.Rule` objects or SQL predicates
keyed by name.  A rule that evaluates to NULL counts as failed everywhere.
These work on batch and streaming frames alike.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.functions.rules import Rule, all_hold, failed_names, holds


def as_rules(rules: Sequence[Rule] | Mapping[str, str]) -> list[Rule]:
    """Rules from ``Rule`` objects, or from a ``{name: sql predicate}`` mapping."""
    if isinstance(rules, Mapping):
        return [Rule.sql(name, sql) for name, sql in rules.items()]
    return list(rules)


def expect_all_or_drop(df: DataFrame, rules: Sequence[Rule] | Mapping[str, str]) -> DataFrame:
    """Rows for which every rule holds."""
    return df.filter(all_hold(as_rules(rules)))


def with_reasons(df: DataFrame, rules: Sequence[Rule] | Mapping[str, str], name: str = "validation_errors_summary") -> DataFrame:
    """Rows failing at least one rule, with the failing labels in rule order, comma-joined."""
    labelled = [(r.label, ~holds(r)) for r in as_rules(rules)]
    return df.withColumn(name, failed_names(labelled)).filter(F.col(name) != "")


def dropped(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows of ``before`` that ``after`` does not hold (EXCEPT DISTINCT)."""
    return before.subtract(after)
