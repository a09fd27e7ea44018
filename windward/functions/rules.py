"""Named row rules and the reasons a row fails them.

A rule is a name and a boolean column.  A rule that evaluates to NULL cannot be
decided and counts as failed, so dropping, naming reasons and counting metrics
all share one definition: :func:`holds`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Rule:
    """A named predicate.  ``label`` is the word used in reason lists."""

    name: str
    predicate: Column
    label: str

    @classmethod
    def sql(cls, name: str, sql: str, label: str | None = None) -> "Rule":
        return cls(name, F.expr(sql), label or name)


def holds(rule: Rule) -> Column:
    """True only when the rule is decided and true; never NULL."""
    return F.coalesce(rule.predicate, F.lit(False))


def failed_names(labelled_failures: list[tuple[str, Column]]) -> Column:
    """Comma-joined labels of the failures that are true, in the given order.

    ``concat_ws`` skips NULLs, and ``when`` without ``otherwise`` is NULL when
    the failure is false, so only failing labels remain.  Empty when none fail.
    """
    return F.concat_ws(",", *[F.when(failed, F.lit(label)) for label, failed in labelled_failures])


def bounds() -> list[Rule]:
    """Physical bounds on a typed reading, all ends inclusive.

    Spark orders NaN above every number, so NaN and +infinity pass the lower
    bounds; -infinity fails.
    """
    return [
        Rule("valid_wind_direction", F.col("wind_direction").between(0, 360), "wind_direction"),
        Rule("valid_wind_speed", F.col("wind_speed") >= 0, "wind_speed"),
        Rule("valid_power_output", F.col("power_output") >= 0, "power_output"),
    ]


def all_hold(rules: list[Rule]) -> Column:
    """True when every rule holds."""
    out = F.lit(True)
    for rule in rules:
        out = out & holds(rule)
    return out
