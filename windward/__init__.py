"""windward: wind-turbine telemetry quality pipeline as Spark DataFrame operators.

Raw CSV lines are typed and checked against named rules, rejects are quarantined
with their reasons, resent readings are collapsed, power is scored against each
turbine-day, and period summaries and data-quality counts are produced.  Every
operator is a plain function from DataFrame to DataFrame that runs on any Spark
cluster; the jobs in :mod:`windward.plans` wire them to stored tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
