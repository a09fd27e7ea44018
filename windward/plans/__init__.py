"""Operators wired into the telemetry pipeline, and jobs over stored tables."""
