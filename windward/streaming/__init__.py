"""Incremental ingestion and streaming queries with durable progress."""
