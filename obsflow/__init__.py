"""Hourly weather observations on Spark: ingestion, loading, analytics, streaming and models."""

__version__ = "0.1.0"
