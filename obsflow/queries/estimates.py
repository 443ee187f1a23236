"""Fast approximate queries for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.analysis import estimates
from obsflow.models.analogs import find_analog_days
from obsflow.queries.inputs import fetched_readings, stored_readings


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of every measure per country."""
    return estimates.measure_quantiles(stored_readings(spark, data_dir))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reading counts per fetch day and cumulatively, to measure fetch overlap."""
    return estimates.distinct_readings(fetched_readings(spark, data_dir))


def approx_most_fetched_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top ten cities by share of fetched rows."""
    return estimates.most_fetched_cities(fetched_readings(spark, data_dir))


def sample_readings_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 readings per city, small enough for charts."""
    return estimates.sample_per_city(stored_readings(spark, data_dir))


def approx_analog_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city's latest complete day, find the five most similar earlier days across all cities."""
    return find_analog_days(stored_readings(spark, data_dir))
