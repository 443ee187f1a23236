"""Data quality checks for missing or invalid data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.analysis import completeness, correlations, geography, plausibility
from obsflow.queries.inputs import fetched_readings, stored_readings
from obsflow.sources.dataset import read_table


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's hourly time series."""
    return completeness.reading_gaps(stored_readings(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperatures for gaps of up to six hours."""
    return completeness.fill_short_gaps(stored_readings(spark, data_dir))


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freshness and completeness per city, to catch issues that table-level checks miss."""
    return completeness.city_coverage(
        stored_readings(spark, data_dir), read_table(spark, data_dir, "locations")
    )


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physically impossible values and one-hour temperature spikes."""
    return plausibility.implausible_readings(stored_readings(spark, data_dir))


def stuck_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive identical temperature readings for a city."""
    return plausibility.stuck_temperatures(stored_readings(spark, data_dir))


def temperature_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each city's sharpest temperature level shift, which suggests a change of data source."""
    return plausibility.detect_level_shifts(stored_readings(spark, data_dir))


def city_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that appear in multiple countries or have multiple spellings."""
    return plausibility.find_name_collisions(fetched_readings(spark, data_dir))


def summary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose stored summary is missing, orphaned or stale."""
    return plausibility.audit_daily_summaries(
        stored_readings(spark, data_dir),
        read_table(spark, data_dir, "stored_summaries"),
    )


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily mean temperature with the median of the cities within 50 km."""
    return geography.neighbour_temperature_check(stored_readings(spark, data_dir))


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each city's multivariate outliers across temperature, humidity, wind and pressure."""
    return correlations.detect_multivariate_outliers(stored_readings(spark, data_dir))
