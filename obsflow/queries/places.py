"""Geospatial queries over locations and cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.analysis import geography
from obsflow.queries.inputs import stored_readings
from obsflow.sources.dataset import read_table


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's three nearest neighbours, to use as fallbacks when its fetch fails."""
    return geography.nearest_locations(read_table(spark, data_dir, "locations"))


def group_duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate location records so that each place only needs to be fetched once."""
    return geography.group_duplicate_locations(read_table(spark, data_dir, "locations"))


def gridded_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily temperatures onto a one-degree grid for maps."""
    return geography.gridded_temperature(stored_readings(spark, data_dir))


def nearby_city_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature correlations between cities within 50 km of each other."""
    return geography.nearby_correlations(stored_readings(spark, data_dir))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rain systems across neighbouring cities and consecutive days."""
    return geography.rain_systems(stored_readings(spark, data_dir))


def lapse_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress temperature on elevation and distance from the equator for each day."""
    return geography.lapse_rates(stored_readings(spark, data_dir))
