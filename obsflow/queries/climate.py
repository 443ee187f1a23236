"""City- and country-level climate analytics over the stored readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from obsflow.analysis import (
    correlations,
    countries,
    extremes,
    precipitation,
    temperature,
    wind,
)
from obsflow.queries.inputs import stored_readings


def calendar_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling temperature and precipitation over seven calendar days."""
    return temperature.calendar_rolling_week(stored_readings(spark, data_dir))


def hottest_cities_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities in the top ten temperature ranks for each day, including ties."""
    return temperature.hottest_cities(stored_readings(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's typical conditions by hour of day."""
    return temperature.diurnal_profile(stored_readings(spark, data_dir))


def city_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of each city's hourly temperatures."""
    return temperature.temperature_percentiles(stored_readings(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly heating and cooling degree days and frost days for each city."""
    return temperature.degree_days(stored_readings(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's monthly metrics with the same days one year earlier."""
    return temperature.year_over_year(stored_readings(spark, data_dir))


def city_temperature_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's temperature trend from a linear fit to its daily means."""
    return temperature.temperature_slopes(stored_readings(spark, data_dir))


def trailing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous days, using only the preceding 30 days as the baseline."""
    return extremes.flag_trailing_anomalies(stored_readings(spark, data_dir))


def anomaly_flag_changes(
    spark: SparkSession, data_dir: str, loaded_since: dt.date = dt.date(2026, 10, 14)
) -> DataFrame:
    """Return the published anomaly flags that changed because of newly loaded readings."""
    return extremes.anomaly_flag_changes(stored_readings(spark, data_dir), loaded_since)


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heat waves: three or more consecutive days that are unusually hot for the city."""
    return extremes.warm_spells(stored_readings(spark, data_dir))


def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a city set a new temperature record."""
    return extremes.record_days(stored_readings(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's dry days and find its longest dry spell."""
    return precipitation.dry_spells(stored_readings(spark, data_dir))


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wet hours into rain events with their time range, total and peak precipitation."""
    return precipitation.rain_events(stored_readings(spark, data_dir))


def peak_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's maximum rainfall over 1-, 6-, 24- and 72-hour windows."""
    return precipitation.peak_rainfall(stored_readings(spark, data_dir))


def wind_category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly transition probabilities between wind categories for each country."""
    return wind.category_transitions(stored_readings(spark, data_dir))


def country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics by country and month, with subtotals and a grand total."""
    return countries.country_month_rollup(stored_readings(spark, data_dir))


def balanced_country_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperatures per country, adjusted for cities that start or stop reporting."""
    return countries.balanced_temperature(stored_readings(spark, data_dir))


def measure_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the six measures and their explained variance."""
    return correlations.principal_components(stored_readings(spark, data_dir))
