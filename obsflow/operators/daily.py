"""Aggregate hourly readings into daily metrics.

The roll-up uses map-side partial aggregation, so skew across cities does not affect its cost. The
output has at most one row per city and day, about 36,500 per city per century, so downstream steps
can hold a city's *daily* series in one window partition, but never its hourly series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.clock import date_of, is_daytime
from obsflow.functions.numbers import finite_or_null, is_finite, settled
from obsflow.schemas import SUMMARY_METRICS

_METRIC_AGGREGATES = {
    "readings": lambda: F.count("*"),
    "avg_temperature": lambda: F.avg(finite_or_null("temperature_2m")),
    "min_temperature": lambda: F.min(finite_or_null("temperature_2m")),
    "max_temperature": lambda: F.max(finite_or_null("temperature_2m")),
    "avg_humidity": lambda: F.avg(finite_or_null("relative_humidity_2m")),
    "total_precipitation": lambda: F.sum(finite_or_null("precipitation")),
    "avg_wind_speed": lambda: F.avg(finite_or_null("wind_speed_10m")),
    "max_wind_speed": lambda: F.max(finite_or_null("wind_speed_10m")),
    "avg_pressure": lambda: F.avg(finite_or_null("pressure_msl")),
    "avg_cloud_cover": lambda: F.avg(finite_or_null("cloud_cover")),
    "daytime_avg_temp": lambda: F.avg(
        F.when(is_daytime("time"), finite_or_null("temperature_2m"))
    ),
    "nighttime_avg_temp": lambda: F.avg(
        F.when(~is_daytime("time"), finite_or_null("temperature_2m"))
    ),
}


def collect_distinct_dates(df: DataFrame, column: str) -> list[dt.date]:
    """Return the sorted distinct dates in a date or timestamp column; one value per day is safe to collect."""
    return sorted(
        day for (day,) in df.select(date_of(column)).distinct().collect() if day
    )


def figure(name: str) -> Column:
    """Return the aggregate for a daily metric. It skips non-finite values and is null if no values remain."""
    return _METRIC_AGGREGATES[name]().alias(name)


def aggregate_daily_metrics(
    readings: DataFrame, *metrics: str, by: Sequence[str] = ("city",)
) -> DataFrame:
    """Compute the given metrics for each ``by`` group and calendar date that has a reading."""
    return readings.groupBy(*by, date_of("time").alias("date")).agg(
        *map(figure, metrics)
    )


def daily_summary(
    readings: DataFrame, by: Sequence[str] = ("city", "country")
) -> DataFrame:
    """Compute the daily reading count and all eleven summary metrics in one pass."""
    return aggregate_daily_metrics(readings, "readings", *SUMMARY_METRICS, by=by)


def daily_temperatures(
    readings: DataFrame, *metrics: str, by: Sequence[str] = ("city",)
) -> DataFrame:
    """Compute daily temperature metrics, omitting days without a finite temperature."""
    return aggregate_daily_metrics(
        readings.where(is_finite("temperature_2m")), *metrics, by=by
    )


def daily_means(readings: DataFrame, comparable: bool = False) -> DataFrame:
    """Compute ``avg_temperature`` per city and day; ``comparable`` limits it to nine decimal places."""
    means = daily_temperatures(readings, "avg_temperature")
    return (
        means.withColumn("avg_temperature", settled("avg_temperature"))
        if comparable
        else means
    )
