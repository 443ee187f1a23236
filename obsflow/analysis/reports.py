"""The standard reports. ``daily`` is a daily summary with one row per city and date.

Historical means are means of daily means, so each day has equal weight regardless of its reading count.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.categories import WIND_BINS
from obsflow.functions.columns import first_matching_label
from obsflow.functions.numbers import settled, round_to_six_decimals
from obsflow.operators.ranking import with_global_row_number


def overview(daily: DataFrame) -> DataFrame:
    """Return one row with overall counts and the date range. ``daily`` must have a ``readings`` count."""
    return daily.agg(
        F.coalesce(F.sum("readings"), F.lit(0)).alias("hourly_rows"),
        F.count("*").alias("daily_rows"),
        F.count_distinct("city").alias("cities"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


_CITY_AGGREGATES = {
    "days": "count(*)",
    "avg_temperature": "avg(avg_temperature)",
    "daytime": "avg(daytime_avg_temp)",
    "nighttime": "avg(nighttime_avg_temp)",
    "total_precipitation": "coalesce(sum(total_precipitation), 0)",
}


def _aggregate_by_city(daily: DataFrame, *metric_names: str) -> DataFrame:
    return daily.groupBy("city").agg(
        *[F.expr(_CITY_AGGREGATES[name]).alias(name) for name in metric_names]
    )


def _rank_by_score(cities: DataFrame, score: Column) -> DataFrame:
    """Add a ``position`` column that ranks rows by descending score."""
    return with_global_row_number(cities, [score.desc_nulls_last(), "city"])


def mean_temperature(daily: DataFrame) -> DataFrame:
    """Rank cities by mean temperature, warmest first."""
    return _rank_by_score(
        _aggregate_by_city(daily, "avg_temperature"), settled("avg_temperature")
    )


def total_precipitation(daily: DataFrame) -> DataFrame:
    """Rank cities by total precipitation, wettest first. A city with only nulls has a total of 0."""
    return _rank_by_score(
        _aggregate_by_city(daily, "total_precipitation"),
        round_to_six_decimals("total_precipitation"),
    )


def day_and_night(daily: DataFrame) -> DataFrame:
    """Return mean daytime and night-time temperatures per city, ranked by warmest daytime."""
    return _rank_by_score(
        _aggregate_by_city(daily, "daytime", "nighttime"), settled("daytime")
    )


def temperature_trend(
    daily: DataFrame, cities: Collection[str] | None = None
) -> DataFrame:
    """Return each city's chart points numbered in date order, optionally filtered to ``cities``."""
    filtered = (
        daily if cities is None else daily.where(F.col("city").isin(list(cities)))
    )
    point_no = F.row_number().over(Window.partitionBy("city").orderBy("date"))
    return filtered.select(
        "city", "date", point_no.alias("point_no"), "avg_temperature"
    )


def wind_category_hours(readings: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Count each city's readings per wind category. ``drop_empty`` omits categories empty in every city."""
    counts = [
        F.count_if(WIND_BINS.holds(label, "wind_speed_10m")).alias(label.lower())
        for label in WIND_BINS.labels
    ]
    hours = readings.groupBy("city").agg(*counts)
    if not drop_empty:
        return hours
    totals = readings.agg(*counts).first().asDict()
    return hours.drop(*[name for name, total in totals.items() if total == 0])


def scorecard(daily: DataFrame, wind_hours: DataFrame) -> DataFrame:
    """Return each city's report metrics and most frequent wind category, preferring the calmer on ties."""
    max_hours = F.nullif(
        F.greatest(*[label.lower() for label in WIND_BINS.labels]), F.lit(0)
    )
    top_category = first_matching_label(
        {label: F.col(label.lower()) == max_hours for label in WIND_BINS.labels}
    )
    return _aggregate_by_city(daily, *_CITY_AGGREGATES).join(
        wind_hours.select("city", top_category.alias("commonest_wind")), "city"
    )
