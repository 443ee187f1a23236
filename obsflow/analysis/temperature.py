"""Temperature statistics and trends per city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.clock import trunc_to_month
from obsflow.functions.numbers import (
    safe_corr,
    is_finite,
    settled,
    round_to_six_decimals,
    varies,
)
from obsflow.operators.daily import (
    aggregate_daily_metrics,
    daily_means,
    daily_temperatures,
    figure,
)
from obsflow.operators.ranking import order_statistics
from obsflow.operators.trends import with_rolling_mean
from obsflow.workspace import checkpoint

PERCENTS = (5, 25, 50, 75, 95)


def calendar_rolling_week(readings: DataFrame) -> DataFrame:
    """Compute rolling mean temperature and total precipitation over the trailing seven calendar days."""
    daily = with_rolling_mean(
        aggregate_daily_metrics(readings, "avg_temperature", "total_precipitation"),
        calendar=True,
    )
    week_window = (
        Window.partitionBy("city").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    )
    totals = daily.select(
        "city",
        "date",
        F.count("avg_temperature").over(week_window).cast("int").alias("days_used"),
        "rolling_avg_7d",
        F.sum(F.zeroifnull("total_precipitation"))
        .over(week_window)
        .alias("precipitation_7d"),
    )
    return totals.withColumn(
        "precipitation_7d", round_to_six_decimals("precipitation_7d")
    )


def hottest_cities(readings: DataFrame, max_rank: int = 10) -> DataFrame:
    """Return each day's hottest cities up to dense rank ``max_rank``, including ties.

    Only distinct means are ranked, and each map task emits only its local top ranks. The resulting
    ``max_rank`` rows per date are broadcast-joined back, so large ties never end up in one partition.
    """
    means = checkpoint(daily_means(readings, comparable=True))
    rank = F.dense_rank().over(
        Window.partitionBy("date").orderBy(F.desc("avg_temperature"))
    )
    ranked = (
        means.select("date", "avg_temperature")
        .distinct()
        .withColumn("temperature_rank", rank)
    )
    top_means = ranked.where(F.col("temperature_rank") <= max_rank)
    return means.join(F.broadcast(top_means), ["date", "avg_temperature"]).select(
        "date", "city", "avg_temperature", "temperature_rank"
    )


def diurnal_profile(readings: DataFrame) -> DataFrame:
    """Aggregate readings by city and hour of day, and flag each city's warmest hour."""
    aggregates = map(
        figure, ("readings", "avg_temperature", "avg_humidity", "avg_wind_speed")
    )
    hourly = readings.groupBy("city", F.hour("time").alias("hour")).agg(*aggregates)
    rank_window = Window.partitionBy("city").orderBy(
        settled("avg_temperature").desc_nulls_last(), "hour"
    )
    return hourly.withColumn(
        "is_warmest",
        (F.row_number().over(rank_window) == 1) & F.col("avg_temperature").isNotNull(),
    )


def temperature_percentiles(
    readings: DataFrame, percents: tuple[int, ...] = PERCENTS
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of each city's hourly temperatures."""
    counts = (
        readings.where(is_finite("temperature_2m"))
        .groupBy("city", F.col("temperature_2m").alias("value"))
        .agg(F.count("*").alias("copies"))
    )

    def position(percent: int) -> Column:
        return (F.col("size") - 1) * percent / 100

    def interpolate(percent: int) -> Column:
        lower = F.col(f"below_{percent}")
        upper = F.col(f"above_{percent}")
        return (lower + position(percent) % 1 * (upper - lower)).alias(
            f"p{percent:02d}"
        )

    positions = {f"below_{percent}": F.floor(position(percent)) for percent in percents}
    positions |= {f"above_{percent}": F.ceil(position(percent)) for percent in percents}
    bounds = order_statistics(counts, ["city"], positions)
    return bounds.select(
        "city", F.col("size").alias("readings"), *map(interpolate, percents)
    )


def degree_days(readings: DataFrame, base: float = 18.0) -> DataFrame:
    """Compute monthly heating and cooling degree days relative to ``base``, and count frost days."""
    daily = daily_temperatures(readings, "avg_temperature", "min_temperature")
    delta = F.col("avg_temperature") - base
    return daily.groupBy("city", trunc_to_month("date").alias("month")).agg(
        F.count("*").cast("int").alias("days"),
        F.sum(F.greatest(-delta, F.lit(0.0))).alias("heating_degree_days"),
        F.sum(F.greatest(delta, F.lit(0.0))).alias("cooling_degree_days"),
        F.count_if(F.col("min_temperature") < 0).cast("int").alias("frost_days"),
    )


def year_over_year(readings: DataFrame) -> DataFrame:
    """Compare each month with the previous year, using only days that have a mean in both years."""
    calendar_day_window = Window.partitionBy("city").orderBy(
        F.month("date"), F.dayofmonth("date"), "date"
    )
    has_previous_year = F.add_months(
        F.lag("date").over(calendar_day_window), 12
    ) == F.col("date")
    matched = daily_means(readings).withColumn(
        "previous",
        F.when(has_previous_year, F.lag("avg_temperature").over(calendar_day_window)),
    )
    return (
        matched.where(F.col("previous").isNotNull())
        .groupBy("city", trunc_to_month("date").alias("month"))
        .agg(
            F.count("*").cast("int").alias("matched_days"),
            F.avg("avg_temperature").alias("avg_temperature"),
            F.avg("previous").alias("previous_avg_temperature"),
            F.count_if(settled(F.col("avg_temperature") - F.col("previous")) > 0)
            .cast("int")
            .alias("warmer_days"),
        )
    )


def temperature_slopes(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit a least-squares linear trend to each city's daily means over calendar time."""
    means = daily_means(readings, comparable=True).withColumn(
        "day", F.unix_date("date")
    )
    fitted_slope = F.try_divide(F.covar_pop("day", "avg_temperature"), F.var_pop("day"))
    slope = F.when(varies("avg_temperature"), fitted_slope).otherwise(0.0)
    trends = means.groupBy("city").agg(
        F.count("*").cast("int").alias("days"),
        slope.alias("slope_per_day"),
        (F.avg("avg_temperature") - slope * (F.avg("day") - F.min("day"))).alias(
            "start_temperature"
        ),
        F.pow(safe_corr("day", "avg_temperature"), 2).alias("r_squared"),
    )
    return trends.where(F.col("days") >= min_days)
