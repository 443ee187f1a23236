"""Build the analytics table: rolling mean, daily rank and anomaly flag of the daily mean temperature.

``entity`` names the columns that identify a series. With the default, cities of the same name in
two countries form one series; pass ``("city", "country")`` to keep them separate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.numbers import (
    ANOMALY_STDDEV_THRESHOLD,
    is_anomaly,
    settled,
    round_to_two_decimals,
)
from obsflow.operators.daily import aggregate_daily_metrics
from obsflow.operators.ranking import with_dense_rank


def with_rolling_mean(
    days: DataFrame,
    length: int = 7,
    calendar: bool = False,
    entity: Sequence[str] = ("city",),
) -> DataFrame:
    """Add ``rolling_avg_<length>d``, the trailing mean including the current row, rounded to two decimals.

    The window frame is row-based, so it extends across missing dates. With ``calendar`` it is a date range.
    """
    entity_window = Window.partitionBy(*entity)
    if calendar:
        rolling_window = entity_window.orderBy(F.unix_date("date")).rangeBetween(
            1 - length, 0
        )
    else:
        sort_keys = [name for name in ("date", "country") if name in days.columns]
        rolling_window = entity_window.orderBy(*sort_keys).rowsBetween(1 - length, 0)
    name = f"rolling_avg_{length}d"
    return days.withColumn(
        name, F.avg("avg_temperature").over(rolling_window)
    ).withColumn(name, round_to_two_decimals(name))


def with_anomaly_flag(
    days: DataFrame,
    deviations: float = ANOMALY_STDDEV_THRESHOLD,
    entity: Sequence[str] = ("city",),
) -> DataFrame:
    """Add the mean and sample standard deviation of each series, and flag outlier days.

    The check uses the published values, rounded to two decimals, so it can be reproduced from the table.
    """
    entity_window = Window.partitionBy(*entity)
    statistics = {
        "city_mean_temp": F.avg("avg_temperature").over(entity_window),
        "city_stddev_temp": F.stddev_samp("avg_temperature").over(entity_window),
    }
    days_with_stats = days.withColumns(statistics).withColumns(
        {name: round_to_two_decimals(name) for name in statistics}
    )
    anomaly_flag = is_anomaly(
        "avg_temperature", "city_mean_temp", "city_stddev_temp", deviations
    )
    return days_with_stats.withColumn("is_anomaly", anomaly_flag)


def with_temperature_rank(
    days: DataFrame, entity: Sequence[str] = ("city",)
) -> DataFrame:
    """Add each row's dense rank within its date, where 1 is hottest. Skewed dates are split across partitions."""
    return with_dense_rank(
        days, ["date"], settled("avg_temperature"), entity, "temperature_rank"
    )


def compute_city_analytics(
    readings: DataFrame, entity: Sequence[str] = ("city",)
) -> DataFrame:
    """Compute the analytics rows, each with its input row count in the ``readings`` column."""
    return compute_analytics_from_daily(
        aggregate_daily_metrics(
            readings, "readings", "avg_temperature", by=("city", "country")
        ),
        entity,
    )


def compute_analytics_from_daily(
    days: DataFrame, entity: Sequence[str] = ("city",)
) -> DataFrame:
    """Compute the analytics rows from daily metrics by city and country.

    The windows partitioned by ``entity`` share one shuffle. They run last so that the ranking
    shuffles only narrow rows.
    """
    return (
        days.select("city", "country", "date", "readings", "avg_temperature")
        .transform(with_temperature_rank, entity=entity)
        .transform(with_rolling_mean, entity=entity)
        .transform(with_anomaly_flag, entity=entity)
    )
