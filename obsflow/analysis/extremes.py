"""Temperature anomalies, warm spells and records relative to each city's history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.clock import timestamp_ntz_lit, date_of
from obsflow.functions.numbers import (
    is_anomaly,
    is_finite,
    settled,
    round_to_two_decimals,
)
from obsflow.operators.daily import daily_means, daily_temperatures
from obsflow.operators.series import aggregate_streaks
from obsflow.operators.trends import with_anomaly_flag


def flag_trailing_anomalies(
    readings: DataFrame, lookback_days: int = 30, min_days: int = 7
) -> DataFrame:
    """Flag anomalies against the preceding ``lookback_days`` calendar days, so later dates never change a flag."""
    baseline_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline_stats = {
        "baseline_mean": F.avg("avg_temperature").over(baseline_window),
        "baseline_stddev": F.stddev_samp("avg_temperature").over(baseline_window),
    }
    with_baseline = (
        daily_means(readings, comparable=True)
        .withColumns(
            {
                "baseline_days": F.count("*").over(baseline_window).cast("int"),
                **baseline_stats,
            }
        )
        .withColumns(
            {
                name: F.when(
                    F.col("baseline_days") >= min_days, round_to_two_decimals(name)
                )
                for name in baseline_stats
            }
        )
    )
    return with_baseline.withColumn(
        "is_anomaly", is_anomaly("avg_temperature", "baseline_mean", "baseline_stddev")
    )


def anomaly_flag_changes(readings: DataFrame, loaded_since: dt.date) -> DataFrame:
    """Return days whose anomaly flag changed due to readings ingested on or after ``loaded_since``.

    The before and after states are computed in one pass. Readings with a null ``ingested_at`` count as pre-existing.
    """
    is_preexisting = F.col("ingested_at").isNull() | (
        F.col("ingested_at") < timestamp_ntz_lit(loaded_since)
    )
    daily = (
        readings.where(is_finite("temperature_2m"))
        .groupBy("city", date_of("time").alias("date"))
        .agg(
            settled(F.avg(F.when(is_preexisting, F.col("temperature_2m")))).alias(
                "before"
            ),
            settled(F.avg("temperature_2m")).alias("after"),
        )
    )
    flagged = daily
    for mean_col, flag_col in (("before", "was_anomaly"), ("after", "is_anomaly")):
        flagged = with_anomaly_flag(
            flagged.withColumn("avg_temperature", F.col(mean_col))
        )
        flagged = flagged.withColumnRenamed("is_anomaly", flag_col)
    changed = flagged.where(
        "before IS NOT NULL AND was_anomaly IS DISTINCT FROM is_anomaly"
    )
    return changed.select(
        "city", "date", "avg_temperature", "was_anomaly", "is_anomaly"
    )


def warm_spells(
    readings: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find streaks of consecutive days whose maximum exceeds the given percentile of the city's daily maxima."""
    city_window = Window.partitionBy("city")
    rank = F.row_number().over(city_window.orderBy("max_temperature"))
    is_threshold = rank == F.ceil(F.count("*").over(city_window) * percentile / 100)
    hot_days = (
        daily_temperatures(readings, "max_temperature")
        .withColumn("threshold", F.when(is_threshold, F.col("max_temperature")))
        .withColumn("threshold", F.max("threshold").over(city_window))
        .where("max_temperature > threshold")
    )
    streaks = aggregate_streaks(
        hot_days,
        F.max("max_temperature").alias("peak_temperature"),
        F.max("threshold").alias("threshold"),
    )
    return streaks.where(F.col("days") >= min_days)


def record_days(readings: DataFrame, min_history_days: int = 7) -> DataFrame:
    """Return days that set a new record high or low for a city, along with the previous record."""
    history_window = (
        Window.partitionBy("city")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def compare_to_record(kind: str, temperature_col: str, sign: int) -> Column:
        # Apply the sign so that min() finds both highs and lows; ties go to the earliest date.
        score = F.col(temperature_col) * sign
        record = F.min(F.struct(score.alias("score"), "date")).over(history_window)
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(temperature_col).alias("temperature"),
            (record.score * sign).alias("previous_record"),
            record.date.alias("previous_date"),
            (score < record.score).alias("is_record"),
        )

    daily = daily_temperatures(
        readings, "min_temperature", "max_temperature"
    ).withColumns(
        {
            "earlier_days": F.count("*").over(history_window),
            "attempts": F.array(
                compare_to_record("high", "max_temperature", -1),
                compare_to_record("low", "min_temperature", 1),
            ),
        }
    )
    eligible_days = daily.where(F.col("earlier_days") >= min_history_days)
    return (
        eligible_days.select("city", "date", F.inline("attempts"))
        .where("is_record")
        .drop("is_record")
    )
