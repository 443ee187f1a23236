"""Models that train on the readings before a ``cutoff`` and predict from the cutoff onwards."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.clock import timestamp_ntz_lit, date_of
from obsflow.functions.columns import sum_columns
from obsflow.functions.numbers import clamp, finite_or_null, is_finite
from obsflow.models.linear import feature, fit_linear
from obsflow.operators.series import hour_offset_window, split_into_time_blocks
from obsflow.workspace import checkpoint

# Inclusive hour ranges whose mean temperatures are features for the next day's forecast.
_DAY_PARTS = {
    "first_hours": (0, 1),
    "small_hours": (0, 5),
    "evening": (18, 23),
    "last_hours": (22, 23),
}

# Hourly precipitation is bucketed by how many of these thresholds (mm) it exceeds.
_RAIN_THRESHOLDS = (0.0, 0.2, 0.5, 1.0, 2.0)
# Cloud cover is bucketed into tenths (0 to 10), plus one bucket for missing values.
_CLOUD_CLASSES = 12


def forecast_daily_temperature(readings: DataFrame, cutoff: dt.date) -> DataFrame:
    """Forecast each daily mean temperature from the preceding hours and days.

    A single linear model for all cities predicts the change from the previous day, using that day's
    early and late temperatures and the trailing 7-day mean, each relative to that day's mean.
    """
    temperature = F.col("temperature_2m")
    day_part_means = [
        F.avg(F.when(F.col("hour").between(*hours), temperature)).alias(name)
        for name, hours in _DAY_PARTS.items()
    ]
    daily_df = (
        readings.where(is_finite(temperature))
        .withColumn("hour", F.hour("time"))
        .groupBy("city", date_of("time").alias("day"))
        .agg(F.avg(temperature).alias("previous_day"), *day_part_means)
    )
    city_window = Window.partitionBy("city").orderBy(F.unix_date("day"))
    daily_mean = F.col("previous_day")
    examples_df = daily_df.withColumns(
        {
            "week": F.avg(daily_mean).over(city_window.rangeBetween(-6, 0)),
            "date": F.lead("day").over(city_window),
            "actual": F.lead(daily_mean).over(city_window),
        }
    )
    examples_df = checkpoint(examples_df.where(F.datediff("date", "day") == 1))

    features = [
        feature(F.col(name) - daily_mean, scale=3.0) for name in (*_DAY_PARTS, "week")
    ]
    predicted_change = fit_linear(
        examples_df.where(F.col("date") < cutoff),
        features,
        clamp(F.col("actual") - daily_mean, -8.0, 8.0),
    )
    test_df = examples_df.where(F.col("date") >= cutoff)
    return test_df.select(
        "city",
        "date",
        "actual",
        "previous_day",
        (daily_mean + predicted_change).alias("predicted"),
    )


def predict_rain_next_hour(
    readings: DataFrame, cutoff: dt.date, prior_weight: float = 10.0
) -> DataFrame:
    """Predict the probability of rain one hour after each reading from its precipitation and cloud cover.

    The model is the observed rain rate per (precipitation, cloud cover) bucket. Sparse buckets are
    smoothed towards the rate of their precipitation bucket with a pseudocount of ``prior_weight``.
    """
    is_training = F.col("time") < timestamp_ntz_lit(cutoff)
    counts_df = (
        _build_rain_examples(readings.where(is_training))
        .groupBy("situation")
        .agg(F.count("*"), F.count_if("rained"))
    )
    total_counts, rain_counts = np.zeros((2, len(_RAIN_THRESHOLDS) + 1, _CLOUD_CLASSES))
    for bucket, n_examples, n_rained in counts_df.collect():
        total_counts.flat[bucket], rain_counts.flat[bucket] = n_examples, n_rained

    overall_rate = (rain_counts.sum() + 1) / (total_counts.sum() + 2)
    prior_rates = (rain_counts.sum(axis=1, keepdims=True) + overall_rate) / (
        total_counts.sum(axis=1, keepdims=True) + 1
    )
    rates = (rain_counts + prior_weight * prior_rates) / (total_counts + prior_weight)
    probability = F.get(F.lit(rates.ravel().tolist()), "situation").alias("probability")
    return _build_rain_examples(readings.where(~is_training)).select(
        "city", "time", "rained", probability
    )


def _build_rain_examples(readings: DataFrame) -> DataFrame:
    rain_bucket = sum_columns(
        (F.col("precipitation") > threshold).cast("int")
        for threshold in _RAIN_THRESHOLDS
    )
    cloud_bucket = F.coalesce(
        (clamp(finite_or_null("cloud_cover"), 0, 100) / 10).cast("int"),
        F.lit(_CLOUD_CLASSES - 1),
    )
    features_df = readings.where(is_finite("precipitation")).select(
        "city",
        "time",
        (F.col("precipitation") > 0).alias("is_wet"),
        (rain_bucket * _CLOUD_CLASSES + cloud_bucket).alias("situation"),
    )
    labelled_df = split_into_time_blocks(features_df, hours_ahead=1).withColumn(
        "rained", F.max("is_wet").over(hour_offset_window(1))
    )
    return labelled_df.where(F.col("is_own") & F.col("rained").isNotNull())


def impute_humidity(readings: DataFrame, cutoff: dt.date) -> DataFrame:
    """Estimate humidity where it is missing and, for evaluation, for all readings from ``cutoff`` onwards.

    The estimate uses only the time of day and the reading's other measures, so it needs no shuffle.
    """
    observed = finite_or_null("relative_humidity_2m")
    hour_angle = F.radians(F.hour("time") * 15)
    features = [
        F.sin(hour_angle),
        F.cos(hour_angle),
        feature(F.col("cloud_cover"), 50, 15),
        feature(F.signum("precipitation")),
        feature(F.col("pressure_msl"), 1013, 10),
        feature(F.col("wind_speed_10m"), 12, 10),
        feature(F.col("temperature_2m"), 15, 10),
    ]
    is_training = observed.isNotNull() & (F.col("time") < timestamp_ntz_lit(cutoff))
    estimate = fit_linear(
        readings.where(is_training), features, clamp(observed, 0, 100)
    )
    return readings.where(~is_training).select(
        "id",
        "city",
        "time",
        observed.alias("observed"),
        clamp(estimate, 0, 100).alias("estimated"),
    )
