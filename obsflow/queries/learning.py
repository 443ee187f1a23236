"""Queries that train and apply models on the stored readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from obsflow.models import climates, forecasts, regimes, smoothing
from obsflow.queries.inputs import output_folders, stored_readings
from obsflow.sources.files import publish

# Default train/test split date: models are trained on earlier days and tested on the rest.
CUTOFF = dt.date(2026, 10, 7)


def forecast_daily_temperature(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Forecast each city's mean temperature one day ahead, returning predicted and actual values."""
    return forecasts.forecast_daily_temperature(
        stored_readings(spark, data_dir), cutoff
    )


def predict_rain_next_hour(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict the probability of rain in the next hour and return it with the actual outcome."""
    return forecasts.predict_rain_next_hour(stored_readings(spark, data_dir), cutoff)


def impute_humidity(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Impute humidity from the other measures, both where it is missing and for the test period."""
    return forecasts.impute_humidity(stored_readings(spark, data_dir), cutoff)


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each city's daily temperatures using running level and trend estimates."""
    return smoothing.smoothed_temperature(stored_readings(spark, data_dir))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five climate types."""
    return climates.climate_clusters(stored_readings(spark, data_dir))


def weather_regimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label every hour with its weather regime, and publish the regimes and their transition probabilities."""
    folders = output_folders(spark, output_dir)
    sequences = regimes.build_city_sequences(stored_readings(spark, data_dir))
    model = regimes.fit_regime_model(sequences)
    publish(
        regimes.describe_regimes(spark, model).coalesce(1), folders.report("regimes")
    )
    publish(
        regimes.transition_probabilities(spark, model).coalesce(1),
        folders.report("regime_successions"),
    )
    return regimes.label_hours(sequences, model)
