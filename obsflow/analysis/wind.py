"""Hourly wind category transitions and strong wind episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.categories import WIND_BINS
from obsflow.functions.numbers import finite_or_null
from obsflow.operators.series import (
    sessionize_readings,
    hour_offset_window,
    split_into_time_blocks,
)

# A gap of at least this many hours ends a strong wind episode.
EPISODE_PAUSE_HOURS = 3


def category_transitions(readings: DataFrame) -> DataFrame:
    """Compute wind category transition counts and probabilities per country, at a lag of exactly one hour."""
    categorized = readings.select(
        "city",
        "country",
        "time",
        WIND_BINS.category("wind_speed_10m").alias("from_category"),
    )
    next_hour_counts = [
        F.count_if(F.col("from_category") == label)
        .over(hour_offset_window(1))
        .alias(label)
        for label in WIND_BINS.labels
    ]
    counts = (
        split_into_time_blocks(
            categorized.where(F.col("from_category").isNotNull()), hours_ahead=1
        )
        .select("country", "from_category", "is_own", *next_hour_counts)
        .where("is_own")
        .groupBy("country", "from_category")
        .agg(*[F.sum(label).alias(label) for label in WIND_BINS.labels])
        .unpivot(
            ["country", "from_category"], WIND_BINS.labels, "to_category", "transitions"
        )
        .where("transitions > 0")
    )
    from_category_window = Window.partitionBy("country", "from_category")
    return counts.withColumn(
        "probability",
        F.col("transitions") / F.sum("transitions").over(from_category_window),
    )


def is_strong_wind() -> Column:
    return finite_or_null("wind_speed_10m") > WIND_BINS.lower_edges["Strong"]


def wind_episodes(readings: DataFrame) -> DataFrame:
    """Sessionize each city's strong wind readings into episodes with a peak speed and a storm flag."""
    episodes = sessionize_readings(
        readings.where(is_strong_wind()),
        "wind_speed_10m",
        EPISODE_PAUSE_HOURS,
        pause_included=False,
    )
    return episodes.select(
        "city",
        "start_time",
        "end_time",
        "readings",
        F.col("peak").alias("peak_wind"),
        WIND_BINS.holds("Storm", "peak").alias("is_storm"),
    )
