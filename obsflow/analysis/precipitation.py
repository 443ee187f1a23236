"""Dry spells, rain events and peak rainfall per city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.categories import PRECIPITATION_BINS
from obsflow.functions.clock import MICROS_PER_HOUR
from obsflow.functions.numbers import finite_or_null, round_to_six_decimals
from obsflow.operators.daily import aggregate_daily_metrics
from obsflow.operators.series import (
    block_window,
    sessionize_readings,
    split_into_time_blocks,
    aggregate_streaks,
)


def dry_spells(readings: DataFrame, threshold_mm: float = 1.0) -> DataFrame:
    """Count each city's dry days and spells and find the longest spell, breaking ties by earliest start."""
    dry_days = aggregate_daily_metrics(readings, "total_precipitation").where(
        round_to_six_decimals("total_precipitation") < threshold_mm
    )
    longest = F.min_by(
        F.struct("days", "start_date", "end_date"),
        F.struct(-F.col("days"), "start_date"),
    )
    return (
        aggregate_streaks(dry_days)
        .groupBy("city")
        .agg(
            F.sum("days").cast("int").alias("dry_days"),
            F.count("*").cast("int").alias("spells"),
            longest.days.alias("longest_days"),
            longest.start_date.alias("start_date"),
            longest.end_date.alias("end_date"),
        )
    )


def rain_events(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Sessionize each city's wet readings into rain events with a time range, total and peak."""
    wet_readings = readings.where(finite_or_null("precipitation") > 0)
    events = sessionize_readings(
        wet_readings, "precipitation", max_gap_hours, pause_included=True
    )
    renamed = events.withColumnsRenamed(
        {"readings": "wet_readings", "total": "total_mm", "peak": "peak_mm"}
    )
    return renamed.withColumn("peak_category", PRECIPITATION_BINS.category("peak_mm"))


def peak_rainfall(
    readings: DataFrame, durations: Sequence[int] = (1, 6, 24, 72)
) -> DataFrame:
    """Return each city's maximum rolling rainfall per duration in hours, with its earliest end time.

    A window ending on a dry reading never totals more than the one ending on its last wet reading,
    so only wet readings (a small fraction) are sorted. A zero total at the city's first reading is
    the fallback for cities with no rain.
    """
    valid_readings = readings.where(finite_or_null("precipitation") >= 0).select(
        "city", "time", "precipitation"
    )

    def cumulative_rainfall(hours_ago: int) -> Column:
        frame = block_window().rangeBetween(
            Window.unboundedPreceding, -hours_ago * MICROS_PER_HOUR
        )
        return F.coalesce(F.sum("precipitation").over(frame), F.lit(0.0))

    wet_blocks = split_into_time_blocks(
        valid_readings.where("precipitation > 0"), hours_back=max(durations)
    )
    rolling_sums = [
        (cumulative_rainfall(0) - cumulative_rainfall(hours)).alias(f"sum_{hours}")
        for hours in durations
    ]
    window_totals = (
        wet_blocks.select("city", "time", "is_own", *rolling_sums)
        .where("is_own")
        .drop("is_own")
    )
    zero_totals = valid_readings.groupBy("city").agg(F.min("time").alias("time"))
    zero_totals = zero_totals.withColumns(
        {f"sum_{hours}": F.lit(0.0) for hours in durations}
    )

    def find_peak(hours: int) -> Column:
        peak = F.min(
            F.struct((-round_to_six_decimals(f"sum_{hours}")).alias("lack"), "time")
        )
        return F.struct(
            F.lit(hours).alias("duration_hours"),
            F.abs(peak.lack).alias("total_mm"),
            peak.time.alias("end_time"),
        )

    peaks = (
        window_totals.unionByName(zero_totals)
        .groupBy("city")
        .agg(F.array(*map(find_peak, durations)).alias("peaks"))
    )
    return peaks.select("city", F.inline("peaks"))


def sliding_rainfall(readings: DataFrame) -> DataFrame:
    """Aggregate each city's rainfall over 24-hour windows that slide every six hours from midnight."""
    window = F.window("time", "24 hours", "6 hours")
    totals = (
        readings.where(finite_or_null("precipitation") >= 0)
        .groupBy("city", window)
        .agg(
            F.count("*").alias("readings"),
            F.sum("precipitation").alias("total_mm"),
            F.max("precipitation").alias("peak_mm"),
        )
    )
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    return totals.select("city", *bounds, "readings", "total_mm", "peak_mm")
