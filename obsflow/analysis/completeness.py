"""Completeness of stored readings: gap detection, interpolation, coverage and backfill planning."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.clock import (
    MICROS_PER_HOUR,
    date_of,
    to_epoch_hour,
    from_epoch_hour,
    hours_interval,
    trunc_to_month,
)
from obsflow.functions.columns import first_matching_label
from obsflow.functions.numbers import finite_or_null, is_finite
from obsflow.operators.arrivals import union_batches
from obsflow.operators.requests import WINDOW_DAYS, covering_windows
from obsflow.operators.series import (
    block_window,
    aggregate_hourly_coverage,
    split_into_time_blocks,
)


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Return each run of missing clock hours between a city's first and last readings.

    Each day is aggregated to a bitmask before the shuffle, and only the first and last hours of
    each contiguous run of covered hours are unpacked.
    """
    mask = F.col("hours")
    day_start_hour = F.unix_date("date") * 24

    def unpack_hours(bits: Column) -> Column:
        day_hours = F.sequence(day_start_hour, day_start_hour + 23)
        return F.filter(
            day_hours, lambda hour: F.getbit(bits, hour - day_start_hour) == 1
        )

    run_starts = unpack_hours(
        mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    ).alias("first_hour")
    run_ends = unpack_hours(
        mask.bitwiseAND(F.bitwise_not(F.shiftright(mask, 1)))
    ).alias("last_hour")
    covered_runs = aggregate_hourly_coverage(readings).select(
        "city", F.inline(F.arrays_zip(run_starts, run_ends))
    )
    prev_run_end = F.lag("last_hour").over(
        Window.partitionBy("city").orderBy("first_hour")
    )
    return (
        covered_runs.withColumn("previous", prev_run_end)
        .where("first_hour - previous > 1")
        .select(
            "city",
            from_epoch_hour(F.col("previous") + 1).alias("gap_start"),
            from_epoch_hour(F.col("first_hour") - 1).alias("gap_end"),
            (F.col("first_hour") - F.col("previous") - 1)
            .cast("bigint")
            .alias("missing_hours"),
        )
    )


def fill_short_gaps(readings: DataFrame, max_hours: int = 6) -> DataFrame:
    """Linearly interpolate each whole hour between valid temperatures at most ``max_hours`` apart.

    ``had_row`` distinguishes an existing row with no valid temperature from a missing row.
    """
    valid_readings = readings.where(is_finite("temperature_2m")).select(
        "city", "time", "temperature_2m"
    )
    window = block_window().orderBy("micros", "temperature_2m")
    intervals = split_into_time_blocks(
        valid_readings, hours_back=max_hours
    ).withColumns(
        {
            "since": F.lag("micros").over(window),
            "earlier": F.lag("temperature_2m").over(window),
        }
    )
    interval_micros = F.col("micros") - F.col("since")
    first_hour = F.floor(F.col("since") / MICROS_PER_HOUR) + 1
    last_hour = F.ceil(F.col("micros") / MICROS_PER_HOUR) - 1
    fraction = (F.col("hour") * MICROS_PER_HOUR - F.col("since")) / interval_micros
    estimate = (
        F.col("earlier") + (F.col("temperature_2m") - F.col("earlier")) * fraction
    )
    interpolated = (
        intervals.where(
            F.col("is_own")
            & (interval_micros <= max_hours * MICROS_PER_HOUR)
            & (first_hour <= last_hour)
        )
        .withColumn("hour", F.explode(F.sequence(first_hour, last_hour)))
        .select(
            "city",
            from_epoch_hour("hour").alias("time"),
            estimate.alias("temperature_2m"),
        )
    )
    invalid_readings = readings.where(finite_or_null("temperature_2m").isNull()).select(
        "city", "time", F.lit(True).alias("had_row")
    )
    return interpolated.join(
        invalid_readings.distinct(), ["city", "time"], "left"
    ).fillna({"had_row": False})


def city_coverage(
    readings: DataFrame, locations: DataFrame, stale_hours: int = 24
) -> DataFrame:
    """Report freshness and completeness for every city in ``locations`` or ``readings``."""
    coverage = (
        aggregate_hourly_coverage(readings)
        .groupBy("city")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum(F.bit_count("hours")).alias("hours_present"),
        )
    )
    listed_cities = locations.select(
        F.col("name").alias("city"), F.lit(True).alias("listed")
    ).distinct()
    staleness = readings.agg(F.max("time")).scalar() - F.col("last_time")
    status = first_matching_label(
        {
            "no_data": F.col("last_time").isNull(),
            "stale": staleness > hours_interval(stale_hours),
        },
        "current",
    )
    expected_hours = to_epoch_hour("last_time") - to_epoch_hour("first_time") + 1
    return (
        listed_cities.join(coverage, "city", "full")
        .withColumns(
            {"hours_expected": expected_hours.cast("bigint"), "status": status}
        )
        .fillna({"listed": False, "hours_present": 0, "hours_expected": 0})
    )


def backfill_plan(
    readings: DataFrame,
    locations: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the request windows needed to backfill incomplete days for each city in ``locations``.

    A day is complete if all 24 hours have a valid temperature.
    """
    valid_readings = readings.where(
        date_of("time").between(start_date, end_date) & is_finite("temperature_2m")
    )
    cities = locations.select(F.col("name").alias("city")).distinct()
    date_spine = cities.withColumn(
        "date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    )
    incomplete_days = (
        date_spine.join(
            aggregate_hourly_coverage(valid_readings), ["city", "date"], "left"
        )
        .select(
            "city",
            "date",
            (24 - F.coalesce(F.bit_count("hours"), F.lit(0))).alias("missing_hours"),
        )
        .where("missing_hours > 0")
    )
    missing_hours = F.sum("missing_hours").cast("int").alias("missing_hours")
    return covering_windows(incomplete_days, "city", missing_hours, days=window_days)


def monthly_inventory(tiers: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the row count, city count and time range per storage tier and month."""
    tier_dfs = [
        df.select(F.lit(tier).alias("tier"), "city", "time")
        for tier, df in tiers.items()
    ]
    grouped = union_batches(tier_dfs).groupBy(
        "tier", trunc_to_month("time").alias("month")
    )
    return grouped.agg(
        F.count("*").alias("readings"),
        F.count_distinct("city").alias("cities"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
