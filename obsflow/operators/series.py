"""Time series operators that avoid processing all of a city's readings in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from obsflow.functions.clock import (
    MICROS_PER_HOUR,
    to_epoch_micros,
    date_of,
    to_epoch_hour,
    hours_interval,
)
from obsflow.operators.skew import repartition_by_size


def split_into_time_blocks(
    readings: DataFrame,
    hours_back: int = 0,
    hours_ahead: int = 0,
    series: Sequence[str] = ("city",),
) -> DataFrame:
    """Split each city's series into overlapping time blocks for use with :func:`block_window`.

    Readings near a boundary are replicated into the adjacent block, so each reading's window covers
    ``hours_back`` before it to ``hours_ahead`` after it. Filter on ``is_own`` after applying the
    window to drop the replicas. Blocks are long enough to keep replicas below 10% of the rows.
    The readings are counted first, so that larger inputs produce more partitions rather than larger ones.
    """
    block_micros = max(24, 10 * (hours_back + hours_ahead)) * MICROS_PER_HOUR

    def get_block_id(offset_hours: int) -> Column:
        return F.floor(
            (F.col("micros") + offset_hours * MICROS_PER_HOUR) / block_micros
        )

    blocks = (
        readings.withColumn("micros", to_epoch_micros("time"))
        .withColumn(
            "block",
            F.explode(F.sequence(get_block_id(-hours_ahead), get_block_id(hours_back))),
        )
        .withColumn("is_own", F.col("block") == get_block_id(0))
    )
    return repartition_by_size(blocks, [*series, "block"], readings.count())


def block_window(series: Sequence[str] = ("city",)) -> WindowSpec:
    """Return a time-ordered window over each block from :func:`split_into_time_blocks`; ranges are in microseconds."""
    return Window.partitionBy(*series, "block").orderBy("micros")


def hour_offset_window(offset_hours: int) -> WindowSpec:
    """Return the frame of readings exactly ``offset_hours`` after the current row, or before it if negative."""
    return block_window().rangeBetween(
        offset_hours * MICROS_PER_HOUR, offset_hours * MICROS_PER_HOUR
    )


def with_run_number(
    df: DataFrame, window: WindowSpec, continues_run: Column, output_col: str = "run"
) -> DataFrame:
    """Number the runs in an ordered window from 1. A row starts a new run unless ``continues_run`` is true."""
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    flagged = df.withColumn(output_col, F.when(continues_run, 0).otherwise(1))
    return flagged.withColumn(output_col, F.sum(output_col).over(running_window))


def with_streak_id(daily: DataFrame, series: str = "city") -> DataFrame:
    """Add ``spell``, a streak ID shared by consecutive dates in a series. Dates must be unique per series."""
    row_number = F.row_number().over(Window.partitionBy(series).orderBy("date"))
    return daily.withColumn("spell", F.unix_date("date") - row_number)


def aggregate_streaks(daily: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per city and streak of consecutive dates, with its start, end, length and ``aggregates``."""
    streak_aggregates = [
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").cast("int").alias("days"),
    ]
    return (
        with_streak_id(daily)
        .groupBy("city", "spell")
        .agg(*streak_aggregates, *aggregates)
        .drop("spell")
    )


def sessionize_readings(
    readings: DataFrame, measure: str, gap_hours: int, pause_included: bool
) -> DataFrame:
    """Group each city's readings into sessions separated by gaps of at least ``gap_hours``.

    With ``pause_included``, a gap of exactly that length does not end a session. Readings in the
    same time bucket of ``gap_hours`` always share a session, so they are pre-aggregated map-side and
    only the buckets, whose count is bounded by the time range, go through the per-city window.
    """
    buckets = readings.groupBy(
        "city", F.floor(to_epoch_hour("time") / gap_hours).alias("slot")
    ).agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count("*").alias("readings"),
        F.sum(measure).alias("total"),
        F.max(measure).alias("peak"),
    )
    city_window = Window.partitionBy("city").orderBy("slot")
    gap = F.col("start_time") - F.lag("end_time").over(city_window)
    continues_session = (
        gap <= hours_interval(gap_hours)
        if pause_included
        else gap < hours_interval(gap_hours)
    )
    sessions = with_run_number(buckets, city_window, continues_session).groupBy(
        "city", "run"
    )
    return sessions.agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("readings").alias("readings"),
        F.sum("total").alias("total"),
        F.max("peak").alias("peak"),
    ).drop("run")


def aggregate_hourly_coverage(readings: DataFrame) -> DataFrame:
    """Return the first and last timestamp per city and date, plus ``hours``, a bitmask of the hours present."""
    return readings.groupBy("city", date_of("time").alias("date")).agg(
        F.bit_or(F.expr("shiftleft(1, hour(time))")).alias("hours"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
