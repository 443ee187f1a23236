"""Streaming jobs that incrementally update weather metrics.

All jobs except latest conditions deduplicate readings by keeping the first record per key.
Micro-batches must arrive in ``reading_id`` order, but event times may be arbitrarily out of order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from obsflow.analysis.precipitation import sliding_rainfall
from obsflow.analysis.wind import EPISODE_PAUSE_HOURS, is_strong_wind, wind_episodes
from obsflow.functions.clock import date_of, hours_interval
from obsflow.functions.numbers import is_anomaly, is_finite, round_to_two_decimals
from obsflow.operators.arrivals import union_batches
from obsflow.operators.daily import daily_summary, collect_distinct_dates
from obsflow.operators.enrich import with_finite_measures
from obsflow.schemas import DAY_KEY, MEASURES, READING_KEY, SUMMARY_METRICS, TableSpec
from obsflow.sources.tables import AppendOnlyTable, Batch, FileTable, Table
from obsflow.streaming.running import expand_dates, foreach_batch, upsert_changes
from obsflow.workspace import checkpoint

LIVE_SUMMARY = TableSpec(
    name="live_daily_summary",
    columns={
        "city": "string",
        "date": "date",
        "readings": "bigint",
        **dict.fromkeys(SUMMARY_METRICS, "double"),
    },
    key=DAY_KEY,
    dated_by="date",
)
RAINFALL_WINDOWS = TableSpec(
    name="rainfall_windows",
    columns={
        "city": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "readings": "bigint",
        "total_mm": "double",
        "peak_mm": "double",
    },
    key=("city", "window_start"),
    dated_by="window_start",
)
WIND_EPISODES = TableSpec(
    name="wind_episodes",
    columns={
        "city": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "readings": "bigint",
        "peak_wind": "double",
        "is_storm": "boolean",
    },
    key=("city", "start_time"),
    dated_by="start_time",
)
# Maps each city-day to the time range covering all episodes that a reading on that day could merge into.
_EPISODE_DAY_INDEX = TableSpec(
    name="episodes_in_reach",
    columns={
        "city": "string",
        "date": "date",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
    },
    key=DAY_KEY,
    dated_by="date",
)
LATEST_CONDITIONS = TableSpec(
    name="latest_conditions",
    columns={
        "city": "string",
        "reading_id": "bigint",
        "country": "string",
        "time": "timestamp_ntz",
        **dict.fromkeys(MEASURES, "double"),
    },
    key=("city",),
)
BASELINES = TableSpec(
    name="temperature_baselines",
    columns={
        "city": "string",
        "hour": "int",
        "baseline_mean": "double",
        "baseline_stddev": "double",
    },
    key=("city", "hour"),
)
ALERTS = TableSpec(
    name="temperature_alerts",
    columns={
        "city": "string",
        "time": "timestamp_ntz",
        "reading_id": "bigint",
        "temperature_2m": "double",
        "baseline_mean": "double",
        "baseline_stddev": "double",
    },
    key=READING_KEY,
    dated_by="time",
)


def _create_dedup_table(
    stream_df: DataFrame, state_folder: str, measures: Sequence[str]
) -> FileTable:
    """Return the state table that stores the first record per reading key, with only the given measures."""
    columns = {
        "city": "string",
        "time": "timestamp_ntz",
        **dict.fromkeys(measures, "double"),
    }
    spec = TableSpec("first_deliveries", columns, READING_KEY, "time")
    return FileTable.inside(stream_df.sparkSession, state_folder, spec, "day")


def _select_keyed_readings(
    readings_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Select the required columns and drop rows with null keys.

    The projection is applied to the stream because a micro-batch cannot prune columns from its source.
    """
    return readings_df.select(*READING_KEY, "reading_id", *measures).dropna(
        subset=READING_KEY
    )


def _get_affected_city_days(df: DataFrame) -> Batch:
    return Batch.of(df.select("city", date_of("time").alias("date")).distinct(), "date")


def _deduplicate_readings(df: DataFrame, dates: Collection[dt.date]) -> Batch:
    """Keep the record with the lowest ``reading_id`` for each key.

    Rows sharing a ``reading_id`` are exact duplicates, so each column can be aggregated independently without a sort.
    """
    first_values = [
        F.min_by(name, "reading_id").alias(name)
        for name in df.columns
        if name not in READING_KEY
    ]
    return Batch(df.groupBy(*READING_KEY).agg(*first_values), dates)


def maintain_daily_summary(
    readings_df: DataFrame, summary_table: Table, state_folder: str
) -> DataStreamWriter:
    """Recompute the summary for each city-day in a micro-batch from that day's deduplicated readings."""
    dedup_table = _create_dedup_table(readings_df, state_folder, MEASURES)

    def process_batch(batch_df: DataFrame) -> None:
        affected = _get_affected_city_days(batch_df)
        dedup_table.insert_new(_deduplicate_readings(batch_df, affected.days))
        summary_df = daily_summary(dedup_table.read(affected.days), by=["city"]).join(
            affected.rows, list(DAY_KEY), "left_semi"
        )
        summary_table.upsert(Batch(summary_df, affected.days))

    return foreach_batch(_select_keyed_readings(readings_df, MEASURES), process_batch)


def maintain_sliding_rainfall(
    readings_df: DataFrame, windows_table: Table, state_folder: str
) -> DataStreamWriter:
    """Recompute the 24-hour rainfall windows that overlap the city-days of a micro-batch."""
    dedup_table = _create_dedup_table(readings_df, state_folder, ["precipitation"])

    def process_batch(batch_df: DataFrame) -> None:
        affected = _get_affected_city_days(batch_df)
        dedup_table.insert_new(_deduplicate_readings(batch_df, affected.days))
        start_dates_df = affected.rows.withColumn(
            "date", F.explode(F.array("date", F.date_sub("date", 1)))
        )
        totals_df = sliding_rainfall(
            dedup_table.read(expand_dates(affected.days, before=1, after=1))
        )
        updates_df = totals_df.withColumn("date", date_of("window_start")).join(
            start_dates_df, list(DAY_KEY), "left_semi"
        )
        windows_table.upsert(Batch(updates_df, expand_dates(affected.days, before=1)))

    return foreach_batch(
        _select_keyed_readings(readings_df, ["precipitation"]), process_batch
    )


def maintain_wind_episodes(
    readings_df: DataFrame, episodes_table: FileTable, state_folder: str
) -> DataStreamWriter:
    """Rebuild the episodes affected by each micro-batch's strong-wind readings.

    A late reading may merge two episodes. Episodes are looked up in a city-day index, so a
    micro-batch does not read unrelated ones. Episodes never shrink, so a replayed micro-batch
    finds all of them again.
    """
    dedup_table = _create_dedup_table(readings_df, state_folder, ["wind_speed_10m"])
    index_table = FileTable.inside(
        readings_df.sparkSession, state_folder, _EPISODE_DAY_INDEX, "day"
    )

    def process_batch(batch_df: DataFrame) -> None:
        dates = collect_distinct_dates(batch_df, "time")
        dedup_table.insert_new(_deduplicate_readings(batch_df, dates))
        spans = _find_spans_to_rebuild(
            batch_df.where(is_strong_wind()), index_table.read(dates)
        )

        def join_spans(df: DataFrame, time_col: str, how: str) -> DataFrame:
            same_city_day = (F.col("city") == F.col("span_city")) & (
                date_of(time_col) == F.col("span_date")
            )
            return df.join(
                spans.rows,
                same_city_day & F.col(time_col).between(F.col("first"), F.col("last")),
                how,
            )

        rebuilt_df = checkpoint(
            wind_episodes(join_spans(dedup_table.read(spans.days), "time", "left_semi"))
        )
        episodes_table.rewrite(
            spans.days,
            lambda df: join_spans(df, "start_time", "left_anti").unionByName(
                rebuilt_df
            ),
        )
        gap = hours_interval(EPISODE_PAUSE_HOURS)
        index_updates_df = rebuilt_df.withColumn(
            "date",
            _explode_date_range(F.col("start_time") - gap, F.col("end_time") + gap),
        )
        index_table.rewrite(
            expand_dates(spans.days, before=1, after=1),
            lambda df: _aggregate_time_bounds(df, index_updates_df),
        )

    return foreach_batch(
        _select_keyed_readings(readings_df, ["wind_speed_10m"]), process_batch
    )


def _explode_date_range(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(date_of(start), date_of(end)))


def _aggregate_time_bounds(*dfs: DataFrame) -> DataFrame:
    """Return the earliest ``start_time`` and latest ``end_time`` per city-day across all inputs."""
    bounds = F.min("start_time").alias("start_time"), F.max("end_time").alias(
        "end_time"
    )
    return union_batches(dfs).groupBy(*DAY_KEY).agg(*bounds)


def _find_spans_to_rebuild(strong_wind_df: DataFrame, index_df: DataFrame) -> Batch:
    """Return the time spans covering each city-day's new readings and its indexed episodes.

    Each span is exploded to one row per date so that the date can be used as a join key.
    """
    daily_bounds_df = strong_wind_df.groupBy("city", date_of("time").alias("date")).agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    spans_df = daily_bounds_df.join(index_df, list(DAY_KEY), "left").select(
        F.col("city").alias("span_city"),
        F.least("first", "start_time").alias("first"),
        F.greatest("last", "end_time").alias("last"),
    )
    return Batch.of(
        spans_df.distinct().withColumn(
            "span_date", _explode_date_range(F.col("first"), F.col("last"))
        ),
        "span_date",
    )


def maintain_latest_conditions(
    readings_df: DataFrame, conditions_table: Table
) -> DataStreamWriter:
    """Maintain each city's latest reading with a finite temperature, breaking ties by highest ``reading_id``.

    State is one row per city, and the result is independent of arrival order.
    """
    valid_df = with_finite_measures(
        readings_df.dropna(subset=READING_KEY).where(is_finite("temperature_2m"))
    )
    latest_df = valid_df.groupBy("city").agg(
        F.max(F.struct("time", "reading_id", "country", *MEASURES)).alias("latest")
    )
    return upsert_changes(latest_df.select("city", "latest.*"), conditions_table)


def compute_temperature_baselines(
    history_df: DataFrame, min_readings: int = 7
) -> DataFrame:
    """Compute the mean and sample standard deviation of temperature per city and hour of day."""
    return (
        history_df.where(is_finite("temperature_2m"))
        .groupBy("city", F.hour("time").alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            round_to_two_decimals(F.avg("temperature_2m")).alias("baseline_mean"),
            round_to_two_decimals(F.stddev_samp("temperature_2m")).alias(
                "baseline_stddev"
            ),
        )
        .where(F.col("readings") >= min_readings)
    )


def raise_temperature_alerts(
    readings_df: DataFrame,
    history_df: DataFrame,
    alerts_table: AppendOnlyTable,
    state_folder: str,
) -> DataStreamWriter:
    """Write one alert for each deduplicated reading whose temperature is anomalous relative to its baseline.

    Baselines are computed from ``history_df`` on the first run and reused afterwards.
    """
    baselines_table = FileTable.inside(history_df.sparkSession, state_folder, BASELINES)
    baselines_table.start_from(compute_temperature_baselines(history_df))
    dedup_table = _create_dedup_table(readings_df, state_folder, [])

    def process_batch(batch_df: DataFrame) -> None:
        new_readings = Batch.of(
            dedup_table.unseen(
                _deduplicate_readings(
                    batch_df, collect_distinct_dates(batch_df, "time")
                )
            ),
            "time",
        )
        is_outlier = is_finite("temperature_2m") & is_anomaly(
            "temperature_2m", "baseline_mean", "baseline_stddev"
        )
        joined_df = new_readings.rows.withColumn("hour", F.hour("time")).join(
            baselines_table.read(), list(BASELINES.key)
        )
        # Write alerts first: a replayed micro-batch skips readings that are already in the dedup table.
        alerts_table.insert_new(Batch(joined_df.where(is_outlier), new_readings.days))
        dedup_table.append(new_readings.rows)

    alerts_table.create()
    return foreach_batch(
        _select_keyed_readings(readings_df, ["temperature_2m"]), process_batch
    )
