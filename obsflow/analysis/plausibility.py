"""Plausibility checks and anomaly detection for stored data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from obsflow.functions.clock import hours_interval, trunc_to_week
from obsflow.functions.columns import any_of, first_matching_label
from obsflow.functions.numbers import (
    finite_or_null,
    is_finite,
    settled,
    round_to_six_decimals,
)
from obsflow.functions.text import normalize_name
from obsflow.operators.arrivals import first_per_key
from obsflow.operators.daily import aggregate_daily_metrics, daily_means
from obsflow.operators.series import (
    hour_offset_window,
    split_into_time_blocks,
    with_run_number,
)
from obsflow.operators.skew import repartition_by_size, with_group_aggregates
from obsflow.schemas import DAY_KEY
from obsflow.workspace import checkpoint, materialize

# The physically possible (min, max) range of each measure.
PHYSICAL_LIMITS = {
    "temperature_2m": (-90, 60),
    "relative_humidity_2m": (0, 100),
    "precipitation": (0, 400),
    "wind_speed_10m": (0, 400),
    "pressure_msl": (850, 1100),
    "cloud_cover": (0, 100),
}


def implausible_readings(readings: DataFrame, spike_degrees: float = 10.0) -> DataFrame:
    """Find values outside their physical limits and temperature spikes relative to both adjacent hours."""

    def out_of_range_value(measure: str) -> Column:
        return F.when(
            ~finite_or_null(measure).between(*PHYSICAL_LIMITS[measure]), F.col(measure)
        )

    out_of_range = (
        readings.where(
            any_of(
                out_of_range_value(measure).isNotNull() for measure in PHYSICAL_LIMITS
            )
        )
        .withColumns(
            {measure: out_of_range_value(measure) for measure in PHYSICAL_LIMITS}
        )
        .unpivot(["id", "city", "time"], list(PHYSICAL_LIMITS), "measure", "value")
        .where(F.col("value").isNotNull())
        .withColumn("rule", F.lit("range"))
    )
    spikes = _find_temperature_spikes(readings, spike_degrees).withColumns(
        {"measure": F.lit("temperature_2m"), "rule": F.lit("spike")}
    )
    return out_of_range.unionByName(spikes).select(
        "id", "measure", "rule", "city", "time", "value"
    )


def _find_temperature_spikes(readings: DataFrame, spike_degrees: float) -> DataFrame:
    finite_readings = readings.where(is_finite("temperature_2m")).selectExpr(
        "id", "city", "time", "temperature_2m AS value"
    )
    deltas = split_into_time_blocks(
        finite_readings, hours_back=1, hours_ahead=1
    ).withColumns(
        {
            "over_earlier": F.col("value")
            - F.avg("value").over(hour_offset_window(-1)),
            "over_later": F.col("value") - F.avg("value").over(hour_offset_window(1)),
        }
    )
    min_abs_delta = F.least(F.abs("over_earlier"), F.abs("over_later"))
    is_spike = F.expr("over_earlier * over_later > 0") & (
        round_to_six_decimals(min_abs_delta) > spike_degrees
    )
    return deltas.where(F.col("is_own") & is_spike).select(*finite_readings.columns)


def stuck_temperatures(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of identical temperatures with at most one hour between consecutive readings.

    Runs are first computed per city and week. Only the first and last run of a week can cross a
    week boundary, so only those two are then merged across weeks.
    """
    single_reading_runs = readings.select(
        "city",
        trunc_to_week("time").alias("week"),
        F.col("time").alias("start_time"),
        F.col("time").alias("end_time"),
        F.lit(1).alias("readings"),
        finite_or_null("temperature_2m").alias("temperature_2m"),
    )
    week_window = Window.partitionBy("city", "week")
    sort_columns = ("start_time", "end_time", "temperature_2m")
    weekly_runs = _merge_runs(
        repartition_by_size(single_reading_runs, ["city", "week"], readings.count()),
        week_window.orderBy(*sort_columns),
        F.lit(True),
    )

    is_edge = (F.col("run") == 1) | (F.col("run") == F.max("run").over(week_window))
    candidates = weekly_runs.withColumn("is_edge", is_edge).where(
        F.col("is_edge") | (F.col("readings") >= min_readings)
    )
    # A null week puts all of a city's edge runs in one window partition; other runs keep their week.
    regrouped = candidates.withColumn("week", F.when(~F.col("is_edge"), F.col("week")))
    runs = _merge_runs(regrouped, week_window.orderBy(*sort_columns), F.col("run") == 1)
    return runs.where(
        (F.col("readings") >= min_readings) & F.col("temperature_2m").isNotNull()
    ).drop("week", "run")


def _merge_runs(runs: DataFrame, window: WindowSpec, can_merge: Column) -> DataFrame:
    """Merge each eligible run into the previous one if temperatures match and the gap is at most an hour."""
    is_same_temperature = F.col("temperature_2m") == F.lag("temperature_2m").over(
        window
    )
    is_contiguous = F.col("start_time") - F.lag("end_time").over(
        window
    ) <= hours_interval(1)
    return (
        with_run_number(runs, window, can_merge & is_same_temperature & is_contiguous)
        .groupBy("city", "week", "run")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("readings").alias("readings"),
            F.max("temperature_2m").alias("temperature_2m"),
        )
    )


def detect_level_shifts(readings: DataFrame, window_days: int = 14) -> DataFrame:
    """Find each city's largest level shift between the previous and next ``window_days`` daily means."""
    city_window = Window.partitionBy("city").orderBy("date")
    before = city_window.rowsBetween(-window_days, -1)
    after = city_window.rowsBetween(0, window_days - 1)
    candidates = (
        daily_means(readings)
        .select(
            "city",
            F.col("date").alias("shift_date"),
            F.avg("avg_temperature").over(before).alias("mean_before"),
            F.avg("avg_temperature").over(after).alias("mean_after"),
            (F.count("*").over(before) + F.count("*").over(after)).alias("means"),
        )
        .where(F.col("means") == 2 * window_days)
        .withColumn("shift", settled(F.col("mean_after") - F.col("mean_before")))
    )
    return first_per_key(
        candidates, ["city"], [F.abs("shift").desc(), "shift_date"]
    ).drop("means")


def find_name_collisions(fetched: DataFrame) -> DataFrame:
    """Find city names with multiple spellings or countries, which split one series or merge two.

    Colliding names are identified first, so only their readings are shuffled for the count.
    """
    city_readings = fetched.select("city", "country", "reading_id").dropna()
    variants = checkpoint(
        city_readings.select("city", "country")
        .distinct()
        .withColumn("folded_name", normalize_name("city"))
    )
    aggregates = F.count("*").cast("int").alias("variants"), F.count_distinct(
        "country"
    ).cast("int").alias("countries")
    collisions = materialize(
        with_group_aggregates(variants, "folded_name", *aggregates).where(
            "variants > 1"
        )
    )
    return (
        city_readings.join(collisions, ["city", "country"])
        .groupBy("city", "country", "folded_name", "variants", "countries")
        .agg(F.count_distinct("reading_id").alias("readings"))
    )


def audit_daily_summaries(
    readings: DataFrame, summaries: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Reconcile daily summaries against the readings and report missing, orphaned or stale rows."""
    actual = aggregate_daily_metrics(
        readings, "avg_temperature", "total_precipitation"
    ).selectExpr(
        *DAY_KEY,
        "avg_temperature AS actual_temperature",
        "total_precipitation AS actual_precipitation",
        "true AS read",
    )
    stored = summaries.select(
        *DAY_KEY,
        finite_or_null("avg_temperature").alias("stored_temperature"),
        finite_or_null("total_precipitation").alias("stored_precipitation"),
        F.lit(True).alias("summarised"),
    )

    def is_mismatch(name: str) -> Column:
        stored_value = F.col(f"stored_{name}")
        actual_value = F.col(f"actual_{name}")
        return (stored_value.isNull() != actual_value.isNull()) | (
            F.abs(stored_value - actual_value) > tolerance
        )

    findings = {
        "missing": F.col("summarised").isNull(),
        "orphaned": F.col("read").isNull(),
        "stale": is_mismatch("temperature") | is_mismatch("precipitation"),
    }
    metric_columns = (
        "stored_temperature",
        "actual_temperature",
        "stored_precipitation",
        "actual_precipitation",
    )
    joined = stored.join(actual, list(DAY_KEY), "full")
    return joined.select(
        *DAY_KEY, first_matching_label(findings).alias("finding"), *metric_columns
    ).dropna(subset="finding")
