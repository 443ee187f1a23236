"""Convert readings between the source API schema and the enriched hourly table schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.categories import PRECIPITATION_BINS, WIND_BINS, CategoryBins
from obsflow.functions.clock import date_of, is_daytime, weekday_name
from obsflow.functions.numbers import celsius_to_fahrenheit, finite_or_null
from obsflow.schemas import ENRICHED_COLUMNS, ENRICHED_NAMES, MEASURES


def with_finite_measures(
    readings: DataFrame, measures: Iterable[str] = MEASURES
) -> DataFrame:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return readings.withColumns(
        {measure: finite_or_null(measure) for measure in measures}
    )


def enrich(
    readings: DataFrame,
    keep: Sequence[str] = (),
    wind_bins: CategoryBins = WIND_BINS,
    precipitation_bins: CategoryBins = PRECIPITATION_BINS,
) -> DataFrame:
    """Rename the measures and add calendar fields, the daytime flag, Fahrenheit and categories.

    Preserves every row, requires no shuffle and supports streaming DataFrames. The columns in ``keep``
    come before the 21 enriched columns.
    """
    renamed = with_finite_measures(readings).withColumnsRenamed(ENRICHED_NAMES)
    derived = {
        "hour": F.hour("time"),
        "day_of_week": weekday_name("date"),
        "month": F.month("date"),
        "year": F.year("date"),
        "is_daytime": is_daytime("time"),
        "temperature_fahrenheit": celsius_to_fahrenheit(F.col("temperature_celsius")),
        "precipitation_category": precipitation_bins.category("precipitation_mm"),
        "wind_category": wind_bins.category("wind_speed_kmh"),
    }
    return (
        renamed.withColumn("date", date_of("time"))
        .withColumns(derived)
        .select(*keep, *ENRICHED_COLUMNS)
    )


def with_service_names(enriched: DataFrame) -> DataFrame:
    """Rename the enriched measure columns back to their API names, which every analysis expects."""
    return enriched.withColumnsRenamed(
        {new: old for old, new in ENRICHED_NAMES.items()}
    )
