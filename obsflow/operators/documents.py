"""Parse, validate and build the API's JSON documents: location fields and an ``hourly`` object of parallel arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.categories import PRECIPITATION_BINS, WIND_BINS
from obsflow.functions.clock import format_minute, parse_minute, trunc_to_week
from obsflow.functions.columns import (
    any_of,
    prevent_inlining,
    first_matching_label,
    sum_columns,
)
from obsflow.functions.numbers import is_finite
from obsflow.functions.text import parse_json_object, reading_count
from obsflow.operators.enrich import with_finite_measures
from obsflow.schemas import MEASURES, PLACE_COLUMNS, to_ddl

COORDINATES = ("latitude", "longitude", "elevation")
HOURLY_ARRAYS = f"struct<{to_ddl({'time': 'array<string>', **dict.fromkeys(MEASURES, 'array<double>')})}>"
DOCUMENT_COLUMNS = {**PLACE_COLUMNS, "hourly": HOURLY_ARRAYS}
PARSED_COLUMNS = {
    **PLACE_COLUMNS,
    "time": "array<timestamp_ntz>",
    **dict.fromkeys(MEASURES, "array<double>"),
}

# A document missing any of these fields cannot be enriched.
REQUIRED_FIELDS = (
    "city",
    "country",
    "latitude",
    "longitude",
    "time",
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
)


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse the ``body`` column and validate each document independently.

    Adds the location columns, ``time`` and the measures as arrays, and ``reason``, which is null for a
    valid document and otherwise the first of ``malformed``, ``missing_field``, ``unequal_lengths`` and
    ``bad_time`` that applies.
    """
    # A string field accepts any JSON value, so read city and country as variants and check their types.
    schema = to_ddl({**DOCUMENT_COLUMNS, "city": "variant", "country": "variant"})
    document = F.col("document")
    parsed = (
        files.withColumn(
            "document", prevent_inlining(parse_json_object("body", schema))
        )
        .withColumn(
            "time", prevent_inlining(F.transform(document.hourly.time, parse_minute))
        )
        .withColumns(
            {
                **{
                    name: document[name].try_cast(dtype)
                    for name, dtype in PLACE_COLUMNS.items()
                },
                **{measure: document.hourly[measure] for measure in MEASURES},
            }
        )
    )
    has_invalid_time = F.exists("time", F.isnull)
    rejection_rules = {
        "malformed": document.isNull()
        | _is_non_string(document.city)
        | _is_non_string(document.country)
        | (has_invalid_time & _has_non_string_time(F.col("body"))),
        "missing_field": any_of(F.col(name).isNull() for name in REQUIRED_FIELDS),
        "unequal_lengths": any_of(
            F.array_size(measure) != F.array_size("time") for measure in MEASURES
        ),
        "bad_time": has_invalid_time,
    }
    return parsed.withColumn("reason", first_matching_label(rejection_rules)).drop(
        "document"
    )


def _is_non_string(value: Column) -> Column:
    return ~F.schema_of_variant(value).isin("STRING", "VOID")


def _has_non_string_time(body: Column) -> Column:
    """Check for non-string time values. Only documents with an invalid timestamp incur this second parse."""
    times = F.from_json(body, "hourly struct<time array<variant>>").hourly.time
    return F.exists(times, _is_non_string)


def filter_valid_documents(documents: DataFrame) -> DataFrame:
    return documents.where(F.col("reason").isNull())


def filter_rejected_documents(documents: DataFrame) -> DataFrame:
    """Return rejected documents in the quarantine schema: path, reason and the raw body."""
    return documents.where(F.col("reason").isNotNull()).select("path", "reason", "body")


def flatten(documents: DataFrame, keep: Sequence[str] = ("path",)) -> DataFrame:
    """Explode each parsed document into one reading per array ``position``; a missing array yields nulls."""
    arrays = [
        F.coalesce(measure, F.array().cast("array<double>")).alias(measure)
        for measure in MEASURES
    ]
    exploded = F.posexplode(F.arrays_zip("time", *arrays)).alias("position", "reading")
    return documents.select(*keep, *PLACE_COLUMNS, exploded).select(
        *keep, "position", *PLACE_COLUMNS, "reading.*"
    )


def profile_documents(documents: DataFrame) -> DataFrame:
    """Return each valid document's reading count, time range and number of null cells after enrichment."""
    num_readings = F.size("time").cast("bigint")

    def count_missing(
        measure: str, is_present: Callable[[Column], Column] = is_finite
    ) -> Column:
        return num_readings - F.zeroifnull(
            F.array_size(F.filter(measure, lambda value: is_present(value)))
        )

    null_counts = [
        F.isnull("elevation").cast("int") * num_readings,
        *map(count_missing, MEASURES),
        count_missing("temperature_2m"),  # Counted again for the Fahrenheit column
        count_missing(
            "wind_speed_10m", lambda speed: WIND_BINS.category(speed).isNotNull()
        ),
        count_missing(
            "precipitation",
            lambda amount: PRECIPITATION_BINS.category(amount).isNotNull(),
        ),
    ]
    return filter_valid_documents(documents).select(
        "path",
        "city",
        num_readings.alias("readings"),
        F.array_min("time").alias("first_time"),
        F.array_max("time").alias("last_time"),
        sum_columns(null_counts).alias("null_cells"),
    )


def describe_documents(files: DataFrame) -> DataFrame:
    """Summarise each raw document, valid or not: file name, city, country, latitude and reading count."""
    location = prevent_inlining(
        F.from_json("body", "city string, country string, latitude variant")
    )
    latitude = F.col("place.latitude")
    is_number = F.schema_of_variant(latitude).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return files.select(
        "path", reading_count(F.col("body")).alias("readings"), location.alias("place")
    ).select(
        F.col("path").alias("file_name"),
        "place.city",
        "place.country",
        F.when(is_number, latitude.try_cast("double")).alias("latitude"),
        "readings",
    )


def build_weekly_documents(readings: DataFrame) -> DataFrame:
    """Nest readings into one document per city and week: the inverse of :func:`flatten`.

    The location fields come from the week's latest reading.
    """
    cleaned = with_finite_measures(readings, (*COORDINATES, *MEASURES))
    weekly = cleaned.groupBy("city", trunc_to_week("time").alias("week_start")).agg(
        F.max(F.struct("time", "country", *COORDINATES)).alias("latest"),
        F.sort_array(F.collect_list(F.struct("time", *MEASURES))).alias("hours"),
    )
    hourly = F.struct(
        F.transform("hours.time", format_minute).alias("time"),
        *[F.col("hours")[measure].alias(measure) for measure in MEASURES],
    )
    location_cols = [f"latest.{name}" for name in ("country", *COORDINATES)]
    return weekly.select("city", "week_start", *location_cols, hourly.alias("hourly"))
