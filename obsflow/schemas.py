"""Measures, record schemas and table specs. The library never uses schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# Maps each hourly measure's weather API field name to its enriched column name.
ENRICHED_NAMES = {
    "temperature_2m": "temperature_celsius",
    "relative_humidity_2m": "humidity_percent",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "wind_speed_kmh",
    "pressure_msl": "pressure_hpa",
    "cloud_cover": "cloud_cover_percent",
}
MEASURES = tuple(ENRICHED_NAMES)

# Reading timestamps are wall-clock times in this time zone, regardless of the city's location.
REQUEST_ZONE = "Europe/Belgrade"

# The steps of a daily run, in execution order.
RUN_STEPS = (
    "extract",
    "transform",
    "create_tables",
    "load",
    "summary",
    "quality_check",
    "analytics",
)

READING_KEY = ("city", "time")
DAY_KEY = ("city", "date")
MAX_NAME_LENGTHS = {"city": 100, "country": 100}

PLACE_COLUMNS = {
    "city": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
    "elevation": "double",
}
READING_COLUMNS = {
    **PLACE_COLUMNS,
    "time": "timestamp_ntz",
    **dict.fromkeys(MEASURES, "double"),
}
FETCHED_COLUMNS = {
    "reading_id": "bigint",
    "fetch_id": "bigint",
    "fetched_at": "timestamp_ntz",
    **READING_COLUMNS,
}
CALENDAR_COLUMNS = {
    "date": "date",
    "hour": "int",
    "day_of_week": "string",
    "month": "int",
    "year": "int",
    "is_daytime": "boolean",
}
ENRICHED_COLUMNS = {
    **PLACE_COLUMNS,
    "time": "timestamp_ntz",
    **CALENDAR_COLUMNS,
    "temperature_celsius": "double",
    "temperature_fahrenheit": "double",
    "humidity_percent": "double",
    "precipitation_mm": "double",
    "precipitation_category": "string",
    "wind_speed_kmh": "double",
    "wind_category": "string",
    "pressure_hpa": "double",
    "cloud_cover_percent": "double",
}
SUMMARY_METRICS = (
    "avg_temperature",
    "min_temperature",
    "max_temperature",
    "avg_humidity",
    "total_precipitation",
    "avg_wind_speed",
    "max_wind_speed",
    "avg_pressure",
    "avg_cloud_cover",
    "daytime_avg_temp",
    "nighttime_avg_temp",
)
LOCATION_COLUMNS = {
    "location_id": "bigint",
    "name": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
}
RUN_COLUMNS = {
    "run_no": "bigint",
    "run_date": "date",
    "mode": "string",
    "start_date": "date",
    "end_date": "date",
}
RESPONSE_LOG_COLUMNS = {
    "response_id": "bigint",
    "location_id": "bigint",
    "start_date": "date",
    "end_date": "date",
    "requested_at": "timestamp_ntz",
    "status": "int",
    "elapsed_ms": "int",
    "body": "string",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render ``{name: type}`` as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints, independent of the storage backend.

    ``dated_by`` names the date or timestamp column used for partitioning and partition pruning;
    rows with the same ``key`` must have the same value in it. ``stamp`` names the audit column,
    which is set to the write time in UTC.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    stamp: str | None = None
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    def with_columns(self, **columns: str) -> TableSpec:
        """Return a copy of this spec with additional columns, for example to record row lineage."""
        return replace(self, columns={**self.columns, **columns})


# The five tables in a deployment. Each name is also used as the database table name.
RAW = TableSpec(
    name="raw_weather",
    columns={**READING_COLUMNS, "ingested_at": "timestamp_ntz"},
    key=READING_KEY,
    dated_by="time",
    stamp="ingested_at",
    required=("city", "country", "latitude", "longitude", "time"),
    max_lengths=MAX_NAME_LENGTHS,
)
HOURLY = TableSpec(
    name="weather_hourly",
    columns={**ENRICHED_COLUMNS, "loaded_at": "timestamp_ntz"},
    key=READING_KEY,
    dated_by="time",
    stamp="loaded_at",
    required=(*RAW.required, *CALENDAR_COLUMNS),
    max_lengths={
        **MAX_NAME_LENGTHS,
        "day_of_week": 20,
        "precipitation_category": 20,
        "wind_category": 20,
    },
)
SUMMARY = TableSpec(
    name="daily_weather_summary",
    columns={
        "city": "string",
        "country": "string",
        "date": "date",
        **dict.fromkeys(SUMMARY_METRICS, "double"),
        "computed_at": "timestamp_ntz",
    },
    key=DAY_KEY,
    dated_by="date",
    stamp="computed_at",
    required=("city", "country", "date"),
    max_lengths=MAX_NAME_LENGTHS,
)
ANALYTICS = TableSpec(
    name="spark_city_analytics",
    columns={
        "city": "string",
        "country": "string",
        "date": "date",
        "avg_temperature": "double",
        "rolling_avg_7d": "double",
        "temperature_rank": "int",
        "city_mean_temp": "double",
        "city_stddev_temp": "double",
        "is_anomaly": "boolean",
    },
    key=("city", "country", "date"),
    required=("city", "country", "date"),
    max_lengths=MAX_NAME_LENGTHS,
)
RUN_LOG = TableSpec(
    name="pipeline_log",
    columns={
        "run_id": "string",
        "step": "string",
        "status": "string",
        "rows_affected": "bigint",
        "message": "string",
        "created_at": "timestamp_ntz",
    },
    stamp="created_at",
    required=("run_id", "step", "status"),
    max_lengths={"run_id": 100, "step": 50, "status": 20},
)
