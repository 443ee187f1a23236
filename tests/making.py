"""Builders for small test inputs. Locations are fictional and values are synthetic, not real measurements."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from obsflow.schemas import to_ddl
from obsflow.sources.dataset import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_PLACE = {
    "city": "Alba",
    "country": "Norland",
    "latitude": 44.8,
    "longitude": 20.5,
    "elevation": 132.0,
}

parse_datetime = dt.datetime.fromisoformat
parse_date = dt.date.fromisoformat


def make_arrow_table(schema: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, filling columns missing from a row with null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def append_parquet_file(
    data_dir: Path | str, table: str, rows: Iterable[Mapping]
) -> None:
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLES[table], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_dataset(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    for table in TABLES:
        append_parquet_file(data_dir, table, tables.get(table, ()))
    return str(data_dir)


def reading(
    time: str | dt.datetime | None, city: str | None = "Alba", **values: object
) -> dict:
    return {
        **_DEFAULT_PLACE,
        "city": city,
        "time": parse_datetime(time) if isinstance(time, str) else time,
        **values,
    }


def make_stored_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(
        spark,
        TABLES["stored_readings"],
        ({"id": row_id, **row} for row_id, row in enumerate(rows, 1)),
    )


def make_fetched_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a fetched readings DataFrame. `reading_id` and `fetch_id` default to the row's 1-based position."""
    rows_with_defaults = (
        {
            "reading_id": row_id,
            "fetch_id": row_id,
            "fetched_at": parse_datetime("2026-06-10"),
            **row,
        }
        for row_id, row in enumerate(rows, 1)
    )
    return make_df(spark, TABLES["fetched_readings"], rows_with_defaults)


def make_daily_series(
    temperatures: Iterable[float | None], city: str = "Alba", start: str = "2026-06-01"
) -> list[dict]:
    """Return one reading per temperature, on consecutive days from `start`."""
    daily_values = enumerate(temperatures)
    return [
        reading(
            parse_datetime(start) + dt.timedelta(offset), city, temperature_2m=value
        )
        for offset, value in daily_values
    ]


def make_location(
    location_id: int,
    name: str,
    latitude: float = 44.8,
    longitude: float = 20.5,
    **values: object,
) -> dict:
    location = {
        "name": name,
        "country": "Norland",
        "latitude": latitude,
        "longitude": longitude,
    }
    return {"location_id": location_id, **location, **values}


def make_document(
    without: Iterable[str] = (), day: str = "2026-06-01", **overrides: object
) -> str:
    """Return a JSON document of four readings, optionally overriding or omitting top-level fields or hourly arrays."""
    hourly = {
        "time": [f"{day}T{hour:02d}:00" for hour in (0, 6, 12, 18)],
        "temperature_2m": [15.0, 18.0, 28.0, 22.0],
        "relative_humidity_2m": [80, 65, 40, 55],
        "precipitation": [0.0, 0.0, 2.5, 0.0],
        "wind_speed_10m": [3.0, 12.0, 25.0, 8.0],
        "pressure_msl": [1013.0, 1012.0, 1010.0, 1011.0],
        "cloud_cover": [90, 50, 10, 30],
    }
    document = {**_DEFAULT_PLACE, "hourly": hourly}
    for name, value in overrides.items():
        (hourly if name in hourly else document)[name] = value
    for name in without:
        del (hourly if name in hourly else document)[name]
    return json.dumps(document, indent=2)


def crash(*_args: object, **_kwargs: object) -> None:
    raise OSError("the job was stopped")
