"""Streaming jobs that process all data currently available in the dataset.

Each function returns its output table once the stream has caught up. When called again with the
same ``output_dir``, it resumes from its checkpoint and processes only newly added files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from obsflow.operators.enrich import enrich
from obsflow.queries.inputs import output_folders, stored_readings
from obsflow.schemas import ENRICHED_COLUMNS, HOURLY, RAW, READING_COLUMNS, TableSpec
from obsflow.sources.dataset import read_table, stream_table
from obsflow.sources.landing import LandingFolder, filter_document_files
from obsflow.sources.tables import OverlayTable, FileTable, HashPartitionedTable
from obsflow.streaming import loading, monitoring, weather
from obsflow.streaming.running import run_available_now


class _StreamOutput:
    """A stream's output table and its landing, state and quarantine folders."""

    def __init__(self, spark: SparkSession, output_dir: str | None, layout: TableSpec):
        folders = output_folders(spark, output_dir)
        # Use small partitions to limit how much unaffected data each micro-batch reads and rewrites.
        self.table = (FileTable if layout.dated_by else HashPartitionedTable).inside(
            spark, folders.tables, layout, "day"
        )
        self.landing = folders.landing
        self.state = folders.state("streams", layout.name)
        self.quarantine = folders.quarantine("streams", layout.name)

    def after(self, writer: DataStreamWriter) -> DataFrame:
        run_available_now(writer, f"{self.state}/checkpoint")
        return self.table.read()


def _stream_fetched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "fetched_readings")


def stream_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dataset's new documents to a landing folder and stream them into the raw table."""
    output = _StreamOutput(spark, output_dir, RAW.with_columns(path="string"))
    landing = LandingFolder(spark, output.landing)
    landing.land_new(filter_document_files(read_table(spark, data_dir, "landed_files")))
    # Bundles that landed together are unordered, so process them in a single micro-batch.
    writer = loading.load_documents(landing.watch(), output.table, output.quarantine)
    return output.after(writer).select(*READING_COLUMNS, "path")


def stream_insert_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming readings and append them to the hourly table, skipping those already stored."""
    output = _StreamOutput(spark, output_dir, HOURLY.with_columns(reading_id="bigint"))
    hourly_table = OverlayTable(enrich(stored_readings(spark, data_dir)), output.table)
    writer = loading.load_readings(
        _stream_fetched_readings(spark, data_dir), hourly_table, output.quarantine
    )
    return output.after(writer).select("reading_id", *ENRICHED_COLUMNS)


def stream_daily_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a daily summary of incoming readings, handling duplicates and late data."""
    output = _StreamOutput(spark, output_dir, weather.LIVE_SUMMARY)
    return output.after(
        weather.maintain_daily_summary(
            _stream_fetched_readings(spark, data_dir), output.table, output.state
        )
    )


def stream_sliding_rainfall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each city's rainfall totals over 24-hour windows that slide every six hours."""
    output = _StreamOutput(spark, output_dir, weather.RAINFALL_WINDOWS)
    return output.after(
        weather.maintain_sliding_rainfall(
            _stream_fetched_readings(spark, data_dir), output.table, output.state
        )
    )


def stream_wind_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track episodes of strong wind for each city."""
    output = _StreamOutput(spark, output_dir, weather.WIND_EPISODES)
    return output.after(
        weather.maintain_wind_episodes(
            _stream_fetched_readings(spark, data_dir), output.table, output.state
        )
    )


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each city's latest conditions; late data never overwrites a newer reading."""
    output = _StreamOutput(spark, output_dir, weather.LATEST_CONDITIONS)
    return output.after(
        weather.maintain_latest_conditions(
            _stream_fetched_readings(spark, data_dir), output.table
        )
    )


def stream_temperature_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when an incoming temperature is far from the city's historical baseline for that hour."""
    output = _StreamOutput(spark, output_dir, weather.ALERTS)
    readings_stream = _stream_fetched_readings(spark, data_dir)
    history = stored_readings(spark, data_dir)
    return output.after(
        weather.raise_temperature_alerts(
            readings_stream, history, output.table, output.state
        )
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor API timeouts, errors and response times in 15-minute windows."""
    output = _StreamOutput(spark, output_dir, monitoring.FETCH_HEALTH)
    responses = stream_table(spark, data_dir, "api_responses")
    return output.after(monitoring.monitor_fetch_health(responses, output.table))


def stream_step_durations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match step start and end events to compute attempt durations and identify unfinished attempts."""
    output = _StreamOutput(spark, output_dir, monitoring.STEP_ATTEMPTS)
    run_log = stream_table(spark, data_dir, "run_log")
    return output.after(
        monitoring.track_step_attempts(run_log, output.table, output.state)
    )
