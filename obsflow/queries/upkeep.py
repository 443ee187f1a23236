"""Queries for table maintenance and pipeline operations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from obsflow.analysis import completeness, operations, revisions
from obsflow.operators.zones import with_utc_time
from obsflow.plans import maintenance
from obsflow.queries.inputs import fetched_readings, output_folders, stored_readings
from obsflow.schemas import MEASURES
from obsflow.sources.dataset import read_table
from obsflow.sources.files import publish_and_read
from obsflow.sources.tables import FileTable
from obsflow.sources.warehouse import Folders


def _reading_table(spark: SparkSession, folders: Folders, name: str) -> FileTable:
    return FileTable(spark, f"{folders.tables}/{name}", maintenance.NUMBERED_READINGS)


def apply_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrected values into a copy of the stored readings, and return the updated rows."""
    live_table = _reading_table(
        spark, output_folders(spark, output_dir), "live"
    ).start_from(stored_readings(spark, data_dir))
    updated_readings = maintenance.apply_corrections(
        fetched_readings(spark, data_dir), live_table
    )
    return updated_readings.select("id", "city", "time", *MEASURES, "changed_measures")


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often, and by how much, the latest version of a reading differs from the first."""
    return revisions.revision_impact(fetched_readings(spark, data_dir))


def reading_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the history table, with every version of each reading and its validity period."""
    versions = revisions.reading_versions(fetched_readings(spark, data_dir))
    return publish_and_read(
        versions, f"{output_folders(spark, output_dir).tables}/reading_versions"
    )


def archive_old_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: dt.date = dt.date(2026, 9, 15),
) -> DataFrame:
    """Move old readings from a copy of the live table to a monthly archive, and return an inventory of both."""
    folders = output_folders(spark, output_dir)
    live_table = _reading_table(spark, folders, "live").start_from(
        stored_readings(spark, data_dir)
    )
    archive_table = _reading_table(spark, folders, "archive")
    maintenance.archive_readings(live_table, archive_table, before)
    return completeness.monthly_inventory(
        {"archive": archive_table.read(), "live": live_table.read()}
    )


def export_weekly_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored readings as one JSON document per city and week, and read them back."""
    path = output_folders(spark, output_dir).report("weekly_documents")
    documents = maintenance.export_weekly_documents(
        stored_readings(spark, data_dir), path
    )
    return documents.select(
        "city",
        "week_start",
        "country",
        "latitude",
        "longitude",
        "elevation",
        "hourly.*",
    )


def readings_in_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert reading times to UTC, flagging local times that are nonexistent or ambiguous due to DST."""
    return with_utc_time(stored_readings(spark, data_dir).select("id", "city", "time"))


def backfill_plan(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2026, 8, 22),
    last_day: dt.date = dt.date(2026, 10, 20),
) -> DataFrame:
    """Build requests of at most seven days each to backfill every listed city's incomplete days."""
    locations = read_table(spark, data_dir, "locations")
    return completeness.backfill_plan(
        stored_readings(spark, data_dir), locations, first_day, last_day
    )


def daily_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fetch day's rows by load outcome: rejected, already stored, inserted or duplicate."""
    return operations.load_metrics(
        fetched_readings(spark, data_dir), stored_readings(spark, data_dir)
    )


def step_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the run log into attempts, successes, failures and rows affected per step and day."""
    return operations.step_metrics(read_table(spark, data_dir, "run_log"))


def run_restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's final status and the step to resume from."""
    return operations.find_restart_points(read_table(spark, data_dir, "run_log"))
