"""Maintenance jobs for stored readings: corrections, archiving and export."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.analysis.revisions import corrected_readings
from obsflow.functions.clock import timestamp_ntz_lit
from obsflow.operators.daily import collect_distinct_dates
from obsflow.operators.documents import DOCUMENT_COLUMNS, build_weekly_documents
from obsflow.schemas import RAW, TableSpec, to_ddl
from obsflow.sources.files import publish
from obsflow.sources.tables import AppendOnlyTable, Batch, FileTable, Table

logger = logging.getLogger(__name__)

# Raw readings with a serial id, such as those exported from a database.
NUMBERED_READINGS = TableSpec(
    name="readings",
    columns={"id": "bigint", **RAW.columns},
    key=("city", "id"),
    dated_by="time",
)


def apply_corrections(fetched: DataFrame, readings: Table) -> DataFrame:
    """Upsert corrected values into the stored readings, since first-write-wins loading ignores them.

    Only the dates that ``fetched`` covers are read. Returns the rows that changed.
    """
    stored = readings.read(collect_distinct_dates(fetched, "time"))
    corrections = Batch.of(corrected_readings(stored, fetched), "time")
    logger.info("corrected %d readings", readings.upsert(corrections))
    return corrections.rows


def archive_readings(
    live_table: FileTable, archive_table: AppendOnlyTable, cutoff_date: dt.date
) -> int:
    """Move readings before ``cutoff_date`` to the archive and return the number of newly archived rows.

    The archive is written first and skips rows it already has. A failure between the two writes
    can leave rows in both tables but never loses any, and a rerun completes the move.
    """
    is_expired = F.col("time") < timestamp_ntz_lit(cutoff_date)
    expired = live_table.read().where(is_expired)
    dates = collect_distinct_dates(expired, "time")
    archived_count = archive_table.insert_new(Batch(expired, dates))
    live_table.rewrite(dates, lambda df: df.where(~is_expired))
    logger.info("archived %d readings", archived_count)
    return archived_count


def export_weekly_documents(readings: DataFrame, path: str) -> DataFrame:
    """Overwrite the export at ``path`` with one JSON line per city and week, and read it back."""
    exported_count = publish(
        build_weekly_documents(readings), path, "json", ignoreNullFields="false"
    )
    logger.info("exported %d documents", exported_count)
    return readings.sparkSession.read.schema(
        to_ddl({**DOCUMENT_COLUMNS, "week_start": "date"})
    ).json(path)
