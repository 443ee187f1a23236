"""Streaming jobs that monitor service health and pipeline runs. Events may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from obsflow.analysis.operations import (
    EVENT_KEY,
    fetch_health,
    step_attempts,
    step_events,
)
from obsflow.functions.clock import is_on_dates
from obsflow.schemas import RUN_LOG, TableSpec
from obsflow.sources.tables import Batch, FileTable, Table
from obsflow.streaming.running import expand_dates, foreach_batch, upsert_changes

FETCH_HEALTH = TableSpec(
    name="fetch_health",
    columns={
        "window_start": "timestamp_ntz",
        "calls": "bigint",
        "timeouts": "bigint",
        "http_errors": "bigint",
        "rate_limited": "bigint",
        "avg_elapsed_ms": "double",
        "max_elapsed_ms": "int",
    },
    key=("window_start",),
    dated_by="window_start",
)
STEP_ATTEMPTS = TableSpec(
    name="step_attempts",
    columns={
        "run_id": "string",
        "step": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "seconds": "bigint",
        "outcome": "string",
    },
    key=("run_id", "step", "started_at"),
    dated_by="started_at",
)
_EVENTS = TableSpec(
    "step_events",
    {name: RUN_LOG.columns[name] for name in EVENT_KEY},
    EVENT_KEY,
    "created_at",
)


def monitor_fetch_health(
    responses_df: DataFrame, health_table: Table
) -> DataStreamWriter:
    """Maintain service health metrics per 15-minute window. State grows by 96 rows per day."""
    return upsert_changes(fetch_health(responses_df), health_table)


def track_step_attempts(
    log_df: DataFrame, attempts_table: Table, state_folder: str
) -> DataStreamWriter:
    """Insert a row when a step attempt starts and update it when the end event arrives.

    A stream-stream join would delay unfinished attempts and drop late end events. Instead, events
    are stored in a state table, and starts and ends are matched again for each step in the micro-batch.
    """
    events_table = FileTable.inside(log_df.sparkSession, state_folder, _EVENTS)

    def process_batch(batch_df: DataFrame) -> None:
        events = Batch.of(step_events(batch_df), "created_at")
        events_table.insert_new(events)
        steps_df = events.rows.select("run_id", "step").distinct()
        history_df = events_table.read(
            expand_dates(events.days, before=1, after=1)
        ).join(steps_df, steps_df.columns, "semi")
        start_dates = expand_dates(events.days, before=1)
        attempts_table.upsert(
            Batch(
                step_attempts(history_df).where(is_on_dates("started_at", start_dates)),
                start_dates,
            )
        )

    return foreach_batch(log_df.select(*EVENT_KEY), process_batch)
