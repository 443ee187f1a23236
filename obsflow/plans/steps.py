"""Run the steps of a job in order and record their status in the run log."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import functions as F

from obsflow.functions.clock import utc_now
from obsflow.sources.literals import create_local_df
from obsflow.sources.tables import AppendOnlyTable
from obsflow.workspace import run_concurrently

logger = logging.getLogger(__name__)

Step = Callable[[], int | None]


def run_steps(
    run_log: AppendOnlyTable,
    run_id: str,
    steps: Mapping[str, Step],
    resume: bool = False,
) -> dict[str, int]:
    """Run each step, log its start and end, and return the affected row count per step.

    A failed step aborts the run. With ``resume``, the run restarts from the first step whose latest
    attempt did not succeed or predates that of the preceding step, and runs all steps from there.
    Execution is at-least-once: a step runs again if the job crashes before its success is logged.
    """
    run_log.create()
    finished_steps = _get_finished_steps(run_log, run_id, steps) if resume else set()
    events, row_counts = [], {}

    def record_event(
        step: str, status: str, row_count: int = 0, message: str | None = None
    ) -> None:
        logger.info("%s %s: %s, %d rows", run_id, step, status, row_count)
        events.append((run_id, step, status, row_count, message, utc_now()))

    def flush_events() -> None:
        if events:
            run_log.append(
                create_local_df(run_log.spark, events, run_log.layout.schema).coalesce(
                    1
                )
            )
            events.clear()

    try:
        for step, action in steps.items():
            if step in finished_steps:
                continue
            record_event(step, "started")
            try:
                row_counts[step] = (
                    run_concurrently(run_log.spark, action, flush_events)[0] or 0
                )
            except Exception as error:
                record_event(step, "failed", message=str(error))
                raise
            record_event(step, "success", row_counts[step])
    finally:
        flush_events()
    return row_counts


def _get_finished_steps(
    run_log: AppendOnlyTable, run_id: str, steps: Iterable[str]
) -> set[str]:
    events = run_log.read().where(
        (F.col("run_id") == run_id) & F.col("created_at").isNotNull()
    )
    latest_events = dict(
        events.groupBy("step").agg(F.max(F.struct("created_at", "status"))).collect()
    )
    finish_times = {}
    for step in steps:
        event = latest_events.get(step)
        if (
            event is None
            or event.status != "success"
            or any(
                event.created_at < finished_at for finished_at in finish_times.values()
            )
        ):
            break
        finish_times[step] = event.created_at
    return set(finish_times)
