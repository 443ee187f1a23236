"""Load fetched readings in batches. The job can be stopped and resumed after any write."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial
from itertools import pairwise, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.clock import timestamp_ntz_lit
from obsflow.operators.daily import aggregate_daily_metrics, collect_distinct_dates
from obsflow.operators.enrich import with_finite_measures
from obsflow.operators.validation import with_rejection
from obsflow.plans.load import first_arrivals
from obsflow.plans.steps import run_steps
from obsflow.schemas import DAY_KEY, READING_COLUMNS, TableSpec
from obsflow.sources.tables import AppendOnlyTable, Batch, Table

_METRIC_COLUMNS = {
    "readings": "bigint",
    "avg_temperature": "double",
    "total_precipitation": "double",
}
DAILY_METRICS = TableSpec(
    name="daily_figures",
    columns={"city": "string", "date": "date", **_METRIC_COLUMNS},
    key=DAY_KEY,
    dated_by="date",
)


def load_in_batches(
    fetched: DataFrame,
    boundaries: Sequence[dt.date],
    readings: AppendOnlyTable,
    daily_metrics: Table,
    run_log: AppendOnlyTable,
    run_id: str,
    stop_before: str | None = None,
) -> dict[str, int]:
    """Load readings in batches, split by ``fetched_at`` at ``boundaries``, and keep the daily metrics in sync.

    The steps are ``figures_0`` for the readings already stored, then ``readings_1``, ``figures_1``,
    ``readings_2`` and so on. ``stop_before`` ends the job early, for instance at the end of a
    maintenance window. Calling again with the same ``run_id`` resumes from the run log. Both kinds
    of step are idempotent, so it does not matter where or how the job was stopped.
    """
    accepted = with_rejection(fetched).where(F.col("reason").isNull())

    def insert_readings(batch: DataFrame) -> int:
        deduplicated = first_arrivals(
            batch.select("reading_id", *READING_COLUMNS), ["reading_id"]
        )
        return readings.insert_new(deduplicated.transform(with_finite_measures))

    def upsert_daily_metrics(batch: DataFrame | None) -> int:
        stored = readings.read(
            None if batch is None else collect_distinct_dates(batch, "time")
        )
        return daily_metrics.upsert(
            Batch.of(aggregate_daily_metrics(stored, *_METRIC_COLUMNS), "date")
        )

    steps = {"figures_0": partial(upsert_daily_metrics, None)}
    for batch_number, (start, end) in enumerate(
        pairwise([None, *sorted(boundaries), None]), start=1
    ):
        batch = (
            accepted.where(F.col("fetched_at") >= timestamp_ntz_lit(start))
            if start
            else accepted
        )
        batch = (
            batch.where(F.col("fetched_at") < timestamp_ntz_lit(end)) if end else batch
        )
        steps[f"readings_{batch_number}"] = partial(insert_readings, batch)
        steps[f"figures_{batch_number}"] = partial(upsert_daily_metrics, batch)
    selected_steps = dict(takewhile(lambda step: step[0] != stop_before, steps.items()))
    return run_steps(run_log, run_id, selected_steps, resume=True)
