"""The scheduled pipeline for one date, from extraction to the analytics table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators.daily import daily_summary, collect_distinct_dates
from obsflow.operators.documents import (
    PARSED_COLUMNS,
    filter_rejected_documents,
    filter_valid_documents,
)
from obsflow.operators.enrich import with_service_names
from obsflow.operators.requests import build_single_run
from obsflow.operators.trends import compute_analytics_from_daily
from obsflow.operators.validation import enforce_quality_gate
from obsflow.plans.analytics import write_analytics
from obsflow.plans.extract import extract
from obsflow.plans.load import first_arrivals, insert_enriched, summarise_days
from obsflow.plans.steps import run_steps
from obsflow.plans.transform import validate_documents, build_enriched_readings
from obsflow.schemas import RUN_STEPS, to_ddl
from obsflow.sources.files import publish
from obsflow.sources.landing import LANDING_ORDER, LandingFolder
from obsflow.sources.service import Service
from obsflow.sources.warehouse import Folders, Warehouse
from obsflow.workspace import checkpoint, observed, run_concurrently

_ACCEPTED_COLUMNS = {"fetch_date": "date", "path": "string", **PARSED_COLUMNS}


@dataclass(frozen=True)
class DailyRun:
    """A daily pipeline run. Each step is a method that persists its output and returns the affected row count.

    A run processes the documents for ``run_date`` and summarises the affected dates. With
    ``catch_up`` it processes the whole landing folder and summarises all history, which backfills
    anything that earlier runs missed.
    """

    run_date: dt.date
    locations: DataFrame
    service: Service
    warehouse: Warehouse
    folders: Folders
    catch_up: bool = False

    def run(self, resume: bool = False) -> dict[str, int]:
        """Run all steps or, with ``resume``, continue from the first incomplete step of this date's last run."""
        attempt = replace(
            self
        )  # Fresh copy, so nothing cached by an earlier attempt is reused.
        steps = {step: getattr(attempt, step) for step in RUN_STEPS}
        return run_steps(
            self.warehouse.log, f"scheduled__{self.run_date}", steps, resume
        )

    def extract(self) -> int:
        failures_path = self.folders.quarantine("requests", self.run_date)
        run = build_single_run(self._spark, self.run_date)
        return extract(
            run, self.locations, self.service, self._landing, failures_path
        ).landed

    def transform(self) -> int:
        raw_documents = self._landing.read(None if self.catch_up else [self.run_date])
        documents = validate_documents(raw_documents, for_loading=True)
        accepted, observation = observed(
            filter_valid_documents(documents).select(*_ACCEPTED_COLUMNS),
            readings=F.sum(F.size("time")),
        )
        run_concurrently(
            self._spark,
            lambda: publish(accepted, self._accepted_path),
            lambda: publish(
                filter_rejected_documents(documents),
                self.folders.quarantine("documents", self.run_date),
            ),
        )
        return observation.get["readings"]

    def create_tables(self) -> None:
        self.warehouse.create_tables()

    def load(self) -> int:
        return insert_enriched(
            first_arrivals(self._readings(), LANDING_ORDER), self.warehouse
        ).hourly_rows

    def summary(self) -> int:
        dates = (
            None if self.catch_up else collect_distinct_dates(self._readings(), "time")
        )
        conflicts_path = self.folders.quarantine("days", self.run_date)
        return summarise_days(
            self.warehouse, dates, conflicts_path, self._history
        ).upserted

    def quality_check(self) -> int:
        return enforce_quality_gate(
            self._history, self.warehouse.summary.read(), "readings"
        ).hourly_rows

    def analytics(self) -> int:
        return write_analytics(
            compute_analytics_from_daily(self._history), self.warehouse.analytics
        ).rows_written

    @cached_property
    def _history(self) -> DataFrame:
        """Daily metrics of the hourly table after the load, checkpointed so the last three steps share one scan."""
        return checkpoint(
            daily_summary(with_service_names(self.warehouse.hourly.read()))
        )

    @property
    def _spark(self) -> SparkSession:
        return self.locations.sparkSession

    @property
    def _landing(self) -> LandingFolder:
        return LandingFolder(self._spark, self.folders.landing)

    @property
    def _accepted_path(self) -> str:
        return self.folders.state("documents", self.run_date)

    def _readings(self) -> DataFrame:
        return build_enriched_readings(
            self._spark.read.schema(to_ddl(_ACCEPTED_COLUMNS)).parquet(
                self._accepted_path
            )
        )
