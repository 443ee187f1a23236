"""The five warehouse tables and the directory layout of a deployment."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators.enrich import enrich
from obsflow.schemas import ANALYTICS, HOURLY, RAW, RUN_LOG, SUMMARY, TableSpec
from obsflow.sources.database import Database, DatabaseTable
from obsflow.sources.tables import AppendOnlyTable, OverlayTable, FileTable, Table


@dataclass(frozen=True)
class Folders:
    """Storage paths used by the jobs, under a single root on a shared file system."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def tables(self) -> str:
        return f"{self.root}/tables"

    def quarantine(self, *segments: object) -> str:
        """Return a path for rejected input and its rejection reasons."""
        return self._below("quarantine", *segments)

    def report(self, *segments: object) -> str:
        return self._below("reports", *segments)

    def state(self, *segments: object) -> str:
        """Return a path for the state a job needs to resume after a restart."""
        return self._below("state", *segments)

    def _below(self, *segments: object) -> str:
        return "/".join([self.root, *map(str, segments)])


@dataclass(frozen=True)
class Warehouse:
    raw: AppendOnlyTable
    hourly: AppendOnlyTable
    summary: Table
    analytics: Table
    log: AppendOnlyTable

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, grain: str = "month"
    ) -> Warehouse:
        return cls._of(lambda spec: FileTable.inside(spark, folder, spec, grain))

    @classmethod
    def in_database(cls, spark: SparkSession, database: Database) -> Warehouse:
        return cls._of(lambda spec: DatabaseTable(spark, database, spec))

    @classmethod
    def _of(cls, make_table: Callable[[TableSpec], Table]) -> Warehouse:
        return cls(
            make_table(RAW),
            make_table(HOURLY),
            make_table(SUMMARY),
            make_table(ANALYTICS),
            make_table(RUN_LOG),
        )

    def continuing(self, history_df: DataFrame) -> Warehouse:
        """Return a warehouse whose raw and hourly tables include ``history_df`` without copying it."""
        return replace(
            self,
            raw=OverlayTable(history_df, self.raw),
            hourly=OverlayTable(enrich(history_df), self.hourly),
        )

    def create_tables(self) -> None:
        for table in (self.raw, self.hourly, self.summary, self.analytics, self.log):
            table.create()
