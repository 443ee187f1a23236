"""Keyed tables that implement the jobs' write operations on top of Spark's file writer.

Each table assumes a single writer. Files change only on job commit, so an executor loss or job
failure leaves the table unchanged. The commit itself replaces partitions one at a time and is not
atomic, because plain directories provide no stronger guarantee.
"""

from __future__ import annotations

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.functions.clock import timestamp_ntz_lit, date_of, is_on_dates, utc_now
from obsflow.functions.columns import all_of
from obsflow.operators.sieve import split_by_bloom_filter
from obsflow.schemas import TableSpec
from obsflow.sources import files
from obsflow.sources.literals import create_empty_df
from obsflow.workspace import checkpoint, observed, run_concurrently

# Length of the ISO date prefix used as the ``period`` partition value for each grain.
GRAINS = {"year": 4, "month": 7, "day": 10}
UNDATED_PARTITION = "undated"

# Upserts split month or year partitions above this size into daily ones to avoid repeated large rewrites.
SPLIT_BYTES = 32 << 20
_SPLIT_MARKER = ".split="


@dataclass(frozen=True)
class Batch:
    """Rows to write to a table, along with the dates they affect.

    The dates let a table read and rewrite only the affected partitions.
    """

    rows: DataFrame
    days: Collection[dt.date] | None

    @classmethod
    def of(cls, rows: DataFrame, dated_by: str | None) -> Batch:
        """Checkpoint the rows and collect their distinct dates in the same pass."""
        if dated_by is None:
            return cls(checkpoint(rows), None)
        # Collect dates as strings, because observed date values are converted through the Julian calendar.
        observed_df, observation = observed(
            rows, days=F.collect_set(date_of(dated_by)).cast("array<string>")
        )
        return cls(
            checkpoint(observed_df),
            sorted(map(dt.date.fromisoformat, observation.get["days"])),
        )

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> Batch:
        """Apply a transformation, which must not change any row's date."""
        return replace(self, rows=step(self.rows))


class AppendOnlyTable(ABC):
    """A table whose rows are immutable once written."""

    def __init__(self, spark: SparkSession, layout: TableSpec):
        self.spark = spark
        self.layout = layout

    @abstractmethod
    def create(self) -> None:
        """Create the table if it does not exist."""

    @abstractmethod
    def read(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given dates."""

    @abstractmethod
    def append(self, rows: DataFrame) -> int:
        """Append rows without checking for duplicate keys and return the number written."""

    def snapshot(self) -> DataFrame:
        """Return all rows, isolated from later appends.

        A file scan lists its files only once, so a plain read is already a snapshot.
        """
        return self.read()

    def unseen(self, batch: Batch) -> DataFrame:
        """Return the batch rows whose key is not in the table."""
        return batch.rows.join(
            self._keys(batch.days), list(self.layout.key), "left_anti"
        )

    def mark_unseen(self, batch: Batch, flag_column: str) -> Batch:
        """Add a boolean ``flag_column`` to the batch that is true for :meth:`unseen` rows."""
        keys_match = all_of(
            F.col(f"stored.{name}") == F.col(f"incoming.{name}").outer()
            for name in self.layout.key
        )
        key_exists = self._keys(batch.days).alias("stored").where(keys_match).exists()
        return batch.transform(
            lambda rows: rows.alias("incoming").withColumn(flag_column, ~key_exists)
        )

    def insert_new(self, batch: Batch) -> int:
        """Append only rows with new keys, so the first write wins and reruns are idempotent.

        Keys must be unique within the batch. Returns the number of rows inserted.
        """
        return self.append(self.unseen(batch))

    def _keys(self, days: Collection[dt.date] | None) -> DataFrame:
        """Read the key columns with a sort-merge join hint.

        Keys compress so well that Spark would otherwise underestimate their size and broadcast millions of them.
        """
        return self.read(days).select(*self.layout.key).hint("merge")

    def _fitted(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the table schema.

        A missing audit column is set to the current UTC time. Other missing optional columns become null.
        """
        if self.layout.stamp and self.layout.stamp not in rows.columns:
            rows = rows.withColumn(self.layout.stamp, timestamp_ntz_lit(utc_now()))
        return _conform_to_schema(rows, self.layout)


class Table(AppendOnlyTable):
    """A table that also supports overwrites and upserts."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the number written."""

    @abstractmethod
    def upsert(self, batch: Batch, keep: Sequence[str] = ()) -> int:
        """Insert rows with new keys and update existing rows, preserving their ``keep`` columns.

        Incoming nulls overwrite stored values, and no rows are deleted. A duplicate key in the batch
        fails the job and leaves the table unchanged. Returns the number of rows inserted or updated.
        """

    def _with_unique_keys(self, rows: DataFrame) -> DataFrame:
        key = self.layout.key
        error_message = F.concat(
            F.lit(f"{self.layout.name}: repeated key "), F.to_json(F.struct(*key))
        )
        ranked_df = rows.withColumn(
            "_copy", F.row_number().over(Window.partitionBy(*key).orderBy(*key))
        )
        return ranked_df.where(
            F.when(F.col("_copy") > 1, F.raise_error(error_message)).otherwise(True)
        ).drop("_copy")


def _conform_to_schema(rows: DataFrame, layout: TableSpec) -> DataFrame:
    """Select and cast the table's columns.

    Missing optional columns become null. Spark raises an error for missing required columns.
    """
    sources = {name: f"`{name}`" for name in (*rows.columns, *layout.required)}
    casts = [
        f"CAST({sources.get(name, 'NULL')} AS {dtype}) AS `{name}`"
        for name, dtype in layout.columns.items()
    ]
    return rows.selectExpr(*casts)


def _extract_prefixed_names(entries: Collection[str], prefix: str) -> set[str]:
    return {entry.removeprefix(prefix) for entry in entries if entry.startswith(prefix)}


def _is_coarser_than_day(period: str) -> bool:
    return period[0].isdigit() and len(period) < GRAINS["day"]


class FileTable(Table):
    """A file-backed table with one ``period=...`` partition per ``grain`` (monthly by default).

    Use ``grain="day"`` if a single day has enough data to produce well-sized files. A table with
    existing data keeps its current grain. A partition larger than :data:`SPLIT_BYTES` is split into
    daily partitions by the next upsert. A missing directory is read as an empty table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableSpec,
        grain: str = "month",
        file_format: str = "parquet",
    ):
        super().__init__(spark, layout)
        self.path = path
        self.file_format = file_format
        partition_values = [
            name.partition("=")[2] for name in files.list_entry_names(spark, path)
        ]
        self._period_length = min(
            (len(name) for name in partition_values if name[:1].isdigit()),
            default=GRAINS[grain],
        )

    @classmethod
    def inside(
        cls, spark: SparkSession, folder: str, layout: TableSpec, grain: str = "month"
    ) -> FileTable:
        """Return the table stored at ``<folder>/<table name>``."""
        return cls(spark, f"{folder}/{layout.name}", layout, grain)

    def create(self) -> None:
        files.make_folder(self.spark, self.path)

    def read(self, days: Collection[dt.date] | None = None) -> DataFrame:
        df = self.scan(self.periods(days))
        return df if days is None else df.where(is_on_dates(self.layout.dated_by, days))

    def append(self, rows: DataFrame) -> int:
        return self._write(self._fitted(rows), "append", count=F.count("*"))["count"]

    def start_from(self, rows: DataFrame) -> FileTable:
        """Seed the table with a copy of ``rows`` if it has no partitions yet."""
        if not self.periods(None):
            self.append(rows)
        return self

    def replace(self, rows: DataFrame) -> int:
        return self._overwrite(self.periods(None), self._fitted(rows))

    def rewrite(
        self,
        days: Collection[dt.date] | None,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions containing ``days`` by applying ``transform`` to all of their rows."""
        periods = self.periods(days)
        self._overwrite(periods, self._fitted(transform(self.scan(periods))))

    def upsert(self, batch: Batch, keep: Sequence[str] = ()) -> int:
        return self._merge(batch.rows, self.periods(batch.days), keep)

    def _merge(
        self, rows: DataFrame, periods: Collection[str], keep: Sequence[str]
    ) -> int:
        """Upsert ``rows`` using a full outer join with the given partitions.

        For large partitions, stored rows ruled out by a Bloom filter bypass the join and are shuffled only once.
        """
        key = list(self.layout.key)
        sizes = {
            period: files.get_size_bytes(self.spark, self._folder(period))
            for period in periods
        }
        source_df = self._with_unique_keys(self._fitted(rows)).withColumn(
            "is_new", F.lit(True)
        )
        target_df = self.scan(periods).withColumn("is_old", F.lit(True))
        unchanged_df = None
        if sum(sizes.values()) > SPLIT_BYTES:
            source_df = checkpoint(source_df)
            target_df, unchanged_df = split_by_bloom_filter(target_df, source_df, key)
        exprs = [
            (
                f"IF(is_old, old.`{name}`, new.`{name}`) AS `{name}`"
                if name in keep
                else f"IF(is_new, new.`{name}`, old.`{name}`) AS `{name}`"
            )
            for name in self.layout.columns
            if name not in key
        ]
        merged_df = (
            source_df.alias("new")
            .join(target_df.alias("old"), key, "full")
            .selectExpr(*key, *exprs, "is_new")
        )
        if unchanged_df is not None:
            merged_df = unchanged_df.drop("is_old").unionByName(
                merged_df, allowMissingColumns=True
            )
        oversized = {
            period
            for period, size in sizes.items()
            if _is_coarser_than_day(period) and size > SPLIT_BYTES
        }
        with self._splitting(oversized):
            return self._write(
                merged_df, "overwrite", oversized, count=F.count("is_new")
            )["count"]

    def periods(self, days: Collection[dt.date] | None) -> set[str]:
        """Return the active partition values, optionally limited to those containing ``days``."""
        length = self._period_length
        entries = files.list_entry_names(self.spark, self.path)
        partitions = _extract_prefixed_names(entries, "period=")
        split = _extract_prefixed_names(entries, _SPLIT_MARKER)
        base_partitions = {
            name
            for name in partitions
            if len(name) <= length or name == UNDATED_PARTITION
        }
        active = (base_partitions - split) | {
            name for name in partitions - base_partitions if name[:length] in split
        }
        if days is None:
            return active
        return active & {
            day.isoformat()[:end] for day in days for end in (length, None)
        }

    @contextmanager
    def _splitting(self, periods: set[str]) -> Iterator[None]:
        """Split ``periods`` into the daily partitions written inside the ``with`` block.

        Daily partitions become visible only once the split marker exists, so an interrupted split is safe.
        """
        partitions = (
            _extract_prefixed_names(
                files.list_entry_names(self.spark, self.path), "period="
            )
            if periods
            else set()
        )
        stale_partitions = {
            name
            for name in partitions - periods
            if name[: self._period_length] in periods
        }
        run_concurrently(
            self.spark, *[partial(self._write_empty, day) for day in stale_partitions]
        )
        yield
        for period in periods:
            files.make_folder(self.spark, f"{self.path}/{_SPLIT_MARKER}{period}")
            self._write_empty(period)

    def _folder(self, period: str) -> str:
        return f"{self.path}/period={period}"

    def scan(self, periods: Collection[str]) -> DataFrame:
        """Read the given partitions by explicit path, so Spark does not list the entire table."""
        if not periods:
            return create_empty_df(self.spark, self.layout.schema)
        partition_paths = [self._folder(period) for period in sorted(periods)]
        return self.spark.read.load(
            partition_paths, self.file_format, self.layout.schema
        )

    def _by_period(
        self, rows: DataFrame, periods_to_split: Collection[str]
    ) -> DataFrame:
        """Add the ``period`` partition column and rebalance into well-sized files by the first key column.

        A load scatters each city's hourly rows across all tasks. Writing them without clustering
        would make map-side aggregation ineffective in downstream rollups.
        """
        if not self.layout.dated_by:
            return rows.withColumn("period", F.lit("all"))
        date = date_of(self.layout.dated_by)
        period = F.substring(date.cast("string"), 1, self._period_length)
        if split := _extract_prefixed_names(
            files.list_entry_names(self.spark, self.path), _SPLIT_MARKER
        ).union(periods_to_split):
            period = F.when(period.isin(split), date.cast("string")).otherwise(period)
        partitioned_df = rows.withColumn(
            "period", F.coalesce(period, F.lit(UNDATED_PARTITION))
        )
        # Daily rows gain nothing from map-side aggregation and produce fewer files when not clustered by city.
        cluster_columns = (
            self.layout.key[:1]
            if self.layout.columns[self.layout.dated_by] != "date"
            else ()
        )
        return partitioned_df.hint("rebalance", "period", *cluster_columns)

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        periods_to_split: Collection[str] = (),
        **metrics: Column,
    ) -> dict:
        """Append to or overwrite the partitions that ``rows`` belong to, and return the observed ``metrics``.

        Rows are sorted by date within each file, so date-filtered scans can skip most of the data.
        """
        observed_df, observation = observed(
            self._by_period(rows, periods_to_split), **metrics
        )
        sort_columns = (
            ["period", date_of(self.layout.dated_by)]
            if self.layout.dated_by
            else ["period"]
        )
        sorted_df = observed_df.select(
            *self.layout.columns, "period"
        ).sortWithinPartitions(sort_columns)
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        writer.save(self.path, self.file_format, mode, partitionBy="period")
        return observation.get

    def _overwrite(self, periods: set[str], rows: DataFrame) -> int:
        metrics = self._write(
            rows, "overwrite", count=F.count("*"), periods=F.collect_set("period")
        )
        # Dynamic partition overwrite only replaces partitions that receive rows, so clear the rest explicitly.
        stale_partitions = periods - set(metrics["periods"])
        run_concurrently(
            self.spark,
            *[partial(self._write_empty, period) for period in stale_partitions],
        )
        return metrics["count"]

    def _write_empty(self, period: str) -> None:
        self.scan(()).write.save(self._folder(period), self.file_format, "overwrite")


class HashPartitionedTable(FileTable):
    """An undated table partitioned by key hash. Upserts rewrite only the affected partitions."""

    PARTS = 64

    def upsert(self, batch: Batch, keep: Sequence[str] = ()) -> int:
        affected_partitions = {
            partition
            for (partition,) in batch.rows.select(self._part()).distinct().collect()
        }
        return self._merge(batch.rows, self.periods(None) & affected_partitions, keep)

    def _part(self) -> Column:
        return F.format_string(
            "h%02d", F.pmod(F.xxhash64(*self.layout.key), F.lit(self.PARTS))
        )

    def _by_period(
        self, rows: DataFrame, periods_to_split: Collection[str]
    ) -> DataFrame:
        return rows.withColumn("period", self._part()).hint("rebalance", "period")


class OverlayTable(AppendOnlyTable):
    """A table that unions a read-only ``history`` with appended rows, without copying the history."""

    def __init__(self, history: DataFrame, additions: AppendOnlyTable):
        super().__init__(additions.spark, additions.layout)
        self.history = _conform_to_schema(history, self.layout)
        self.additions = additions

    def create(self) -> None:
        self.additions.create()

    def read(self, days: Collection[dt.date] | None = None) -> DataFrame:
        history_df = (
            self.history
            if days is None
            else self.history.where(is_on_dates(self.layout.dated_by, days))
        )
        return history_df.unionByName(self.additions.read(days))

    def snapshot(self) -> DataFrame:
        return self.history.unionByName(self.additions.snapshot())

    def append(self, rows: DataFrame) -> int:
        return self.additions.append(rows)
