"""Compact the small files that daily appends and micro-batches leave in a table.

Fragmented partitions are first copied to a hidden staging directory inside the table and verified
by checksum. Only then does Spark overwrite those partitions from the staged copy. If the
application crashes during that swap, the next compaction restores missing partitions from staging.

The rows of one compacted file take gigabytes once decompressed. They are therefore sorted in chunks
of bounded size during staging, and the task that writes a compacted file only concatenates them.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.clock import date_of
from obsflow.operators.skew import repartition_by_group, estimate_partition_count
from obsflow.sources import files
from obsflow.sources.tables import FileTable
from obsflow.workspace import resolve_hadoop_path, clone_session

logger = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20

_STAGING_PREFIX = ".compacting-"
_VERIFIED_MARKER = "_VERIFIED"


class ChecksumMismatchError(RuntimeError):
    """Raised when the rewritten files do not contain exactly the source rows."""


class PartitionStats(NamedTuple):
    rows: int
    files: int
    small_files: int


@dataclass(frozen=True)
class CompactionResult:
    """Row and data file counts for each inspected partition, before and after compaction."""

    before: dict[str, PartitionStats]
    after: dict[str, PartitionStats]


def compact(
    table: FileTable,
    dates: Collection[dt.date] | None = None,
    target_bytes: int = TARGET_BYTES,
) -> CompactionResult:
    """Compact all partitions, or only those covering ``dates``. Not safe with concurrent writers.

    A partition is skipped unless it has two or more files smaller than half of ``target_bytes``.
    """
    _recover_interrupted_swap(table)
    stats_before = _collect_partition_stats(table, table.periods(dates), target_bytes)
    fragmented = {
        period for period, stats in stats_before.items() if stats.small_files > 1
    }
    if fragmented:
        _merge_files(
            table,
            fragmented,
            sum(stats_before[period].rows for period in fragmented),
            target_bytes,
        )
    result = CompactionResult(
        stats_before,
        {**stats_before, **_collect_partition_stats(table, fragmented, target_bytes)},
    )
    for phase, partition_stats in (
        ("before", result.before.values()),
        ("after", result.after.values()),
    ):
        row_count = sum(stats.rows for stats in partition_stats)
        file_count = sum(stats.files for stats in partition_stats)
        logger.info(
            "%s %s compaction: %d rows in %d files",
            table.layout.name,
            phase,
            row_count,
            file_count,
        )
    return result


def _merge_files(
    table: FileTable, periods: set[str], row_count: int, target_bytes: int
) -> None:
    # Enable concurrent file writers: with only one open file, Spark first sorts each task's rows by period.
    spark = clone_session(
        table.spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}
    )
    table_spec = table.layout
    staging = FileTable(
        spark,
        f"{table.path}/{_STAGING_PREFIX}{uuid.uuid4().hex}",
        table_spec,
        file_format=table.file_format,
    )
    expected_checksums = _compute_checksums(table, periods)

    def verify_checksums(output_table: FileTable) -> None:
        if _compute_checksums(output_table, periods) != expected_checksums:
            raise ChecksumMismatchError(
                f"the rows in {output_table.path} are not those that were to be merged"
            )

    sort_keys = (
        [date_of(table_spec.dated_by), *table_spec.key[:1]]
        if table_spec.dated_by
        else list(table_spec.key[:1])
    )
    tiebreakers = table_spec.key[1:] or [F.xxhash64(*table_spec.columns)]
    partitioned = _scan_partitions(table, periods).repartitionByRange(
        estimate_partition_count(row_count), "period", *sort_keys, *tiebreakers
    )
    partitioned.sortWithinPartitions("period", *sort_keys).write.save(
        staging.path, table.file_format, partitionBy="period"
    )
    verify_checksums(staging)
    files.make_folder(spark, f"{staging.path}/{_VERIFIED_MARKER}")

    # Small files are mostly overhead, so derive the output file counts from the staged size.
    file_counts = {
        period: max(
            1,
            files.get_size_bytes(spark, f"{staging.path}/period={period}")
            // target_bytes,
        )
        for period in periods
    }
    distribution_hash = F.xxhash64(
        *(sort_keys if table_spec.key else table_spec.columns)
    )
    compacted = repartition_by_group(
        _scan_partitions(staging, periods),
        F.col("period"),
        file_counts,
        distribution_hash,
    )
    compacted.write.option("partitionOverwriteMode", "dynamic").save(
        table.path, table.file_format, "overwrite", "period"
    )
    verify_checksums(table)
    file_system, staging_path = resolve_hadoop_path(spark, staging.path)
    file_system.delete(staging_path, True)


def _recover_interrupted_swap(table: FileTable) -> None:
    """Restore partitions lost in an interrupted swap from staging, then mark the staged copy as consumed."""
    for name in files.list_entry_names(table.spark, table.path):
        folder = f"{table.path}/{name}"
        if name.startswith(_STAGING_PREFIX) and files.exists(
            table.spark, f"{folder}/{_VERIFIED_MARKER}"
        ):
            for entry in files.list_entry_names(table.spark, folder):
                if entry.startswith("period=") and not files.exists(
                    table.spark, f"{table.path}/{entry}"
                ):
                    files.rename(
                        table.spark, f"{folder}/{entry}", f"{table.path}/{entry}"
                    )
            files.rename(
                table.spark, f"{folder}/{_VERIFIED_MARKER}", f"{folder}/_SPENT"
            )
            logger.warning(
                "%s was left by a stopped compaction and is no longer needed", folder
            )


def _period_from_file_path() -> Column:
    return F.regexp_extract("_metadata.file_path", "period=([^/]+)/[^/]+$", 1).alias(
        "period"
    )


def _scan_partitions(table: FileTable, periods: Collection[str]) -> DataFrame:
    return table.scan(periods).select("*", _period_from_file_path())


def _collect_partition_stats(
    table: FileTable, periods: Collection[str], target_bytes: int
) -> dict[str, PartitionStats]:
    if not periods:
        return {}
    rows_per_file = (
        table.scan(periods)
        .groupBy(
            F.struct("_metadata.file_path", "_metadata.file_size").alias("_metadata")
        )
        .count()
    )
    is_small = F.col("_metadata.file_size") < target_bytes / 2
    partition_stats = rows_per_file.groupBy(_period_from_file_path()).agg(
        F.sum("count"), F.count("*"), F.count_if(is_small)
    )
    return {
        period: PartitionStats(*counts) for period, *counts in partition_stats.collect()
    }


def _compute_checksums(table: FileTable, periods: Collection[str]) -> list[tuple]:
    """Return each partition's row count and sum of row hashes. ``xxhash64`` skips nulls, so null flags are hashed too."""
    row_hash = F.xxhash64(
        *table.layout.columns, *map(F.isnull, table.layout.columns)
    ).cast("decimal(20, 0)")
    return sorted(
        map(
            tuple,
            _scan_partitions(table, periods)
            .groupBy("period")
            .agg(F.count("*"), F.sum(row_hash))
            .collect(),
        )
    )
