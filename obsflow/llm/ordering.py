"""Distributed prefix scans over a globally ordered DataFrame, without moving all rows to one partition.

Rows are range-partitioned into *slices* of roughly one shuffle partition each. Window functions run
within each slice, and one row per slice carries the aggregate of all preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.staging import staged

SortKeys = Sequence[Column | str]


def with_exclusive_prefix_sum(
    df: DataFrame, sort_keys: SortKeys, value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows. ``df`` is evaluated twice, so stage expensive inputs."""
    return _with_exclusive_scan(
        df,
        sort_keys,
        value,
        output_col,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def with_exclusive_prefix_max(
    df: DataFrame, sort_keys: SortKeys, value: Column, output_col: str
) -> DataFrame:
    """Add the maximum of ``value`` over all preceding rows, or null if there are none."""
    return _with_exclusive_scan(df, sort_keys, value, output_col, F.max, F.greatest)


def _with_exclusive_scan(
    df: DataFrame,
    sort_keys: SortKeys,
    value: Column,
    output_col: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned_df = staged(
        df.repartitionByRange(*sort_keys).withColumn("_slice", F.spark_partition_id())
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals_df = partitioned_df.groupBy("_slice").agg(aggregate(value).alias("_total"))
    carry_df = totals_df.select(
        "_slice",
        aggregate(F.col("_total"))
        .over(preceding_rows.orderBy("_slice"))
        .alias("_carried"),
    )
    local_scan = aggregate(value).over(
        preceding_rows.partitionBy("_slice").orderBy(*sort_keys)
    )
    result = combine(local_scan, F.col("_carried")).alias(output_col)
    return partitioned_df.join(F.broadcast(carry_df), "_slice").select(
        *df.columns, result
    )
