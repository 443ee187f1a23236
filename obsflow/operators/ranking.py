"""Row numbers, ranks and exact order statistics for groups of any size.

A window function sorts its whole group in one task, and groups such as "all cities on one date"
grow with the data. These operators range-partition the rows evenly, count within each partition,
and then add an offset for the preceding partitions. Only a group that spans a partition boundary
needs an offset, so there are at most two offsets per partition to broadcast.

Group sizes are estimated first, and only groups too large for one task are range-partitioned.
Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.columns import any_of
from obsflow.operators.skew import GROUP_LIMIT, apply_by_group_size
from obsflow.workspace import checkpoint

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_INDEX_BITS = 33


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and add the partition ID. Boundaries are sampled, so callers checkpoint to keep them stable."""
    return df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number across all partitions in the given order."""
    local_index = F.monotonically_increasing_id() % (1 << _INDEX_BITS)
    partitioned = checkpoint(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, local_index)
    )
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    offset = F.get(F.lit(list(offsets)), "_slice")
    return partitioned.withColumn(output_col, F.col(output_col) + offset).drop("_slice")


def with_dense_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    distribute_by: Sequence[str],
    output_col: str,
    limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Add a dense rank within each group, ordered by descending ``value`` with nulls last.

    ``distribute_by`` distinguishes tied rows so that a large tie can span many partitions; they still share a rank.
    """
    ranked = apply_by_group_size(
        df.withColumn("_value", value),
        group_cols,
        whole=lambda non_skewed: _dense_rank_by_window(non_skewed, group_cols),
        split=lambda skewed: _dense_rank_by_range_partition(
            skewed, group_cols, distribute_by
        ),
        limit=limit,
    )
    return ranked.select(*df.columns, F.col("_rank").alias(output_col))


def _dense_rank_by_window(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_rank",
        F.dense_rank().over(
            Window.partitionBy(*partition_cols).orderBy(F.desc("_value"))
        ),
    )


def _dense_rank_by_range_partition(
    df: DataFrame, group_cols: Sequence[str], distribute_by: Sequence[str]
) -> DataFrame:
    partition_cols = ["_slice", *group_cols]
    ranked = _dense_rank_by_window(
        checkpoint(
            _range_partition(df, [*group_cols, F.desc("_value"), *distribute_by])
        ),
        partition_cols,
    )
    partition_stats = ranked.groupBy(*partition_cols).agg(
        F.max("_rank").alias("ranks"),
        F.min_by("_value", "_rank").alias("first"),
        F.max_by("_value", "_rank").alias("last"),
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    tie_spans_boundary = F.col("last").eqNullSafe(F.lead("first").over(group_window))
    offsets = (
        partition_stats.withColumn(
            "ranks", F.col("ranks") - tie_spans_boundary.cast("int")
        )
        .select(
            *partition_cols,
            F.sum("ranks")
            .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_offset"),
        )
        .where(F.col("_offset") > 0)
    )
    rank = (F.col("_rank") + F.zeroifnull("_offset")).cast("int")
    return ranked.join(F.broadcast(offsets), partition_cols, "left").select(
        *df.columns, rank.alias("_rank")
    )


def order_statistics(
    counts: DataFrame,
    group_cols: Sequence[str],
    positions: Mapping[str, Column],
    limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Select values by their exact position in each group's ascending order.

    Each row of ``counts`` represents ``copies`` occurrences of ``value``. ``positions`` are
    0-based and may refer to the column ``size``, the number of values in the group. The result has
    one row per group with its ``size`` and a column per position, null if there is no such value.
    """
    cumulative = apply_by_group_size(
        counts.select(*group_cols, "value", "copies"),
        group_cols,
        whole=lambda non_skewed: _with_cumulative_counts(non_skewed, group_cols),
        split=lambda skewed: _with_partitioned_cumulative_counts(skewed, group_cols),
        limit=limit,
    )
    conditions = {
        name: position.between(F.col("end") - F.col("copies"), F.col("end") - 1)
        for name, position in positions.items()
    }
    aggregates = [
        F.max(F.when(condition, F.col("value"))).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        cumulative.where(any_of(conditions.values()))
        .groupBy(*group_cols, "size")
        .agg(*aggregates)
    )


def _with_cumulative_counts(
    counts: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Add the group total ``size`` and the running total ``end``, which is the row's exclusive end position."""
    group_window = Window.partitionBy(*partition_cols)
    running_window = group_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return counts.withColumns(
        {
            "end": F.sum("copies").over(running_window),
            "size": F.sum("copies").over(group_window),
        }
    )


def _with_partitioned_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    partitioned = checkpoint(_range_partition(counts, [*group_cols, "value"]))
    partition_cols = ["_slice", *group_cols]
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(F.sum("copies").alias("here"))
        .select(
            *partition_cols,
            (F.sum("here").over(group_window.orderBy("_slice")) - F.col("here")).alias(
                "before"
            ),
            (F.sum("here").over(group_window) - F.col("here")).alias("outside"),
        )
        .where(F.col("outside") > 0)
    )
    return (
        _with_cumulative_counts(partitioned, partition_cols)
        .join(F.broadcast(offsets), partition_cols, "left")
        .withColumns(
            {
                "end": F.col("end") + F.zeroifnull("before"),
                "size": F.col("size") + F.zeroifnull("outside"),
            }
        )
        .drop("_slice", "before", "outside")
    )
