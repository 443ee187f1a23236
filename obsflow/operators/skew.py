"""Partitioning and salting helpers that bound task size regardless of table size or key skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.workspace import checkpoint_and_count, materialize

# Approximate maximum number of rows in a group that a single task can comfortably process.
GROUP_LIMIT = 1_000_000

# A task can sort or aggregate this many readings within a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000


def estimate_partition_count(size: int) -> int:
    """Return the number of partitions needed for ``size`` rows."""
    return max(1, math.ceil(size / ROWS_PER_TASK))


def repartition_by_size(rows: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Repartition about ``size`` rows by ``key`` into enough partitions for a downstream window or aggregation.

    By default, Spark never exceeds the session's shuffle partition count and coalesces partitions by
    compressed size, which for readings is a small fraction of their in-memory size.
    """
    if size <= ROWS_PER_TASK:
        return rows
    return rows.repartition(
        max(
            estimate_partition_count(size),
            rows.sparkSession.sparkContext.defaultParallelism,
        ),
        *key,
    )


def repartition_by_group(
    rows: DataFrame,
    group: Column,
    partitions_per_group: Mapping[str, int],
    digest: Column,
) -> DataFrame:
    """Assign dedicated partitions to each of a few groups and distribute its rows across them by ``digest``."""
    group_names = list(partitions_per_group)
    partition_counts = list(partitions_per_group.values())
    group_index = F.array_position(F.lit(group_names), group).cast("int") - 1
    partition_id = F.lit(list(accumulate(partition_counts, initial=0)))[
        group_index
    ] + F.pmod(digest, F.lit(partition_counts)[group_index])
    return rows.repartitionById(sum(partition_counts), partition_id.cast("int"))


def split_skewed_keys(
    rows: DataFrame, key: Sequence[str], limit: int = GROUP_LIMIT
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows with non-skewed keys and the rows with skewed keys (``None`` if there are none).

    Non-skewed keys can then use a plain window, and only skewed keys incur the cost of splitting.
    Sampling determines which path a key takes but never affects the result. The sample is sized so that
    a key with ``limit`` rows is misclassified as non-skewed with a probability of about 1e-8.
    """
    fraction = min(1.0, 100 / limit)
    sample_counts = rows.select(*key).sample(fraction, seed=0).groupBy(*key).count()
    skewed_keys = materialize(
        sample_counts.where(F.col("count") > limit * fraction / 2).select(*key)
    )
    if skewed_keys.isEmpty():
        return rows, None
    return rows.join(skewed_keys, list(key), "left_anti"), rows.join(
        skewed_keys, list(key), "left_semi"
    )


def apply_by_group_size(
    rows: DataFrame,
    key: Sequence[str],
    whole: Callable[[DataFrame], DataFrame],
    split: Callable[[DataFrame], DataFrame],
    limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Apply ``whole`` to groups that fit in one task, and its distributed equivalent ``split`` to the rest."""
    rows, size = checkpoint_and_count(rows)
    non_skewed, skewed = (
        split_skewed_keys(rows, key, limit) if size > limit else (rows, None)
    )
    return (
        whole(non_skewed)
        if skewed is None
        else whole(non_skewed).unionByName(split(skewed))
    )


def reduce_per_key(
    rows: DataFrame,
    key: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    size: int,
) -> DataFrame:
    """Apply ``reduce_fn``, which returns one row per key, to about ``size`` rows while bounding task size.

    Non-skewed keys are shuffled first: their cardinality is so high that map-side aggregation would hold
    most of its input in memory. The few skewed keys are aggregated map-side so that none overloads a task.
    """
    if size <= ROWS_PER_TASK:
        return reduce_fn(rows)
    non_skewed, skewed = (
        split_skewed_keys(rows, key, GROUP_LIMIT)
        if size > GROUP_LIMIT
        else (rows, None)
    )
    # A downstream join on the key inherits this partition count, so never go below the session's setting.
    num_partitions = max(
        estimate_partition_count(size),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    reduced = reduce_fn(
        non_skewed.select(*rows.columns).repartition(num_partitions, *key)
    )
    return (
        reduced
        if skewed is None
        else reduced.unionByName(reduce_fn(skewed)).repartition(num_partitions, *key)
    )


def add_salt(
    skewed: DataFrame, replicated: DataFrame, key: Sequence[str], rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt`` to two DataFrames, scaling each key's number of salt values to its row count in ``skewed``.

    Each ``skewed`` row is hashed to one salt value, and each ``replicated`` row is repeated for all of them.
    """
    key = list(key)
    salt_counts = materialize(
        skewed.groupBy(key).agg(F.ceil(F.count("*") / rows_per_salt).alias("salt"))
    )
    return (
        skewed.join(salt_counts, key).withColumn(
            "salt", F.pmod(F.xxhash64(*skewed.columns), "salt")
        ),
        replicated.join(salt_counts, key).withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.col("salt") - 1))
        ),
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], rows_per_salt: int = 200
) -> DataFrame:
    """Perform an inner join, salting the join key to distribute a skewed key's matches across many tasks.

    Spark's built-in skew handling is based on the join's input size in bytes, so it misses keys with few
    input rows but a large fan-out.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    right, left = add_salt(right, left, key, rows_per_salt)
    return (
        left.repartition(num_partitions, *key, "salt")
        .join(right, [*key, "salt"])
        .drop("salt")
    )


def with_group_aggregates(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Join each group's aggregates onto its rows, avoiding a window that would put the whole group in one task."""
    return rows.join(materialize(rows.groupBy(key).agg(*aggregates)), key)
