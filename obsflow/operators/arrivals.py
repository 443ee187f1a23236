"""Union and deduplicate batches in which the same key can appear more than once."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each map task before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a hot key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the entire first row per key. Unlike with ``dropDuplicates``, ``order_by`` defines which row is kept."""
    return top_n_per_key(df, key_cols, order_by, 1, "_arrival").drop("_arrival")


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicate rows and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
