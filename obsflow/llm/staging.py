"""Staging tables for intermediate results between the passes of an operator."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from obsflow.workspace import materialize

_STAGING_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are not needed once the table is written, and can be as large as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def staging_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _STAGING_CONF}
    for key, value in _STAGING_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def staged(df: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a table under ``spark.checkpoint.dir``, which no lost executor takes with it."""
    with staging_settings(df.sparkSession):
        return materialize(df)
