"""File and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.workspace import resolve_hadoop_path, observed


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it is missing. Meant for small folders."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that PyArrow accepts."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


@contextmanager
def draft_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique staging path and delete anything left there on exit."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def publish(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> int:
    """Write a derived result, replacing its previous version, and return the row count.

    The output is staged next to ``path`` and renamed into place once complete, so a failed job leaves
    the previous version intact. Replaced versions are kept in a sibling ``.versions`` folder.
    """
    spark = rows.sparkSession
    _check_safe_to_overwrite(spark, path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    prefix = f"{file_system.makeQualified(hadoop_path).getParent().toString()}/.versions/{hadoop_path.getName()}"
    observed_df, observation = observed(rows, rows_written=F.count("*"))
    with draft_folder(spark, prefix) as staging_path:
        observed_df.write.format(file_format).options(**options).save(staging_path)
        target_exists = file_system.exists(hadoop_path)
        if target_exists:
            rename(spark, path, f"{staging_path}-replaced")
        try:
            rename(spark, staging_path, path)
        except BaseException:
            if target_exists:
                rename(spark, f"{staging_path}-replaced", path)
            raise
    return observation.get["rows_written"]


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but Spark output, so a mistyped path cannot replace unrelated files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        outputs = file_system.globStatus(
            resolve_hadoop_path(spark, f"{path}/{{part-*,.*.crc,_SUCCESS,_temporary}}")[
                1
            ]
        )
        if len(outputs or ()) < len(file_system.listStatus(hadoop_path)):
            raise FileExistsError(
                f"{path} holds something other than an earlier result"
            )


def publish_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Publish ``rows`` as Parquet and read back what was written."""
    publish(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
