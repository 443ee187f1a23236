"""Intermediate storage that survives executor loss.

All data is stored under the directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.columns import alias_columns

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM, as with ``local[8]``."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` without affecting the configuration of concurrent jobs."""
    # A new session would lose configuration set since startup, and Spark does not allow setting some of it again.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    The directory must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="obsflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/obsflow/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and truncate the lineage, so all downstream actions see the same data."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, as an alternative to :func:`checkpoint`.

    This enables column pruning and gives Spark accurate size statistics: a join broadcasts the
    table only if it is actually small, and otherwise shuffles with skew handling. The table is
    written to a unique scratch directory that is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def observed(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that collects ``metrics`` during the next action on the returned DataFrame."""
    observation = Observation()
    return rows.observe(observation, *alias_columns(metrics)), observation


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a :func:`checkpoint` of ``rows`` and the exact row count, computed in the same pass."""
    observed_df, observation = observed(rows, rows=F.count("*"))
    return checkpoint(observed_df), observation.get["rows"]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
