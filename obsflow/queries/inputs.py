"""Input and output helpers shared by the queries in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.sources.dataset import read_table
from obsflow.sources.warehouse import Folders
from obsflow.workspace import new_scratch_path


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_readings")


def fetched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetched_readings")


def output_folders(spark: SparkSession, output_dir: str | None) -> Folders:
    return Folders(output_dir or new_scratch_path(spark, "output"))
