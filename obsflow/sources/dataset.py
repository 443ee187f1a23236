"""Readers for a dataset: a folder of tables exported from a deployment, each as ``<name>.parquet``.

locations
    The locations to fetch, in list order.
fetch_runs
    The extraction runs. Each run requests every location.
api_responses
    The API response log. A null status indicates a timeout.
landed_files
    The contents of a landing folder, one row per file.
snapshot_lines
    CSV snapshots, one row per line.
fetched_readings
    Flattened, unvalidated readings in arrival order. Rows with the same ``reading_id`` are duplicates.
stored_readings
    The readings loaded so far, one per city and time.
stored_summaries
    The most recently computed daily summary, one row per city and date.
run_log
    The start and end events for each step of the daily runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.schemas import (
    FETCHED_COLUMNS,
    LOCATION_COLUMNS,
    RAW,
    RESPONSE_LOG_COLUMNS,
    RUN_COLUMNS,
    RUN_LOG,
    SUMMARY,
    to_ddl,
)

BATCH_SIZE_SETTING = "spark.obsflow.stream.batchBytes"

TABLES = {
    "locations": LOCATION_COLUMNS,
    "fetch_runs": RUN_COLUMNS,
    "api_responses": RESPONSE_LOG_COLUMNS,
    "landed_files": {
        "path": "string",
        "fetch_date": "date",
        "modified_at": "timestamp_ntz",
        "body": "string",
    },
    "snapshot_lines": {
        "line_id": "bigint",
        "snapshot": "string",
        "modified_at": "timestamp_ntz",
        "line": "string",
    },
    "fetched_readings": FETCHED_COLUMNS,
    "stored_readings": {"id": "bigint", **RAW.columns},
    "stored_summaries": {"id": "bigint", **SUMMARY.columns},
    "run_log": {"id": "bigint", **RUN_LOG.columns},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a file stream: existing files, oldest first, then new files as they arrive.

    A backlog is processed in micro-batches whose size is capped by :data:`BATCH_SIZE_SETTING`.
    """
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_SIZE_SETTING, str(4 << 30))
    )
    return reader.schema(to_ddl(TABLES[name])).parquet(pattern)
