"""Streaming ingestion into the reading tables. For duplicate keys, the earliest micro-batch wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from obsflow.operators.documents import (
    flatten,
    filter_rejected_documents,
    filter_valid_documents,
)
from obsflow.operators.enrich import enrich
from obsflow.operators.validation import violation
from obsflow.plans.load import first_arrivals
from obsflow.plans.transform import validate_documents
from obsflow.schemas import RAW, READING_COLUMNS
from obsflow.sources.files import publish
from obsflow.sources.landing import LANDING_ORDER
from obsflow.sources.tables import AppendOnlyTable
from obsflow.workspace import run_concurrently


def load_documents(
    landing_df: DataFrame, raw_table: AppendOnlyTable, quarantine_folder: str
) -> DataStreamWriter:
    """Flatten incoming documents into the raw table and quarantine those that fail validation."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        documents_df = validate_documents(batch_df, for_loading=True)
        readings_df = flatten(
            filter_valid_documents(documents_df), keep=("fetch_date", "path")
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: raw_table.insert_new(first_arrivals(readings_df, LANDING_ORDER)),
            lambda: publish(
                filter_rejected_documents(documents_df),
                f"{quarantine_folder}/batch={batch_id}",
            ),
        )

    raw_table.create()
    return landing_df.writeStream.foreachBatch(process_batch)


def load_readings(
    readings_df: DataFrame, hourly_table: AppendOnlyTable, quarantine_folder: str
) -> DataStreamWriter:
    """Enrich incoming readings and load them into the hourly table. Invalid rows are quarantined individually."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def insert_valid() -> int:
            valid_df = batch_df.where(F.col("reason").isNull()).select(
                "reading_id", *READING_COLUMNS
            )
            deduplicated = first_arrivals(valid_df, ["reading_id"])
            return hourly_table.insert_new(
                deduplicated.transform(lambda df: enrich(df, keep=["reading_id"]))
            )

        invalid_df = batch_df.where(F.col("reason").isNotNull())
        run_concurrently(
            batch_df.sparkSession,
            insert_valid,
            lambda: publish(invalid_df, f"{quarantine_folder}/batch={batch_id}"),
        )

    hourly_table.create()
    return readings_df.withColumn("reason", violation(RAW)).writeStream.foreachBatch(
        process_batch
    )
