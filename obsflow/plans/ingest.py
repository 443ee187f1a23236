"""Load a folder with one JSON file per document directly into the reading tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.columns import first_matching_label
from obsflow.operators.documents import (
    filter_rejected_documents,
    filter_valid_documents,
)
from obsflow.plans.load import first_arrivals, insert_enriched
from obsflow.plans.transform import validate_documents, build_enriched_readings
from obsflow.sources.files import publish
from obsflow.sources.landing import read_document_folder
from obsflow.sources.warehouse import Warehouse
from obsflow.workspace import run_concurrently

logger = logging.getLogger(__name__)


def ingest_folder(
    spark: SparkSession, folder: str, warehouse: Warehouse, quarantine_path: str
) -> DataFrame:
    """Load the folder's documents and return an audit row per file, including nested, empty and hidden files.

    A file's ``outcome`` is ``ignored`` unless it is directly in the folder and ends in ``.json``;
    ``quarantined``, with a ``reason``, if it cannot be loaded; and otherwise ``loaded``. ``readings``
    is the number of readings in a loaded file, and ``inserted`` is how many of them this run added.
    For duplicates, stored readings take precedence over any file, and earlier paths over later ones.
    """
    warehouse.create_tables()
    documents = validate_documents(
        read_document_folder(spark, folder), for_loading=True, keep=["size_bytes"]
    )
    is_ignored = F.col("reason").isNotNull() & F.col("body").isNull()
    deduplicated = first_arrivals(
        build_enriched_readings(filter_valid_documents(documents)), ["path", "position"]
    )
    insert_result, quarantined_count, file_count = run_concurrently(
        spark,
        lambda: insert_enriched(deduplicated, warehouse),
        lambda: publish(
            filter_rejected_documents(documents.where(~is_ignored)), quarantine_path
        ),
        documents.count,
    )
    logger.info(
        "found %d files, quarantined %d and inserted %d readings",
        file_count,
        quarantined_count,
        insert_result.hourly_rows,
    )

    is_loaded = F.col("reason").isNull()
    return documents.join(
        insert_result.readings.groupBy("path").count(), "path", "left"
    ).select(
        "path",
        "size_bytes",
        first_matching_label(
            {"ignored": is_ignored, "loaded": is_loaded}, "quarantined"
        ).alias("outcome"),
        F.when(~is_ignored, F.col("reason")).alias("reason"),
        F.when(is_loaded, F.size("time")).otherwise(0).cast("bigint").alias("readings"),
        F.zeroifnull("count").alias("inserted"),
    )
