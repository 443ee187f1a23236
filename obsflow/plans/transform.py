"""The transform job: parse landed documents into enriched readings."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.operators.documents import (
    flatten,
    parse_documents,
    profile_documents,
    filter_rejected_documents,
    filter_valid_documents,
)
from obsflow.operators.enrich import enrich
from obsflow.operators.validation import violation
from obsflow.schemas import RAW
from obsflow.sources.files import publish
from obsflow.sources.landing import LANDING_ORDER
from obsflow.sources.snapshots import write_snapshot
from obsflow.sources.warehouse import Folders
from obsflow.workspace import checkpoint, run_concurrently

logger = logging.getLogger(__name__)


def validate_documents(
    raw_documents: DataFrame, for_loading: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse and checkpoint the documents for downstream steps, keeping ``body`` only for rejected ones.

    ``for_loading`` also rejects documents that violate the constraints of the reading tables.
    """
    documents = parse_documents(
        raw_documents.select("path", "fetch_date", "body", *keep)
    )
    if for_loading:
        documents = documents.withColumn("reason", F.coalesce("reason", violation(RAW)))
    return checkpoint(
        documents.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
    )


def build_enriched_readings(documents: DataFrame) -> DataFrame:
    """Flatten valid documents into enriched readings, keeping the landing order columns."""
    return enrich(flatten(documents, keep=("fetch_date", "path")), keep=LANDING_ORDER)


def transform(
    raw_documents: DataFrame, folders: Folders, run_date: dt.date
) -> DataFrame:
    """Write the daily CSV snapshot, the rejected documents and a profile of the valid ones.

    Returns the enriched rows. The snapshot is sorted in landing order, so the first line for each
    key is the earliest one fetched. No snapshot is written if there are no valid documents.
    """
    documents = validate_documents(raw_documents)

    def write_daily_snapshot() -> int:
        if filter_valid_documents(documents).isEmpty():
            return 0
        sorted_documents = filter_valid_documents(documents).orderBy(
            "fetch_date", "path"
        )
        return write_snapshot(
            build_enriched_readings(sorted_documents), folders.snapshots, run_date
        )

    row_count, accepted_count, rejected_count = run_concurrently(
        raw_documents.sparkSession,
        write_daily_snapshot,
        lambda: publish(
            profile_documents(documents), folders.report("documents", run_date)
        ),
        lambda: publish(
            filter_rejected_documents(documents),
            folders.quarantine("documents", run_date),
        ),
    )
    logger.info(
        "transformed %d documents into %d rows and rejected %d",
        accepted_count,
        row_count,
        rejected_count,
    )
    return build_enriched_readings(filter_valid_documents(documents))
