"""The landing folder: raw documents as received, before validation.

Storing one file per document would cause a small files problem at scale. Documents are instead
bundled into JSON Lines files partitioned by fetch date. Each line holds one document's name
(``path``) and raw text (``body``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators.daily import collect_distinct_dates
from obsflow.schemas import TableSpec
from obsflow.sources.loose_files import read_files
from obsflow.sources.tables import Batch, FileTable

LANDED = TableSpec(
    name="landing",
    columns={"path": "string", "fetch_date": "date", "body": "string"},
    key=("path",),
    dated_by="fetch_date",
    required=("path", "fetch_date", "body"),
)

# Sort order for deduplication: the first reading for each key is loaded.
LANDING_ORDER = ("fetch_date", "path", "position")


class LandingFolder:
    def __init__(self, spark: SparkSession, path: str):
        self._bundles = FileTable(spark, path, LANDED, grain="day", file_format="json")

    def land(
        self, documents: DataFrame, fetch_dates: Collection[dt.date] | None = None
    ) -> int:
        """Upsert documents by ``path``, which must be unique within the input.

        Pass ``fetch_dates``, if known, to avoid an extra scan of the documents.
        """
        if not self._bundles.periods(fetch_dates):
            return self._bundles.append(documents)
        return self._bundles.upsert(
            Batch(
                documents,
                fetch_dates or collect_distinct_dates(documents, LANDED.dated_by),
            )
        )

    def land_new(self, documents: DataFrame) -> int:
        """Insert only documents with a new ``path``. No file is rewritten, so a stream sees each document once."""
        return self._bundles.insert_new(
            Batch(documents, collect_distinct_dates(documents, LANDED.dated_by))
        )

    def read(self, fetch_dates: Collection[dt.date] | None = None) -> DataFrame:
        return self._bundles.read(fetch_dates)

    def watch(self, **options: str) -> DataFrame:
        """Read the documents as a stream. Rerunning a fetch date redelivers that date's documents."""
        self._bundles.create()
        reader = self._bundles.spark.readStream.schema(LANDED.schema)
        reader = reader.options(
            recursiveFileLookup="true", ignoreMissingFiles="true", **options
        )
        return reader.json(self._bundles.path)


def filter_document_files(listing_df: DataFrame) -> DataFrame:
    """Filter a folder listing to documents, meaning top-level ``*.json`` files."""
    return listing_df.where(
        F.col("path").endswith(".json") & ~F.col("path").contains("/")
    )


def read_document_folder(spark: SparkSession, path: str) -> DataFrame:
    """List files recursively with their ``size_bytes``. Those matching :func:`filter_document_files` have a ``body``.

    The fetch date is parsed from the end of the file name, falling back to the modification date.
    """
    files_df = read_files(spark, path, ".json")
    return files_df.select(
        "path", _fetch_date(F.col("path"), "modified_at"), "body", "size_bytes"
    )


def read_loose_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a single document file, or a folder with one file per document, into the landing schema."""
    return (
        read_document_folder(spark, path)
        .where("body IS NOT NULL")
        .select(*LANDED.columns)
    )


def stream_loose_documents(
    spark: SparkSession, folder: str, **options: str
) -> DataFrame:
    """Like :func:`read_loose_documents`, but stream files as they arrive in the folder.

    Spark's file stream source skips empty files and names that start with a dot or an underscore.
    """
    text_df = spark.readStream.options(**options).text(
        folder, wholetext=True, pathGlobFilter="*.json"
    )
    # File names are percent-encoded, but plus signs are literal and must not be decoded as spaces.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    fetch_date = _fetch_date(file_name, "_metadata.file_modification_time")
    return text_df.select(
        file_name.alias("path"), fetch_date, F.col("value").alias("body")
    )


def _fetch_date(file_name: Column, modified_at: str) -> Column:
    date_from_name = F.regexp_extract(
        file_name, r"(\d{4}-\d{2}-\d{2})\.json$", 1
    ).try_cast("date")
    return F.coalesce(date_from_name, F.to_date(modified_at)).alias("fetch_date")
