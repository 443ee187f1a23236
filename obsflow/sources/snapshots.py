"""Dated CSV snapshots of enriched readings.

A snapshot is a ``*.csv`` folder of part files, or a single ``*.csv`` file written by another tool.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.columns import any_of, prevent_inlining, first_matching_label
from obsflow.operators.enrich import with_finite_measures
from obsflow.operators.validation import violation
from obsflow.schemas import (
    CALENDAR_COLUMNS,
    ENRICHED_COLUMNS,
    ENRICHED_NAMES,
    HOURLY,
    PLACE_COLUMNS,
    to_ddl,
)
from obsflow.sources import files

# The CSV fields, in order.
FIELDS = (
    "time",
    *ENRICHED_NAMES.values(),
    *PLACE_COLUMNS,
    *CALENDAR_COLUMNS,
    "temperature_fahrenheit",
    "wind_category",
    "precipitation_category",
)
HEADER = ",".join(FIELDS)

# Limit part file size, because each file is read whole to support line breaks in quoted fields.
RECORDS_PER_FILE = 100_000

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's casts are lenient: they would read "20F" as a number and "2026" as a date.
_TYPE_PATTERNS = {
    "timestamp_ntz": r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$",
    "date": r"^(?!0000)\d{4}-\d\d-\d\d$",
    "double": r"^\s*[-+]?([-+.\deE]+|(?i:nan|inf|infinity))\s*$",
    "boolean": r"^(?i:true|false)$",
}

# Spark's CSV parser is also lenient: it accepts fields with unbalanced quotes.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|(?!")[^,]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+$"
_RECORD_SPLIT_PATTERN = r'(?:[^"\n]++|"[^"]*+")++'


class SnapshotNotFoundError(FileNotFoundError):
    """Raised when there is no snapshot to load."""


def write_snapshot(enriched_df: DataFrame, folder: str, day: dt.date) -> int:
    """Write the snapshot for ``day``, replacing any existing one, and return the row count."""
    formatted_df = enriched_df.withColumns(
        {
            "time": F.col("time").cast("string"),
            "is_daytime": F.get(F.lit(["False", "True"]), F.expr("int(is_daytime)")),
        }
    )
    options = {
        "header": "true",
        "lineSep": "\n",
        "maxRecordsPerFile": str(RECORDS_PER_FILE),
        **CSV_OPTIONS,
    }
    return files.publish(
        formatted_df.select(*FIELDS),
        f"{folder}/enriched_{day:%Y%m%d}.csv",
        "csv",
        **options,
    )


def get_latest_snapshot(entries_df: DataFrame) -> str:
    """Return the ``snapshot`` with the latest ``modified_at``, breaking ties by name in descending order."""
    latest_row = (
        entries_df.select("snapshot", "modified_at")
        .orderBy(F.desc("modified_at"), F.desc("snapshot"))
        .first()
    )
    if latest_row is None:
        raise SnapshotNotFoundError("there is no snapshot to load")
    return latest_row.snapshot


def filter_latest_snapshot_lines(lines_df: DataFrame) -> DataFrame:
    """Return only the lines that belong to the latest snapshot."""
    return lines_df.where(F.col("snapshot") == get_latest_snapshot(lines_df)).select(
        "snapshot", "line_id", "line"
    )


def read_latest_snapshot_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's latest snapshot, one record per ``line``. Other snapshots are listed but not read.

    A single-file snapshot from another tool is split at every line break, so that an unbalanced quote
    cannot corrupt subsequent records.
    """
    if not files.exists(spark, folder):
        raise SnapshotNotFoundError(
            f"there is no snapshot to load: {folder} does not exist"
        )
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
    snapshot = F.regexp_extract(
        "_metadata.file_path", r"([^/]+\.csv/?)(part-[^/]+)?$", 1
    )
    listing_df = spark.read.load(folder, "binaryFile", **options)
    latest_name = get_latest_snapshot(
        listing_df.select(
            snapshot.alias("snapshot"), F.col("modificationTime").alias("modified_at")
        )
    )

    has_parts = latest_name.endswith("/")
    text_df = spark.read.text(folder, wholetext=has_parts, **options).where(
        snapshot == latest_name
    )
    line = (
        F.explode(F.regexp_extract_all("value", F.lit(_RECORD_SPLIT_PATTERN), 0))
        if has_parts
        else F.col("value")
    )
    lines_df = text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", line.alias("line")
    )
    line_id = F.struct(
        "file_path", "file_block_start", F.monotonically_increasing_id().alias("n")
    )
    return lines_df.select(
        F.lit(latest_name.rstrip("/")).alias("snapshot"),
        line_id.alias("line_id"),
        "line",
    )


def parse_lines(lines_df: DataFrame, keep_empty_text: bool = False) -> DataFrame:
    """Parse each record into the enriched columns and a rejection ``reason``, skipping headers and empty lines.

    Values are not trimmed or recomputed. Empty fields become null, but with ``keep_empty_text`` a
    quoted empty field becomes an empty string, matching how :func:`write_snapshot` writes it.
    ``reason`` is null for valid records.
    """
    schema = to_ddl(dict.fromkeys([*FIELDS, "misshapen"], "string"))
    # Spark reads unquoted empty fields as null for any nullValue; the default also nulls quoted empty strings.
    null_marker = uuid.uuid4().hex if keep_empty_text else ""
    parsed_csv = F.from_csv(
        "line",
        schema,
        {
            **CSV_OPTIONS,
            "columnNameOfCorruptRecord": "misshapen",
            "nullValue": null_marker,
        },
    )
    raw_fields = F.col("text")
    typed_df = (
        lines_df.where(~F.col("line").isin("", HEADER))
        .withColumn("text", prevent_inlining(parsed_csv))
        .select(
            "*",
            F.inline(
                F.array(
                    F.struct(
                        *[_parse_field(raw_fields, name) for name in ENRICHED_COLUMNS]
                    )
                )
            ),
        )
    )
    parse_errors = {
        "field_count": raw_fields.misshapen.isNotNull(),
        "bad_quoting": F.col("line").contains('"')
        & ~F.col("line").rlike(_RECORD_PATTERN),
        "unreadable_field": any_of(
            (raw_fields[name] != "") & F.col(name).isNull() for name in FIELDS
        ),
    }
    validated_df = typed_df.withColumn(
        "reason", F.coalesce(first_matching_label(parse_errors), violation(HOURLY))
    ).drop("text")
    return with_finite_measures(
        validated_df, [*ENRICHED_NAMES.values(), "temperature_fahrenheit"]
    )


def _parse_field(raw_fields: Column, name: str) -> Column:
    dtype = ENRICHED_COLUMNS[name]
    value = raw_fields[name].try_cast(dtype)
    return (
        F.when(raw_fields[name].rlike(_TYPE_PATTERNS[dtype]), value)
        if dtype in _TYPE_PATTERNS
        else value
    ).alias(name)
