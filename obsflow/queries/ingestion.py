"""Ingestion queries, from planning requests for each location to enriching the readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.analysis import drift, operations
from obsflow.functions.clock import utc_now
from obsflow.functions.text import reading_count
from obsflow.operators.documents import (
    describe_documents,
    parse_documents,
    profile_documents,
    filter_rejected_documents,
)
from obsflow.operators.enrich import enrich
from obsflow.operators.requests import plan_requests
from obsflow.plans.extract import extract
from obsflow.plans.transform import transform
from obsflow.queries.inputs import fetched_readings, output_folders
from obsflow.sources.dataset import read_table
from obsflow.sources.files import publish, publish_and_read
from obsflow.sources.landing import LandingFolder, filter_document_files
from obsflow.sources.service import (
    PARAMETERS,
    URL_SETTING,
    HttpService,
    RecordedService,
)


def _plan_dataset_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_requests(
        read_table(spark, data_dir, "fetch_runs"),
        read_table(spark, data_dir, "locations"),
    )


def _replay_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return RecordedService(read_table(spark, data_dir, "api_responses")).fetch(
        _plan_dataset_requests(spark, data_dir)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_document_files(read_table(spark, data_dir, "landed_files"))


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API request for each run and location, with its date range and query parameters."""
    return _plan_dataset_requests(spark, data_dir).select(
        "run_no", "location_id", "city", *PARAMETERS
    )


def fetch_live_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url: str | None = None,
) -> DataFrame:
    """Send every request to the weather API, quarantine failures, and return each request's outcome.

    The endpoint is ``url``, falling back to the session config. If the endpoint is unset or
    unreachable, every request is marked as failed, with the cause in ``error``.
    """
    responses = HttpService(url or spark.conf.get(URL_SETTING, None)).fetch(
        _plan_dataset_requests(spark, data_dir)
    )
    publish(
        responses.where("outcome != 'succeeded'"),
        output_folders(spark, output_dir).quarantine("requests"),
    )
    num_readings = reading_count(F.col("body")).alias("readings")
    return responses.select(
        "run_no",
        "location_id",
        "city",
        "start_date",
        "end_date",
        "outcome",
        "status",
        num_readings,
        "error",
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many requested locations each run fetched and why the rest failed."""
    return operations.fetch_outcomes(
        read_table(spark, data_dir, "fetch_runs"), _replay_responses(spark, data_dir)
    )


def retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retry requests for days missed because of timeouts, outages and rate limits."""
    return operations.build_retry_plan(_replay_responses(spark, data_dir))


def extract_and_land(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all runs against the recorded responses, land the documents and list all landed documents."""
    folders = output_folders(spark, output_dir)
    landing = LandingFolder(spark, folders.landing)
    runs = read_table(spark, data_dir, "fetch_runs")
    locations = read_table(spark, data_dir, "locations")
    service = RecordedService(read_table(spark, data_dir, "api_responses"))
    extract(runs, locations, service, landing, folders.quarantine("requests"))
    return describe_documents(landing.read())


def quarantine_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine landed documents that cannot be transformed, and return their paths and rejection reasons."""
    rejected = filter_rejected_documents(
        parse_documents(_read_documents(spark, data_dir))
    )
    return publish_and_read(
        rejected, output_folders(spark, output_dir).quarantine("documents")
    ).select("path", "reason")


def payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the reading count, time range and missing values of each valid landed document."""
    return profile_documents(parse_documents(_read_documents(spark, data_dir)))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in each day's documents to detect API schema drift."""
    return drift.schema_drift(_read_documents(spark, data_dir))


def transform_landed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: dt.date | None = None,
) -> DataFrame:
    """Bundle the landed files into a landing folder and transform its contents into the daily CSV snapshot."""
    folders = output_folders(spark, output_dir)
    landing = LandingFolder(spark, folders.landing)
    landing.land(_read_documents(spark, data_dir))
    return transform(landing.read(), folders, day or utc_now().date()).drop(
        "fetch_date"
    )


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every fetched row with renamed measures, calendar fields, Fahrenheit and categories."""
    return enrich(fetched_readings(spark, data_dir), keep=["reading_id"])
