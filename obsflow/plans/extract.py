"""The extract job: fetch every location for every run and write the responses to the landing folder."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.text import landing_name, with_json_fields
from obsflow.operators.arrivals import first_per_key
from obsflow.operators.requests import plan_requests
from obsflow.sources.files import publish
from obsflow.sources.landing import LandingFolder
from obsflow.sources.service import Service
from obsflow.sources.tables import Batch
from obsflow.workspace import observed, run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractResult:
    asked: int
    failed: int
    landed: int


def extract(
    runs: DataFrame,
    locations: DataFrame,
    service: Service,
    landing: LandingFolder,
    failures_path: str,
) -> ExtractResult:
    """Land one document per city and fetch date, tagged with its city and country.

    Failed requests are written to ``failures_path`` and do not block the job. Documents are
    deduplicated by path, keeping the latest run and then the last location in the list.
    """
    succeeded = F.col("outcome") == "succeeded"
    fetched, observation = observed(
        service.fetch(plan_requests(runs, locations)), asked=F.count("*")
    )
    responses = Batch.of(fetched, "run_date")
    successful_responses = responses.rows.where(succeeded).withColumn(
        "path", landing_name("city", F.col("run_date"))
    )
    tagged_body = with_json_fields(
        F.col("body"), {"city": F.col("city"), "country": F.col("country")}
    )
    documents = first_per_key(
        successful_responses, ["path"], [F.desc("run_no"), F.desc("location_id")]
    ).select("path", F.col("run_date").alias("fetch_date"), tagged_body.alias("body"))
    landed_count, failed_count = run_concurrently(
        runs.sparkSession,
        lambda: landing.land(documents, responses.days),
        lambda: publish(responses.rows.where(~succeeded), failures_path),
    )
    result = ExtractResult(
        asked=observation.get["asked"], failed=failed_count, landed=landed_count
    )
    logger.info("%s", result)
    return result
