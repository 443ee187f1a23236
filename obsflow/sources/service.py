"""Weather service clients that call the live API or replay logged responses.

``fetch`` returns every request with two added columns: ``outcome``, one of :data:`OUTCOMES`, and the
response ``body``. A failed request is returned as a regular row and never aborts the other requests.
"""

from __future__ import annotations

import math
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from typing import Protocol
from urllib.parse import urlencode

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.columns import first_matching_label
from obsflow.functions.text import parse_json_object
from obsflow.operators.arrivals import first_per_key
from obsflow.workspace import checkpoint_and_count, new_scratch_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL_SETTING = "spark.obsflow.service.url"
OUTCOMES = ("no_reply", "timed_out", "http_errors", "bad_bodies", "succeeded")

# The request columns that are sent as query parameters.
PARAMETERS = ("latitude", "longitude", "start_date", "end_date", "hourly", "timezone")

Transport = Callable[[str, float], tuple[int, str]]


class Service(Protocol):
    def fetch(self, requests_df: DataFrame) -> DataFrame: ...


def _classify_response() -> Column:
    failure_conditions = {
        "timed_out": F.col("status").isNull(),
        "http_errors": F.col("status") >= 400,
        "bad_bodies": parse_json_object("body", "latitude string").isNull(),
    }
    return first_matching_label(failure_conditions, otherwise="succeeded")


@dataclass(frozen=True)
class RecordedService:
    """Replays the latest logged response for each request's location and date range."""

    replies: DataFrame

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        join_keys = ["location_id", "start_date", "end_date"]
        log_df = self.replies.withColumns(
            {name: F.col(name).cast("string") for name in join_keys[1:]}
        )
        # Classify before the shuffle so that bodies can be pruned when the caller only counts outcomes.
        classified_df = log_df.select(
            *join_keys,
            "response_id",
            "status",
            "body",
            _classify_response().alias("outcome"),
        )
        latest_df = first_per_key(
            classified_df, join_keys, [F.desc("response_id")]
        ).drop("response_id")
        return requests_df.join(latest_df, join_keys, "left").fillna(
            {"outcome": "no_reply"}
        )


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status and body. Raises only if no response is received."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpService:
    """Calls the API from the executors, deduplicating requests across runs by location and date range.

    Requests are sent in waves of ``connections`` tasks, each making about ``calls_per_task`` calls. Each
    wave's responses are saved under ``spark.checkpoint.dir`` before the next begins, so losing an executor
    repeats only that executor's few calls. If ``url`` is unset, every request fails with an explanatory error.
    """

    url: str | None
    timeout_seconds: float = 30.0
    connections: int = 8
    calls_per_task: int = 500
    transport: Transport = http_get

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        spark = requests_df.sparkSession
        request_key = F.struct("location_id", *PARAMETERS).alias("asked")
        calls_df, num_calls = checkpoint_and_count(
            requests_df.select(request_key).distinct()
        )
        num_waves = max(
            1, math.ceil(num_calls / (self.connections * self.calls_per_task))
        )
        scratch_path = new_scratch_path(spark, "calls")
        calls_df = calls_df.withColumn(
            "wave", F.pmod(F.xxhash64("asked"), F.lit(num_waves))
        )
        calls_df.hint("rebalance", "wave").write.parquet(
            f"{scratch_path}/calls", partitionBy="wave"
        )
        calls_df = spark.read.schema(calls_df.schema).parquet(f"{scratch_path}/calls")

        fetch_partition = partial(
            _fetch_batches,
            partial(_send_request, self.transport, self.url, self.timeout_seconds),
        )
        schema = f"{calls_df.select('asked').schema.toDDL()}, status int, body string, error string, unreachable boolean"
        for wave in range(num_waves):
            wave_df = (
                calls_df.where(F.col("wave") == wave)
                .select("asked")
                .repartition(self.connections, "asked")
            )
            wave_df.mapInArrow(fetch_partition, schema).write.parquet(
                f"{scratch_path}/replies", "append"
            )
        outcome = F.when(F.col("unreachable"), "no_reply").otherwise(
            _classify_response()
        )
        responses_df = (
            spark.read.schema(schema)
            .parquet(f"{scratch_path}/replies")
            .withColumn("outcome", outcome)
        )
        return (
            requests_df.select("*", request_key)
            .join(responses_df, "asked")
            .drop("asked", "unreachable")
        )


def _fetch_batches(
    call: Callable[[dict], dict], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    response_schema = pa.schema(
        {
            "status": pa.int32(),
            "body": pa.string(),
            "error": pa.string(),
            "unreachable": pa.bool_(),
        }
    )
    for batch in batches:
        # Response bodies are large, so use small chunks to limit memory usage.
        for requests in pa.Table.from_batches([batch]).to_batches(max_chunksize=64):
            responses = pa.RecordBatch.from_pylist(
                list(map(call, requests["asked"].to_pylist())), response_schema
            )
            yield pa.record_batch(
                requests.columns + responses.columns,
                names=requests.schema.names + response_schema.names,
            )


def _send_request(
    transport: Transport, url: str | None, timeout_seconds: float, asked: dict
) -> dict:
    query_params = {name: asked[name] for name in PARAMETERS}
    if not url:
        return {"error": f"no service is named; set {URL_SETTING}", "unreachable": True}
    if None in query_params.values():
        return {"error": "the request is incomplete", "unreachable": True}
    try:
        status, body = transport(
            url + ("&" if "?" in url else "?") + urlencode(query_params),
            timeout_seconds,
        )
    except (OSError, HTTPException) as error:
        timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
        return {"error": repr(error), "unreachable": not timed_out}
    return {"status": status, "body": body}
