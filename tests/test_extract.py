"""Test extraction using a stub HTTP transport with synthetic responses and failures."""

import io
import json
import urllib.error
import urllib.request
from urllib.parse import parse_qsl, urlsplit

from obsflow.operators.requests import plan_requests, run_windows, build_single_run
from obsflow.plans.extract import ExtractResult, extract
from obsflow.queries import ingestion
from obsflow.schemas import LOCATION_COLUMNS
from obsflow.sources.dataset import read_table
from obsflow.sources.landing import LandingFolder
from obsflow.sources.service import URL_SETTING, HttpService, http_get
from tests.comparing import assert_same_rows
from tests.making import make_document, make_df, make_location, parse_date

WEATHER_API_URL = "https://weather.invalid/hourly"
RUN_DATE = parse_date("2026-06-08")


def make_locations_df(spark, count):
    return make_df(
        spark,
        LOCATION_COLUMNS,
        [make_location(n, f"Town {n}", latitude=float(n)) for n in range(count)],
    )


def landed(spark, path):
    return {
        row.path: json.loads(row.body)
        for row in LandingFolder(spark, str(path)).read().collect()
    }


def test_date_window_for_each_run_mode(spark):
    def get_window(*mode_and_dates):
        return tuple(
            run_windows(build_single_run(spark, RUN_DATE, *mode_and_dates))
            .select("start_date", "end_date")
            .first()
        )

    assert get_window("scheduled") == ("2026-06-02", "2026-06-08")
    assert get_window("standalone") == ("2026-06-01", "2026-06-07")
    assert get_window("manual", parse_date("2026-01-01"), None) == ("2026-01-01", None)


def test_request_plan_is_unchanged_above_inline_run_limit(spark, awkward_data):
    runs_df = read_table(spark, awkward_data, "fetch_runs")
    locations_df = read_table(spark, awkward_data, "locations")
    inline_df = plan_requests(runs_df, locations_df)
    assert_same_rows(
        plan_requests(runs_df, locations_df, inline_runs=1)
        .select(inline_df.columns)
        .collect(),
        inline_df.collect(),
    )


def test_extract_sends_query_params_and_tags_response_with_location(spark, tmp_path):
    def echo_request(url, timeout):
        return 200, json.dumps({"url": url, "timeout": timeout})

    landing_dir = tmp_path / "not" / "yet" / "there"
    service = HttpService(WEATHER_API_URL, transport=echo_request)
    extract(
        build_single_run(spark, RUN_DATE),
        make_locations_df(spark, 1),
        service,
        LandingFolder(spark, str(landing_dir)),
        f"{tmp_path}/failed",
    )

    response = landed(spark, landing_dir)["town 0_2026-06-08.json"]
    assert (response["city"], response["country"], response["timeout"]) == (
        "Town 0",
        "Norland",
        30,
    )
    assert dict(parse_qsl(urlsplit(response["url"]).query)) == {
        "latitude": "0.0",
        "longitude": "20.5",
        "start_date": "2026-06-02",
        "end_date": "2026-06-08",
        "hourly": "temperature_2m,relative_humidity_2m,precipitation,wind_speed_10m,pressure_msl,cloud_cover",
        "timezone": "Europe/Belgrade",
    }


def test_requests_are_sent_once_and_failures_are_isolated(spark, tmp_path):
    body = make_document(without=["city", "country"])
    call_log_path = tmp_path / "calls"

    def faulty_transport(url, _timeout):
        with call_log_path.open("a") as log:
            log.write(f"{url}\n")
        location_id = int(float(dict(parse_qsl(urlsplit(url).query))["latitude"]))
        if location_id < 2:
            raise urllib.error.URLError(
                [TimeoutError(), ConnectionRefusedError()][location_id]
            )
        return {2: (503, ""), 3: (200, body[:50])}.get(location_id, (200, body))

    landing = LandingFolder(spark, f"{tmp_path}/landing")
    service = HttpService(WEATHER_API_URL, transport=faulty_transport)
    result = extract(
        build_single_run(spark, RUN_DATE),
        make_locations_df(spark, 10),
        service,
        landing,
        f"{tmp_path}/failed",
    )

    assert result == ExtractResult(asked=10, failed=4, landed=6)
    failures = dict(
        spark.read.parquet(f"{tmp_path}/failed")
        .select("location_id", "outcome")
        .collect()
    )
    assert failures == {
        0: "timed_out",
        1: "no_reply",
        2: "http_errors",
        3: "bad_bodies",
    }
    assert len(call_log_path.read_text().splitlines()) == 10


def test_requests_are_deduplicated_across_runs_with_same_window(spark, tmp_path):
    def record_call(url, _timeout):
        with (tmp_path / "calls").open("a") as log:
            log.write(f"{url}\n")
        return 200, "{}"

    runs_df = build_single_run(spark, RUN_DATE).union(
        build_single_run(spark, parse_date("2026-06-09"), "standalone")
    )
    service = HttpService(
        WEATHER_API_URL, connections=2, calls_per_task=2, transport=record_call
    )
    responses_df = service.fetch(plan_requests(runs_df, make_locations_df(spark, 9)))
    assert (
        responses_df.count()
        == responses_df.where("outcome = 'succeeded'").count()
        == 18
    )
    calls = (tmp_path / "calls").read_text().splitlines()
    assert len(calls) == len(set(calls)) == 9


def test_all_requests_fail_when_service_url_is_unset(spark, sample_data, tmp_path):
    rows = ingestion.fetch_live_service(spark, sample_data, str(tmp_path)).collect()
    assert len(rows) == ingestion.request_plan(spark, sample_data).count()
    assert {row[-4:] for row in rows} == {
        ("no_reply", None, 0, f"no service is named; set {URL_SETTING}")
    }
    assert spark.read.parquet(f"{tmp_path}/quarantine/requests").count() == len(rows)


def test_rerun_overwrites_only_refetched_documents(spark, tmp_path):
    def run_extract(count, attempt):
        service = HttpService(
            WEATHER_API_URL,
            transport=lambda *_: (200, json.dumps({"attempt": attempt})),
        )
        landing = LandingFolder(spark, f"{tmp_path}/landing")
        extract(
            build_single_run(spark, RUN_DATE),
            make_locations_df(spark, count),
            service,
            landing,
            f"{tmp_path}/failed",
        )

    run_extract(count=3, attempt=1)
    run_extract(count=2, attempt=2)
    attempts = {
        response["city"]: response["attempt"]
        for response in landed(spark, tmp_path / "landing").values()
    }
    assert attempts == {"Town 0": 2, "Town 1": 2, "Town 2": 1}


def test_run_without_dates_sends_no_requests(spark):
    service = HttpService(WEATHER_API_URL, transport=lambda *_: (200, "{}"))
    assert (
        service.fetch(
            plan_requests(
                build_single_run(spark, RUN_DATE, "manual"), make_locations_df(spark, 1)
            )
        )
        .first()
        .outcome
        == "no_reply"
    )


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "slow down", {}, io.BytesIO(f"wait {timeout}".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get(WEATHER_API_URL, 30) == (429, "wait 30")
