import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from obsflow.cli import main
from obsflow.queries.catalog import all_queries
from obsflow.schemas import RESPONSE_LOG_COLUMNS
from obsflow.sources.warehouse import Warehouse
from tests.making import make_arrow_table, make_document, parse_date


@pytest.fixture
def fetching(tmp_path):
    (tmp_path / "locations.csv").write_text(
        "location_id,name,country,latitude,longitude\n1,Alba,Norland,44.8,20.5\n"
    )
    date_range = {
        "start_date": parse_date("2026-06-01"),
        "end_date": parse_date("2026-06-07"),
    }
    response = {
        "response_id": 1,
        "location_id": 1,
        **date_range,
        "status": 200,
        "body": make_document(),
    }
    pq.write_table(
        make_arrow_table(RESPONSE_LOG_COLUMNS, [response]), tmp_path / "replies.parquet"
    )
    return [
        "--locations",
        f"{tmp_path}/locations.csv",
        "--replies",
        f"{tmp_path}/replies.parquet",
    ]


def test_running_jobs_individually_matches_daily_run(spark, tmp_path, fetching):
    main(
        ["daily-run", "--root", f"{tmp_path}/whole", "--date", "2026-06-07", *fetching]
    )

    common_args = [
        "--root",
        f"{tmp_path}/steps",
        "--date",
        "2026-06-08",
        "--grain",
        "day",
    ]
    main(["extract", *common_args, *fetching])
    for job in ("transform", "load", "summarise", "check", "analytics", "reports"):
        main([job, *common_args])

    daily_run_warehouse, stepwise_warehouse = (
        Warehouse.in_folder(spark, f"{tmp_path}/{name}/tables")
        for name in ("whole", "steps")
    )
    assert (
        stepwise_warehouse.analytics.read().collect()
        == daily_run_warehouse.analytics.read().collect()
        != []
    )
    assert (
        spark.read.parquet(f"{tmp_path}/steps/reports/scorecard").first().commonest_wind
        == "Light"
    )


def test_compaction_preserves_run_log_and_readings(spark, tmp_path, fetching):
    common_args = ["--root", str(tmp_path), "--date", "2026-06-07"]
    main(["daily-run", *common_args, *fetching])
    warehouse = Warehouse.in_folder(spark, f"{tmp_path}/tables")
    tables = warehouse.raw, warehouse.hourly, warehouse.log
    rows_before = [set(table.read().collect()) for table in tables]

    main(["compact", *common_args])
    assert [set(table.read().collect()) for table in tables] == rows_before
    assert [len(table.read().inputFiles()) for table in tables] == [1, 1, 1]


def test_query_command_forwards_options(spark, awkward_data, tmp_path):
    date_args = ["--first-day", "2020-01-01", "--last-day", "2020-01-02"]
    main(
        [
            "query",
            "backfill_plan",
            "--data",
            awkward_data,
            *date_args,
            "--save",
            f"{tmp_path}/plan",
        ]
    )
    assert {
        row.missing_hours for row in spark.read.parquet(f"{tmp_path}/plan").collect()
    } == {48}


def test_every_query_is_documented():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^### (\w+)$", markdown, re.MULTILINE) == list(all_queries())
