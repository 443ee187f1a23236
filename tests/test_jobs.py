import uuid
from dataclasses import replace

import pytest
from hypothesis import strategies as st

from obsflow.analysis.operations import find_restart_points
from obsflow.plans import maintenance
from obsflow.plans.analytics import AnalyticsResult, rebuild_analytics
from obsflow.plans.batches import DAILY_METRICS, load_in_batches
from obsflow.plans.daily import DailyRun
from obsflow.schemas import LOCATION_COLUMNS, RUN_STEPS, SUMMARY_METRICS
from obsflow.sources.database import Database
from obsflow.sources.service import HttpService
from obsflow.sources.tables import FileTable
from obsflow.sources.warehouse import Folders, Warehouse
from tests.comparing import assert_same_rows, collect_rows
from tests.making import (
    parse_datetime,
    crash,
    make_daily_series,
    make_document,
    make_fetched_df,
    make_df,
    make_location,
    parse_date,
    reading,
    make_stored_df,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.in_folder(spark, f"{tmp_path}/tables")


def make_daily_run(spark, warehouse, base_dir, status=200):
    body = make_document(without=["city", "country"])
    locations_df = make_df(
        spark, LOCATION_COLUMNS, [make_location(1, "Alba"), make_location(2, "x" * 101)]
    )
    service = HttpService(
        "https://weather.invalid", connections=1, transport=lambda *_: (status, body)
    )
    return DailyRun(
        parse_date("2026-06-01"),
        locations_df,
        service,
        warehouse,
        Folders(str(base_dir)),
    )


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_daily_run_populates_all_tables_and_is_idempotent(
    spark, warehouse, tmp_path, kind
):
    if kind == "database":
        warehouse = Warehouse.in_database(spark, Database.embedded(spark, "daily"))
    run = make_daily_run(spark, warehouse, tmp_path)

    assert run.run() == dict(zip(RUN_STEPS, [2, 4, 0, 4, 1, 4, 1]))
    assert run.run()["load"] == 0

    assert (warehouse.raw.read().count(), warehouse.hourly.read().count()) == (4, 4)
    expected_metrics = (
        20.75,
        15.0,
        28.0,
        60.0,
        2.5,
        12.0,
        25.0,
        1011.5,
        45.0,
        68 / 3,
        15.0,
    )
    assert_same_rows(
        warehouse.summary.read().select(*SUMMARY_METRICS).collect(), [expected_metrics]
    )
    expected_analytics = (
        "Alba",
        "Norland",
        run.run_date,
        20.75,
        20.75,
        1,
        20.75,
        None,
        None,
    )
    assert collect_rows(warehouse.analytics.read()) == [expected_analytics]
    assert (
        spark.read.parquet(run.folders.quarantine("documents", run.run_date))
        .first()
        .reason
        == "too_long"
    )
    log_entries = [
        (row.step, row.status)
        for row in warehouse.log.read().orderBy("created_at").collect()
    ]
    assert (
        log_entries
        == [(step, status) for step in RUN_STEPS for status in ("started", "success")]
        * 2
    )


def test_interrupted_run_resumes_from_failed_step(
    spark, warehouse, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.hourly, "append", crash)
        make_daily_run(spark, warehouse, tmp_path).run()

    assert list(
        make_daily_run(spark, warehouse, tmp_path, status=503).run(resume=True)
    ) == list(RUN_STEPS[3:])
    assert [
        table.read().count()
        for table in (warehouse.raw, warehouse.hourly, warehouse.analytics)
    ] == [4, 4, 1]


def test_resumed_rerun_ignores_successes_from_previous_run(
    spark, warehouse, tmp_path, monkeypatch
):
    first_run = make_daily_run(spark, warehouse, tmp_path)
    first_run.run()
    rerun = replace(
        first_run,
        locations=make_df(spark, LOCATION_COLUMNS, [make_location(3, "Berg")]),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.hourly, "append", crash)
        rerun.run()

    assert list(rerun.run(resume=True)) == list(RUN_STEPS[3:])
    assert [
        table.read().count()
        for table in (warehouse.raw, warehouse.hourly, warehouse.analytics)
    ] == [8, 8, 2]
    assert rerun.run(resume=True) == {}


def test_daily_run_scans_full_history_once(spark, warehouse, tmp_path, monkeypatch):
    scans, original_read = [], warehouse.hourly.read
    monkeypatch.setattr(
        warehouse.hourly,
        "read",
        lambda days=None: scans.append(days) or original_read(days),
    )
    replace(make_daily_run(spark, warehouse, tmp_path), catch_up=True).run()
    assert scans.count(None) == 1


def test_catch_up_loads_unprocessed_landing_files(spark, warehouse, tmp_path):
    make_daily_run(spark, warehouse, tmp_path).extract()
    next_run = replace(
        make_daily_run(spark, warehouse, tmp_path, status=503),
        run_date=parse_date("2026-06-02"),
        catch_up=True,
    )
    assert next_run.run()["load"] == 4


DELIVERIES = st.lists(
    st.tuples(
        st.sampled_from(["A", "a"]),
        st.sampled_from(["2026-05-31T23:00", "2026-06-01T00:00", "2026-06-01T01:00"]),
        st.sampled_from([None, 1.0, 2.0, 4.0]),
    ),
    min_size=3,
    max_size=10,
)


def test_restarting_interrupted_batch_load_refreshes_stale_daily_metrics(
    spark, warehouse, tmp_path
):
    rows = [
        reading(
            "2026-06-01T00:00",
            temperature_2m=9.0,
            fetched_at=parse_datetime("2026-06-05"),
        ),
        reading(
            "2026-06-01T01:00",
            temperature_2m=3.0,
            fetched_at=parse_datetime("2026-06-05"),
        ),
        reading(
            "2026-06-01T00:00",
            temperature_2m=1.0,
            fetched_at=parse_datetime("2026-06-04T23:59"),
        ),
    ]
    daily_table = FileTable.inside(spark, str(tmp_path), DAILY_METRICS)

    def run_load(**options):
        cutoffs = [parse_date("2026-06-05")]
        return load_in_batches(
            make_fetched_df(spark, rows),
            cutoffs,
            warehouse.raw,
            daily_table,
            warehouse.log,
            "drill",
            **options,
        )

    run_load(stop_before="figures_2")
    assert (warehouse.raw.read().count(), daily_table.read().first().readings) == (2, 1)
    assert run_load() == {"figures_2": 1}
    assert collect_rows(daily_table.read().select("readings", "avg_temperature")) == [
        (2, 2.0)
    ]


def test_rebuild_analytics_reports_row_counts_and_overwrites_table(spark, warehouse):
    rows = [
        reading("2026-06-01T00:00"),
        reading("2026-06-01T01:00"),
        reading("2026-06-02T00:00"),
    ]
    assert rebuild_analytics(
        make_stored_df(spark, rows), warehouse.analytics
    ) == AnalyticsResult(rows_read=3, rows_written=2)
    assert rebuild_analytics(
        make_stored_df(spark, make_daily_series([1.0], "Other")), warehouse.analytics
    ) == AnalyticsResult(1, 1)
    assert [row.city for row in warehouse.analytics.read().collect()] == ["Other"]


def test_corrections_update_only_matching_rows_and_are_idempotent(spark, tmp_path):
    table = FileTable(spark, str(tmp_path), maintenance.NUMBERED_READINGS)
    values = {
        "temperature_2m": 1.0,
        "cloud_cover": 5.0,
        "ingested_at": parse_datetime("2026-06-09"),
    }
    existing_rows = [reading("2026-06-01", **values), reading("2026-06-02", **values)]
    table.append(make_stored_df(spark, existing_rows))
    updates_df = make_fetched_df(
        spark,
        [
            reading("2026-06-01", temperature_2m=2.0),
            reading("2026-06-01"),
            reading("2026-06-03"),
        ],
    )

    assert [
        row.changed_measures
        for row in maintenance.apply_corrections(updates_df, table).collect()
    ] == [1]
    assert maintenance.apply_corrections(updates_df, table).isEmpty()
    assert_same_rows(
        table.read().collect(),
        make_stored_df(
            spark, [{**existing_rows[0], "temperature_2m": 2.0}, existing_rows[1]]
        ).collect(),
    )


def test_archive_failure_between_writes_causes_no_data_loss(
    spark, tmp_path, monkeypatch
):
    readings_df = make_stored_df(
        spark,
        map(reading, ["2026-04-30", "2026-05-14T23:59", "2026-05-15", "2026-06-01"]),
    )
    live_table = FileTable(
        spark, f"{tmp_path}/live", maintenance.NUMBERED_READINGS
    ).start_from(readings_df)
    archive_table = FileTable(spark, f"{tmp_path}/archive", live_table.layout)
    cutoff = parse_date("2026-05-15")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(live_table, "_overwrite", crash)
        maintenance.archive_readings(live_table, archive_table, cutoff)
    assert (archive_table.read().count(), live_table.read().count()) == (2, 4)

    assert [
        maintenance.archive_readings(live_table, archive_table, cutoff)
        for _ in range(2)
    ] == [0, 0]
    assert_same_rows(
        archive_table.read().collect(), readings_df.where("id <= 2").collect()
    )
    assert_same_rows(live_table.read().collect(), readings_df.where("id > 2").collect())
    assert {path.name for path in tmp_path.glob("archive/period=*")} == {
        "period=2026-04",
        "period=2026-05",
    }
