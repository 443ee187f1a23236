"""Streaming output is the same regardless of micro-batch boundaries and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from obsflow.queries import streams
from obsflow.schemas import RAW
from obsflow.sources.dataset import BATCH_SIZE_SETTING
from obsflow.sources.landing import LANDED, LandingFolder, stream_loose_documents
from obsflow.sources.tables import FileTable
from obsflow.streaming.loading import load_documents
from obsflow.streaming.running import run_available_now
from tests.comparing import assert_matches_sql, collect_rows
from tests.making import (
    append_parquet_file,
    parse_datetime,
    make_document,
    make_df,
    parse_date,
    reading,
)


def by_reading_id(rows):
    return sorted(rows, key=lambda row: row["reading_id"])


def by_day_and_path(rows):
    return sorted(rows, key=lambda row: (row["fetch_date"], row["path"]))


def in_any_order(rows):
    return random.Random(1).sample(rows, len(rows))


SOURCES = {
    "stream_landed_files": ("landed_files", by_day_and_path),
    "stream_insert_readings": ("fetched_readings", by_reading_id),
    "stream_daily_summary": ("fetched_readings", by_reading_id),
    "stream_sliding_rainfall": ("fetched_readings", by_reading_id),
    "stream_wind_episodes": ("fetched_readings", by_reading_id),
    "stream_temperature_alerts": ("fetched_readings", by_reading_id),
    "stream_latest_conditions": ("fetched_readings", in_any_order),
    "stream_fetch_health": ("api_responses", in_any_order),
    "stream_step_durations": ("run_log", in_any_order),
}


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_summary",
        "stream_sliding_rainfall",
        "stream_wind_episodes",
        "stream_latest_conditions",
    ],
)
def test_backlog_runs_in_multiple_batches_and_small_batch_preserves_unaffected_files(
    spark, tmp_path, name
):
    session = spark.newSession()
    data_dir = str(tmp_path / "data")
    output_dir = tmp_path / "output"
    session.conf.set(BATCH_SIZE_SETTING, "1")

    def append_reading(reading_id, time, city):
        measures = {"temperature_2m": 1.0, "precipitation": 1.0, "wind_speed_10m": 50.0}
        append_parquet_file(
            data_dir,
            "fetched_readings",
            [reading(time, city, reading_id=reading_id, **measures)],
        )

    def get_berg_files():
        return {
            path
            for path in output_dir.glob("**/*.parquet")
            if "Berg" in pq.ParquetFile(path).read()["city"].to_pylist()
        }

    append_reading(1, "2026-06-01T12:00", "Berg")
    append_reading(2, "2026-06-20T12:00", "Alba")
    getattr(streams, name)(session, data_dir, str(output_dir))
    assert len(list(output_dir.glob("**/commits/[0-9]"))) == 2

    files_before = get_berg_files()
    append_reading(3, "2026-06-20T13:00", "Alba")
    assert_matches_sql(
        getattr(streams, name)(session, data_dir, str(output_dir)), name, data_dir
    )
    assert files_before and get_berg_files() == files_before


def test_late_reading_merges_wind_episodes_across_months(spark, tmp_path):
    def append_and_run(*wind_readings):
        rows = [
            reading(time, wind_speed_10m=speed, reading_id=1)
            for time, speed in wind_readings
        ]
        append_parquet_file(tmp_path, "fetched_readings", rows)
        return collect_rows(
            streams.stream_wind_episodes(
                spark, str(tmp_path), f"{tmp_path}/output"
            ).drop("city")
        )

    assert (
        len(
            append_and_run(
                ("2026-05-31T20:00", 45.0),
                ("2026-05-31T22:00", 41.0),
                ("2026-06-01T01:00", 61.0),
            )
        )
        == 2
    )
    assert append_and_run(("2026-05-31T23:00", 50.0)) == [
        (
            parse_datetime("2026-05-31T20:00"),
            parse_datetime("2026-06-01T01:00"),
            4,
            61.0,
            True,
        )
    ]


def test_landing_folder_stream_loads_documents_and_quarantines_invalid_ones(
    spark, tmp_path
):
    landing = LandingFolder(spark, f"{tmp_path}/landing")
    raw_table = FileTable.inside(spark, str(tmp_path), RAW)

    def land_and_load(path, body):
        landing.land(
            make_df(
                spark,
                LANDED.columns,
                [{"path": path, "fetch_date": parse_date("2026-06-02"), "body": body}],
            )
        )
        run_available_now(
            load_documents(landing.watch(), raw_table, f"{tmp_path}/bad"),
            f"{tmp_path}/checkpoint",
        )

    land_and_load("b.json", make_document(temperature_2m=[1] * 4))
    land_and_load("a.json", make_document(temperature_2m=[2] * 4))
    land_and_load("c.json", make_document(city="x" * 101))

    assert [row.temperature_2m for row in raw_table.read().collect()] == [1.0] * 4
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/bad").select("path", "reason")
    ) == [("c.json", "too_long")]


def test_stream_loose_documents_loads_only_top_level_json_files(spark, tmp_path):
    input_dir = tmp_path / "files"
    raw_table = FileTable.inside(spark, str(tmp_path), RAW)
    (input_dir / "old").mkdir(parents=True)
    for name in ("a_2026-06-02.json", "b.json.tmp", "old/c.json", "d_2026-06-03.json"):
        (input_dir / name).write_text(make_document(city=name[0]))
        run_available_now(
            load_documents(
                stream_loose_documents(spark, str(input_dir)),
                raw_table,
                f"{tmp_path}/bad",
            ),
            f"{tmp_path}/state",
        )
    assert (
        sorted(row.city for row in raw_table.read().collect()) == ["a"] * 4 + ["d"] * 4
    )


def test_invalid_rows_are_quarantined_individually(spark, tmp_path):
    valid_row = reading("2026-06-01", reading_id=2, fetch_id=1)
    append_parquet_file(
        tmp_path,
        "fetched_readings",
        [{**valid_row, "reading_id": 1, "country": None}, valid_row],
    )
    append_parquet_file(tmp_path, "stored_readings", [])
    assert (
        streams.stream_insert_readings(spark, str(tmp_path), f"{tmp_path}/out")
        .first()
        .reading_id
        == 2
    )
    (quarantine_dir,) = tmp_path.glob("out/**/batch=0")
    assert collect_rows(
        spark.read.parquet(str(quarantine_dir)).select("reading_id", "reason")
    ) == [(1, "missing_required")]
