"""Tests for document parsing, enrichment and snapshots. All malformed documents and lines are synthetic."""

import math
import os
from pathlib import Path

import pytest

from obsflow.operators.arrivals import union_batches
from obsflow.operators.documents import (
    flatten,
    parse_documents,
    profile_documents,
    filter_valid_documents,
)
from obsflow.operators.enrich import enrich, with_finite_measures
from obsflow.plans.ingest import ingest_folder
from obsflow.plans.maintenance import export_weekly_documents
from obsflow.plans.transform import transform
from obsflow.schemas import ENRICHED_COLUMNS, MEASURES
from obsflow.sources.dataset import read_table
from obsflow.sources.landing import LANDED, read_loose_documents
from obsflow.sources.snapshots import (
    HEADER,
    SnapshotNotFoundError,
    parse_lines,
    read_latest_snapshot_lines,
)
from obsflow.sources.warehouse import Folders, Warehouse
from tests.comparing import assert_same_rows, collect_rows
from tests.making import make_document, make_df, parse_date, reading, make_stored_df

RUN_DATE = parse_date("2026-06-02")


def landed(spark, *bodies):
    rows = [
        {"path": f"{i}.json", "fetch_date": RUN_DATE, "body": body}
        for i, body in enumerate(bodies)
    ]
    return make_df(spark, LANDED.columns, rows)


def test_document_is_flattened_and_enriched(spark):
    result = (
        enrich(flatten(parse_documents(landed(spark, make_document()))))
        .orderBy("time")
        .toArrow()
        .to_pydict()
    )

    assert list(result) == list(ENRICHED_COLUMNS)
    assert result["hour"] == [0, 6, 12, 18]
    assert result["is_daytime"] == [False, True, True, True]
    assert result["humidity_percent"] == [80, 65, 40, 55]
    assert result["temperature_fahrenheit"] == pytest.approx([59.0, 64.4, 82.4, 71.6])
    assert result["wind_category"] == ["Calm", "Light", "Moderate", "Light"]
    assert result["precipitation_category"] == ["None", "None", "Light", "None"]
    constant_columns = {
        "city": "Alba",
        "elevation": 132,
        "date": parse_date("2026-06-01"),
        "day_of_week": "Monday",
        "month": 6,
    }
    assert {name: set(result[name]) for name in constant_columns} == {
        name: {value} for name, value in constant_columns.items()
    }


def test_parse_documents_reports_first_matching_rejection_reason(spark):
    expected = {
        make_document(without=["elevation", "cloud_cover"], extra=[1]): None,
        make_document()[:-20]: "malformed",
        make_document() + '],"x":[1': "malformed",
        make_document() + '],"complete":true} junk': "malformed",
        '{}],"objects":[{},' + make_document(): "malformed",
        make_document(city=["Alba"], without=["country"]): "malformed",
        make_document(without=["hourly"]): "missing_field",
        make_document(wind_speed_10m=None, cloud_cover=[1]): "missing_field",
        make_document(time=["soon"]): "unequal_lengths",
        make_document(time=["soon"] * 4): "bad_time",
    }
    assert (
        dict(
            parse_documents(landed(spark, *expected)).select("body", "reason").collect()
        )
        == expected
    )


def test_profile_counts_null_cells_without_dropping_readings(spark):
    (row,) = profile_documents(
        parse_documents(landed(spark, make_document(temperature_2m=[10, None, 20, 0])))
    ).collect()
    assert (row.readings, row.null_cells) == (4, 2)


def test_non_finite_measures_become_null(spark):
    row = enrich(
        make_stored_df(
            spark,
            [reading("2026-06-01", temperature_2m=math.nan, wind_speed_10m=math.inf)],
        )
    ).first()
    assert (row.temperature_celsius, row.temperature_fahrenheit, row.wind_category) == (
        None,
        None,
        None,
    )


def test_batches_are_unioned_by_column_name(spark):
    first_df = make_df(spark, {"a": "int"}, [{"a": 1}])
    second_df = make_df(spark, {"b": "int", "a": "int"}, [{"a": 1, "b": 2}])
    assert_same_rows(
        union_batches([first_df, first_df, second_df]).collect(),
        [(1, None), (1, None), (1, 2)],
    )


def test_read_loose_documents_loads_only_top_level_json_files(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for name in ("port a+b%_2026-06-01.json", "b.json.tmp", "c.JSON", "old/d.json"):
        (tmp_path / name).write_text(make_document())
    expected = [
        ("port a+b%_2026-06-01.json", parse_date("2026-06-01"), make_document())
    ]

    assert collect_rows(read_loose_documents(spark, str(tmp_path))) == expected
    assert (
        collect_rows(read_loose_documents(spark, str(tmp_path / expected[0][0])))
        == expected
    )
    assert read_loose_documents(spark, str(tmp_path / "missing")).isEmpty()


def test_ingest_folder_reports_status_of_every_file(spark, tmp_path):
    input_dir = tmp_path / "new files"
    (input_dir / "old.json").mkdir(parents=True)
    files = {
        "_a.json": (make_document(), "loaded", None, 4, 4),
        ".b: c.json": (make_document(city="Berg"), "loaded", None, 4, 4),
        "b.json": (make_document(temperature_2m=[0] * 4), "loaded", None, 4, 0),
        "empty.json": ("", "quarantined", "malformed", 0, 0),
        "long.json": (make_document(city="x" * 101), "quarantined", "too_long", 0, 0),
        "c.JSON": (make_document(), "ignored", None, 0, 0),
        "old.json/d.json": (make_document(), "ignored", None, 0, 0),
    }
    for name, (body, *_) in files.items():
        (input_dir / name).write_text(body)
    warehouse = Warehouse.in_folder(spark, f"{tmp_path}/tables")

    def ingest():
        return ingest_folder(
            spark, str(input_dir), warehouse, f"{tmp_path}/bad"
        ).collect()

    assert_same_rows(
        ingest(),
        [(name, len(body), *outcome) for name, (body, *outcome) in files.items()],
    )
    assert {row.inserted for row in ingest()} == {0}
    assert (
        warehouse.raw.read().where("temperature_2m > 0").count()
        == warehouse.hourly.read().count()
        == 8
    )
    assert {row.body for row in spark.read.parquet(f"{tmp_path}/bad").collect()} == {
        "",
        files["long.json"][0],
    }


def test_snapshot_round_trip_is_lossless(spark, tmp_path):
    folders = Folders(str(tmp_path))
    edge_case_document = make_document(
        city=' Ада, "Old" \\ Town ', day="2026-03-29", precipitation=[0, None, 1e-7, -1]
    )
    enriched_df = transform(
        landed(spark, edge_case_document.replace("T06", "T02"), "<html>"),
        folders,
        RUN_DATE,
    )

    snapshot_df = parse_lines(read_latest_snapshot_lines(spark, folders.snapshots))
    assert sorted(collect_rows(snapshot_df.select(*ENRICHED_COLUMNS))) == sorted(
        collect_rows(enriched_df.select(*ENRICHED_COLUMNS))
    )
    assert {row.precipitation_category for row in snapshot_df.collect()} == {
        "None",
        "Light",
        None,
    }
    assert (
        next(Path(folders.snapshots).glob("enriched_20260602.csv/*.csv"))
        .read_text()
        .startswith(HEADER)
    )
    assert collect_rows(
        spark.read.parquet(folders.quarantine("documents", RUN_DATE))
    ) == [("1.json", "malformed", "<html>")]
    assert (
        spark.read.parquet(folders.report("documents", RUN_DATE)).first().null_cells
        == 3
    )


def test_rerun_overwrites_snapshot(spark, tmp_path):
    folders = Folders(str(tmp_path))
    transform(landed(spark, make_document(city="First")), folders, RUN_DATE)
    transform(landed(spark, make_document(city="Second")), folders, RUN_DATE)
    assert [
        row.city
        for row in parse_lines(
            read_latest_snapshot_lines(spark, folders.snapshots)
        ).collect()
    ] == ["Second"] * 4


def test_snapshot_is_not_written_without_valid_documents(spark, tmp_path):
    folders = Folders(str(tmp_path))
    assert transform(landed(spark, ""), folders, RUN_DATE).isEmpty()
    with pytest.raises(SnapshotNotFoundError):
        read_latest_snapshot_lines(spark, folders.snapshots)


def test_exported_documents_flatten_to_original_readings(spark, sample_data, tmp_path):
    readings_df = read_table(spark, sample_data, "stored_readings")
    export_weekly_documents(readings_df.limit(5), f"{tmp_path}/export")
    export_weekly_documents(readings_df, f"{tmp_path}/export")

    documents_df = parse_documents(spark.read.text(f"{tmp_path}/export").toDF("body"))
    columns = ["city", "time", *MEASURES]
    flattened_df = flatten(filter_valid_documents(documents_df), keep=()).select(
        columns
    )
    assert_same_rows(
        collect_rows(flattened_df),
        collect_rows(with_finite_measures(readings_df).select(columns)),
    )
