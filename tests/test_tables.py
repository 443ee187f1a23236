"""File and database tables behave the same way. Database tests use Derby embedded in the test JVM."""

import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from obsflow.operators.enrich import enrich
from obsflow.plans import compaction
from obsflow.schemas import HOURLY, RAW, SUMMARY
from obsflow.sources import tables
from obsflow.sources.database import Database, DatabaseTable
from obsflow.sources.files import publish
from obsflow.sources.tables import Batch, OverlayTable, FileTable
from tests.awkward import GREGORIAN_GAP_DAY
from tests.comparing import assert_same_rows, collect_rows
from tests.making import (
    parse_datetime,
    crash,
    make_df,
    parse_date,
    reading,
    make_stored_df,
)


@pytest.fixture(params=["folder", "database"])
def new_table(request, spark, tmp_path):
    def create_table(layout):
        if request.param == "folder":
            table = FileTable.inside(spark, str(tmp_path), layout)
        else:
            table = DatabaseTable(
                spark, Database.embedded(spark, f"test{uuid.uuid4().hex}"), layout
            )
        table.create()
        return table

    return create_table


def make_summaries_df(spark, *rows):
    columns = {
        "city": "string",
        "country": "string",
        "date": "date",
        "avg_temperature": "double",
    }
    return make_df(
        spark,
        columns,
        [
            dict(zip(columns, (city, country, parse_date(day), avg_temp)))
            for city, country, day, avg_temp in rows
        ],
    )


def collect_sorted_rows(table):
    return sorted(
        (row.city, row.country, str(row.date), row.avg_temperature)
        for row in table.read().collect()
    )


def test_create_makes_empty_table_with_schema_and_is_idempotent(spark, new_table):
    table = new_table(SUMMARY)
    assert (
        table.read().dtypes == list(SUMMARY.columns.items()) and table.read().isEmpty()
    )
    table.append(make_summaries_df(spark, ("A", "N", "2026-06-01", 1.0)))
    table.create()
    assert table.read().count() == 1


def test_all_types_and_nulls_round_trip(spark, new_table):
    edge_case_row = reading(
        "2026-03-29T02:30", ' Ада "x" ', temperature_2m=0.1 + 0.2, precipitation=0.0
    )
    df = enrich(make_stored_df(spark, [edge_case_row]))
    table = new_table(HOURLY)
    table.append(df)
    assert collect_rows(table.read().drop("loaded_at")) == collect_rows(df)


def test_insert_new_preserves_existing_rows_and_is_idempotent(spark, new_table):
    table = new_table(RAW)
    table.append(
        make_stored_df(spark, [reading("2026-06-01T00:00", temperature_2m=1.0)])
    )
    rows = [
        reading("2026-06-01T00:00", temperature_2m=2.0),
        reading("2026-07-01T01:00", temperature_2m=3.0),
    ]
    batch = Batch.of(make_stored_df(spark, rows).drop("ingested_at"), "time")

    assert (table.insert_new(batch), table.insert_new(batch)) == (1, 0)
    assert table.insert_new(Batch.of(make_stored_df(spark, []), "time")) == 0
    assert {
        row.temperature_2m: bool(row.ingested_at) for row in table.read().collect()
    } == {1.0: False, 3.0: True}


def test_upsert_overwrites_with_nulls_and_preserves_keep_columns_and_unmatched_rows(
    spark, new_table
):
    table = new_table(SUMMARY)
    unmatched_rows = [("A ", "Old", "2026-06-01", 2.0), ("B", "Old", "2026-05-01", 3.0)]
    table.append(
        make_summaries_df(spark, ("A", "Old", "2026-06-01", 1.0), *unmatched_rows)
    )
    updates_df = make_summaries_df(
        spark, ("A", "New", "2026-06-01", None), ("C", "New", "2026-07-01", 4.0)
    )

    assert table.upsert(Batch.of(updates_df, "date"), keep=["country"]) == 2
    assert collect_sorted_rows(table) == [
        ("A", "Old", "2026-06-01", None),
        *unmatched_rows,
        ("C", "New", "2026-07-01", 4.0),
    ]
    timestamps = {row.city: row.computed_at for row in table.read().collect()}
    assert timestamps["A"] == timestamps["C"] > timestamps["A "] == timestamps["B"]


def test_upsert_with_duplicate_key_fails_and_leaves_table_unchanged(spark, new_table):
    table = new_table(SUMMARY)
    table.append(make_summaries_df(spark, ("A", "N", "2026-06-01", 1.0)))
    with pytest.raises(Exception, match="repeated key"):
        table.upsert(
            Batch.of(
                make_summaries_df(
                    spark, ("A", "N", "2026-06-01", 2.0), ("A", "S", "2026-06-01", 3.0)
                ),
                "date",
            )
        )
    assert collect_sorted_rows(table) == [("A", "N", "2026-06-01", 1.0)]


def test_replace_overwrites_all_rows(spark, new_table):
    table = new_table(SUMMARY)
    table.replace(
        make_summaries_df(
            spark, ("A", "N", "2026-05-01", 1.0), ("A", "N", "2026-06-01", 2.0)
        )
    )
    assert table.replace(make_summaries_df(spark, ("B", "N", "2026-06-02", 3.0))) == 1
    assert collect_sorted_rows(table) == [("B", "N", "2026-06-02", 3.0)]
    assert (
        table.replace(make_summaries_df(spark)) == 0
        and collect_sorted_rows(table) == []
    )


def test_failed_replace_preserves_existing_rows(spark, new_table):
    table = new_table(SUMMARY)
    table.replace(make_summaries_df(spark, ("A", "N", "2026-06-01", 1.0)))
    failing_df = table.read().withColumn(
        "avg_temperature", F.raise_error("broken input").cast("double")
    )
    with pytest.raises(Exception, match="broken input"):
        table.replace(failing_df)
    assert collect_sorted_rows(table) == [("A", "N", "2026-06-01", 1.0)]


def test_retried_tasks_write_and_count_each_row_once(spark, new_table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = make_summaries_df(
        spark, *[(f"C{i}", "N", "2026-06-01", 1.0) for i in range(20)]
    )
    table = new_table(SUMMARY)
    assert (
        table.append(df.mapInArrow(fail_first_attempt, df.schema))
        == table.read().count()
        == 20
    )


def test_read_filters_by_date(spark, new_table):
    table = new_table(RAW)
    times = [
        "2026-05-31T23:59",
        "2026-06-01T00:00",
        "2026-06-02T12:00",
        "2026-06-30T23:59",
        "2026-07-01T00:00",
    ]
    table.append(make_stored_df(spark, map(reading, times)))
    filtered_df = table.read(
        [parse_date("2026-06-01"), parse_date("2026-06-30"), parse_date("2030-01-01")]
    )
    assert sorted(row.time for row in filtered_df.collect()) == [
        parse_datetime(times[1]),
        parse_datetime(times[3]),
    ]
    assert table.read([]).isEmpty() and table.read().count() == 5


@pytest.mark.parametrize(
    ("grain", "folder"), [("month", "period=2026-06"), ("day", "period=2026-06-01")]
)
def test_file_table_reads_and_rewrites_only_matching_partitions(
    spark, tmp_path, grain, folder
):
    table = FileTable(spark, str(tmp_path), SUMMARY, grain)
    table.append(
        make_summaries_df(
            spark, ("A", "N", "2026-05-01", 1.0), ("A", "N", "2026-06-01", 2.0)
        )
    )
    files_before = set(table.read().inputFiles())
    assert [
        path.split("/")[-2]
        for path in table.read([parse_date("2026-06-01")]).inputFiles()
    ] == [folder]

    table.upsert(
        Batch.of(make_summaries_df(spark, ("A", "N", "2026-06-01", 3.0)), "date")
    )
    assert [
        path.split("/")[-2] for path in files_before - set(table.read().inputFiles())
    ] == [folder]


def test_file_table_preserves_existing_partition_granularity(spark, tmp_path):
    batch = Batch.of(make_summaries_df(spark, ("A", "N", "2026-06-01", 1.0)), "date")
    assert FileTable(spark, str(tmp_path), SUMMARY, "day").insert_new(batch) == 1
    assert FileTable(spark, str(tmp_path), SUMMARY, "month").insert_new(batch) == 0


def test_file_table_clusters_readings_by_city(spark, tmp_path, many_slices):
    rows = [
        reading(f"2026-06-01T{hour:02d}:00", f"City {city}")
        for city in range(30)
        for hour in range(24)
    ]
    table = FileTable(spark, str(tmp_path), RAW)
    table.append(make_stored_df(spark, rows).repartition("time"))
    assert len(table.read().inputFiles()) > 1
    assert table.read().select("city", F.input_file_name()).distinct().count() == 30


def test_upsert_splits_large_month_into_daily_partitions_then_rewrites_only_affected_days(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SPLIT_BYTES", 0)
    rows = [("A", "N", day, 1.0) for day in ("2026-05-31", "2026-06-01", "2026-06-20")]
    table = FileTable(spark, str(tmp_path), SUMMARY).start_from(
        make_summaries_df(spark, *rows)
    )

    def upsert(avg_temp):
        FileTable(spark, str(tmp_path), SUMMARY).upsert(
            Batch.of(
                make_summaries_df(spark, ("A", "N", "2026-06-20", avg_temp)), "date"
            )
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables.files, "make_folder", crash)
        upsert(2.0)
    assert collect_sorted_rows(table) == rows

    upsert(2.0)
    files_before = set(table.read().inputFiles())
    upsert(3.0)
    assert [
        path.split("/")[-2] for path in files_before - set(table.read().inputFiles())
    ] == ["period=2026-06-20"]
    assert collect_sorted_rows(table) == [*rows[:2], ("A", "N", "2026-06-20", 3.0)]
    assert table.periods(None) == {"2026-05", "2026-06-01", "2026-06-20"}


def make_fragmented_table(spark, table_dir):
    table = FileTable(spark, str(table_dir), SUMMARY)
    table.append(make_summaries_df(spark, ("A", "N", "2026-05-01", None)))
    for city in "ABC":
        table.append(make_summaries_df(spark, (city, "N", "2026-06-01", 1.0)))
    return table


def test_compaction_merges_files_and_preserves_rows(spark, tmp_path):
    table = make_fragmented_table(spark, tmp_path)
    rows_before = table.read().collect()
    may_files = table.read([parse_date("2026-05-01")]).inputFiles()
    result = compaction.compact(table)
    assert (result.before["2026-06"][:2], result.after["2026-06"][:2]) == (
        (3, 3),
        (3, 1),
    )
    assert (
        len(table.read().inputFiles()) == len(list(tmp_path.glob("**/*.parquet"))) == 2
    )
    assert table.read([parse_date("2026-05-01")]).inputFiles() == may_files
    assert_same_rows(table.read().collect(), rows_before)


def test_compaction_recovers_from_interrupted_partition_swap(
    spark, tmp_path, monkeypatch
):
    table = make_fragmented_table(spark, tmp_path / "table")
    original_save = DataFrameWriter.save
    rows_before = table.read().collect()

    def fail_during_swap(writer, path, *args, **kwargs):
        if path == table.path:
            (tmp_path / "table" / "period=2026-06").rename(tmp_path / "gone")
            crash()
        original_save(writer, path, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DataFrameWriter, "save", fail_during_swap)
        compaction.compact(table)
    assert compaction.compact(table).after["2026-06"].files == 1
    assert_same_rows(table.read().collect(), rows_before)


def test_failed_publish_preserves_previous_output(spark, tmp_path):
    publish(spark.range(3), f"{tmp_path}/result")
    with pytest.raises(Exception, match="broken input"):
        publish(
            spark.range(5).where(F.raise_error("broken input").isNull()),
            f"{tmp_path}/result",
        )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
    assert not list(tmp_path.glob(".versions/*/*.parquet"))


def test_publish_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path):
    assert [publish(spark.range(count), str(tmp_path)) for count in (3, 2)] == [3, 2]
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            publish(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_overlay_table_deduplicates_against_base_rows_without_copying_them(
    spark, tmp_path
):
    additions_table = FileTable(spark, str(tmp_path), RAW)
    table = OverlayTable(
        make_stored_df(spark, [reading("2026-06-01")]), additions_table
    )
    assert (
        table.insert_new(
            Batch.of(
                make_stored_df(spark, [reading("2026-06-01"), reading("2026-06-02")]),
                "time",
            )
        )
        == 1
    )
    assert (table.read().count(), additions_table.read().count()) == (2, 1)


def test_staging_is_retried_after_duplicate_jdbc_write(spark, monkeypatch):
    table = DatabaseTable(spark, Database.embedded(spark, "repeats"), SUMMARY)
    df = make_summaries_df(spark, ("A", "N", "2026-06-01", 1.0))
    original_jdbc = DataFrameWriter.jdbc
    pending_duplicates = [True]

    def duplicate_first_append(writer, url, table_name, mode, properties):
        original_jdbc(writer, url, table_name, mode, properties)
        if mode == "append" and pending_duplicates and pending_duplicates.pop():
            original_jdbc(df.write, url, table_name, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_append)
    assert table.append(df) == 1 and not pending_duplicates
    assert_same_rows(table.read().select(df.columns).collect(), df.collect())


def test_jdbc_write_rejects_date_in_gregorian_cutover_gap(spark):
    table = DatabaseTable(spark, Database.embedded(spark, "reform"), SUMMARY)
    boundary_rows = [("A", "N", "1582-10-04", 1.0), ("A", "N", "1582-10-15", 1.0)]
    table.append(make_summaries_df(spark, *boundary_rows))
    with pytest.raises(Exception, match=f"cannot carry the date {GREGORIAN_GAP_DAY}"):
        table.replace(make_summaries_df(spark, ("A", "N", GREGORIAN_GAP_DAY, 1.0)))
    assert collect_sorted_rows(table) == boundary_rows


def test_database_rejects_duplicate_and_null_keys_but_accepts_padded_and_multibyte_names(
    spark,
):
    table = DatabaseTable(spark, Database.embedded(spark, "keys"), SUMMARY)
    rows = [(city, "N", "2026-06-01", 1.0) for city in ("A", "A ", "a", "𝔸" * 100)]
    table.append(make_summaries_df(spark, *rows))
    with pytest.raises(Exception, match="duplicate key"):
        table.append(
            make_summaries_df(
                spark, ("B", "N", "2026-06-01", 2.0), ("A ", "S", "2026-06-01", 2.0)
            )
        )
    with pytest.raises(Exception, match="NULL"):
        table.append(
            make_summaries_df(spark, ("B", "N", "2026-06-01", 2.0)).withColumn(
                "date", F.lit(None)
            )
        )
    assert collect_sorted_rows(table) == rows


def test_jdbc_write_rejects_non_utc_jvm_timezone(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("Asia/Tokyo"))
    try:
        with pytest.raises(RuntimeError, match="Asia/Tokyo"):
            DatabaseTable(
                spark.newSession(), Database.embedded(spark, "zones"), RAW
            ).append(make_stored_df(spark, []))
    finally:
        timezone_class.setDefault(original_timezone)


def test_database_is_configured_from_spark_conf(spark):
    assert Database.from_settings(spark) is None
    # Dummy credentials for testing only.
    settings = {
        "url": "jdbc:postgresql://db.invalid/weather",
        "password": "made-up",
        "connections": "3",
    }
    for name, value in settings.items():
        spark.conf.set(f"spark.obsflow.jdbc.{name}", value)
    try:
        database = Database.from_settings(spark)
    finally:
        for name in settings:
            spark.conf.unset(f"spark.obsflow.jdbc.{name}")
    assert database == Database(settings["url"], {"password": "made-up"}, 3)
    assert "made-up" not in repr(database)
