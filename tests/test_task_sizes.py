"""Per-task data volume must not grow with table size. The task size is lowered to verify this on small tables."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import SparkSession

from obsflow.analysis import plausibility, revisions, wind
from obsflow.models import regimes
from obsflow.operators import sieve, skew
from obsflow.plans import compaction, maintenance
from obsflow.sources import tables
from obsflow.sources.tables import FileTable
from obsflow.workspace import CHECKPOINT_SETTING, clone_session
from tests.comparing import assert_same_rows
from tests.making import parse_datetime, make_fetched_df, reading, make_stored_df

MAX_ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", MAX_ROWS_PER_TASK)


def hourly(num_cities=200, num_hours=24, **measures):
    times = [
        parse_datetime("2026-06-07T12:00") + dt.timedelta(hours=hour)
        for hour in range(num_hours)
    ]
    return [
        reading(time, f"City {city}", **measures)
        for city in range(num_cities)
        for time in times
    ]


def run_with_task_metrics(spark, action):
    """Run ``action`` and return its result along with the metrics of every Spark task it launched."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_tasks = [
        jvm_sc.statusStore().taskList(stage_id, 0, 1000)
        for stage_id in {s for job in jobs for s in job.stageIds}
    ]
    return result, [
        tasks.apply(i).taskMetrics().get()
        for tasks in stage_tasks
        for i in range(tasks.size())
    ]


def get_max_shuffle_rows_read(task_metrics):
    """Return the maximum number of shuffle records read by any sort or aggregation task."""
    return max(
        metrics.shuffleReadMetrics().recordsRead()
        for metrics in task_metrics
        if metrics.peakExecutionMemory()
    )


def test_compaction_merges_month_into_one_file_without_single_task_sort(
    spark, tmp_path
):
    table = FileTable(spark, str(tmp_path), maintenance.NUMBERED_READINGS)
    df = make_stored_df(spark, hourly())
    for parity in (0, 1):
        table.append(df.where(f"id % 2 = {parity}"))
    result, task_metrics = run_with_task_metrics(
        spark, lambda: compaction.compact(table)
    )
    assert result.after["2026-06"][:2] == (4800, 1)
    assert_same_rows(table.read().collect(), df.collect())
    assert get_max_shuffle_rows_read(task_metrics) < 3 * MAX_ROWS_PER_TASK
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_stuck_temperatures_are_detected_across_weeks_with_bounded_task_size(spark):
    df = make_stored_df(spark, hourly(temperature_2m=3.0))
    runs, task_metrics = run_with_task_metrics(
        spark, lambda: plausibility.stuck_temperatures(df).collect()
    )
    time_range = parse_datetime("2026-06-07T12:00"), parse_datetime("2026-06-08T11:00")
    assert_same_rows(
        runs, [(f"City {city}", *time_range, 24, 3.0) for city in range(200)]
    )
    assert get_max_shuffle_rows_read(task_metrics) < 3 * MAX_ROWS_PER_TASK


def test_corrections_shuffle_and_write_unchanged_readings_only_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SPLIT_BYTES", 0)
    existing_rows = hourly(temperature_2m=1.0)
    corrections = [{**row, "temperature_2m": 2.0} for row in existing_rows[:24]]
    table = FileTable(spark, str(tmp_path), maintenance.NUMBERED_READINGS).start_from(
        make_stored_df(spark, existing_rows)
    )
    changed_df, task_metrics = run_with_task_metrics(
        spark,
        lambda: maintenance.apply_corrections(
            make_fetched_df(spark, corrections), table
        ),
    )
    assert changed_df.count() == 24 and table.periods(None) == {
        "2026-06-07",
        "2026-06-08",
    }
    assert_same_rows(
        table.read().collect(),
        make_stored_df(spark, corrections + existing_rows[24:]).collect(),
    )
    assert sum(
        metrics.shuffleWriteMetrics().recordsWritten() for metrics in task_metrics
    ) < 1.1 * len(existing_rows)
    assert sum(
        metrics.outputMetrics().recordsWritten() for metrics in task_metrics
    ) < 1.1 * len(existing_rows)


def test_undersized_bloom_filter_has_no_false_negatives_and_drops_no_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 1)
    split_dfs = sieve.split_by_bloom_filter(
        spark.range(500), spark.range(0, 500, 10), ["id"]
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert set(candidate_ids) > set(range(0, 500, 10)) and unmatched_ids
    assert sorted(candidate_ids + unmatched_ids) == list(range(500))


def test_wind_transitions_are_counted_across_blocks_with_bounded_task_size(spark):
    df = make_stored_df(spark, hourly(wind_speed_10m=3.0))
    transitions, task_metrics = run_with_task_metrics(
        spark, lambda: wind.category_transitions(df).collect()
    )
    assert_same_rows(transitions, [("Norland", "Calm", "Calm", 200 * 23, 1.0)])
    assert get_max_shuffle_rows_read(task_metrics) < 3 * MAX_ROWS_PER_TASK


def test_complete_hourly_city_sequences_are_built_with_bounded_task_size(spark):
    df = make_stored_df(
        spark, hourly(100, cloud_cover=10.0) + hourly(100, cloud_cover=30.0)
    )
    sequences_df, task_metrics = run_with_task_metrics(
        spark, lambda: regimes.build_city_sequences(df)
    )
    cloud_cover_by_city = dict(
        sequences_df.select("city", "hours.cloud_cover").collect()
    )
    assert cloud_cover_by_city == {f"City {city}": [20.0] * 24 for city in range(100)}
    assert get_max_shuffle_rows_read(task_metrics) < 3 * MAX_ROWS_PER_TASK


@pytest.mark.parametrize("repeats", [0, 2000])
def test_revision_impact_has_bounded_task_size_despite_skewed_key(
    spark, monkeypatch, repeats
):
    monkeypatch.setattr(skew, "GROUP_LIMIT", 2 * MAX_ROWS_PER_TASK)
    original_rows = hourly(100, temperature_2m=1.0)
    revised_rows = hourly(100, temperature_2m=3.0)
    df = make_fetched_df(
        spark, original_rows + original_rows[:1] * repeats + revised_rows
    )
    impacts, task_metrics = run_with_task_metrics(
        spark, revisions.revision_impact(df).collect
    )
    assert impacts[0] == ("temperature_2m", 2400, 0, 0, 2400, 2.0, 2.0)
    assert get_max_shuffle_rows_read(task_metrics) < 3 * MAX_ROWS_PER_TASK


def test_cloned_session_inherits_configs_not_modifiable_at_runtime(spark, tmp_path):
    parent_session = SparkSession(
        spark.sparkContext,
        spark._jsparkSession.newSession(),
        {CHECKPOINT_SETTING: str(tmp_path)},
    )
    cloned_session = clone_session(
        parent_session, {"spark.sql.shuffle.partitions": "3"}
    )
    assert cloned_session.conf.get(CHECKPOINT_SETTING) == str(tmp_path)
    assert (
        cloned_session.conf.get("spark.sql.shuffle.partitions")
        == "3"
        != parent_session.conf.get("spark.sql.shuffle.partitions")
    )
