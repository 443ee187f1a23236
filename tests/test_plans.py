"""Check the physical plan properties that determine query scalability."""

import re

import pytest

from obsflow import workspace
from obsflow.operators.arrivals import first_per_key
from obsflow.operators.documents import flatten, parse_documents, filter_valid_documents
from obsflow.operators.enrich import enrich
from obsflow.queries.catalog import all_queries
from obsflow.schemas import READING_KEY
from obsflow.sources.dataset import read_table

QUERIES = all_queries()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(plan):
    """Return the key columns of each hash shuffle, in reverse execution order."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


def test_documents_are_parsed_once_and_enriched_without_shuffle_or_python_udfs(
    spark, sample_data
):
    plan = get_physical_plan(
        enrich(
            flatten(
                filter_valid_documents(
                    parse_documents(read_table(spark, sample_data, "landed_files"))
                )
            )
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count('{"objects":[') == 1


def test_partial_deduplication_runs_before_shuffle(spark, sample_data):
    plan = get_physical_plan(
        first_per_key(
            read_table(spark, sample_data, "fetched_readings"),
            READING_KEY,
            ["reading_id"],
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "reading_gaps",
        "implausible_readings",
        "stuck_temperatures",
        "rain_events",
        "wind_category_transitions",
    ],
)
def test_hourly_rows_are_never_shuffled_by_city_alone(spark, sample_data, name):
    first_shuffle_keys = get_shuffle_keys(
        get_physical_plan(QUERIES[name](spark, sample_data))
    )[-1]
    assert "city" in first_shuffle_keys and len(first_shuffle_keys) > 1


@pytest.mark.parametrize(
    "name",
    [
        "request_plan",
        "city_coverage",
        "backfill_plan",
        "nearest_locations",
        "nearby_city_correlations",
    ],
)
def test_no_cartesian_or_nested_loop_joins(spark, sample_data, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin",
        get_physical_plan(QUERIES[name](spark, sample_data)),
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = workspace.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.new_scratch_path(spark, "anything")
