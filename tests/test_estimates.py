"""Validate approximate aggregates, sampling and the analog search against exact results."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsflow.analysis import estimates
from obsflow.models.analogs import (
    AnalogSearchConfig,
    find_analog_days,
    build_day_profiles,
)
from obsflow.schemas import MEASURES
from obsflow.sources.dataset import read_table
from tests.comparing import collect_rows
from tests.making import parse_datetime, reading, make_stored_df


@pytest.fixture(params=["sample_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_percent(spark, data):
    readings_df = read_table(spark, data, "stored_readings")
    values_pdf = (
        readings_df.select("country", *MEASURES)
        .toPandas()
        .melt("country", var_name="measure")
    )
    groups = values_pdf[np.isfinite(values_pdf["value"])].groupby(
        ["country", "measure"]
    )["value"]
    result_pdf = (
        estimates.measure_quantiles(readings_df).toPandas().sort_values("percent")
    )

    assert len(result_pdf) == 5 * groups.ngroups
    for key, group_pdf in result_pdf.groupby(["country", "measure"]):
        values = groups.get_group(key)
        assert group_pdf["estimate"].is_monotonic_increasing and set(
            group_pdf["readings"]
        ) == {len(values)}
        for percent, estimate in zip(group_pdf["percent"], group_pdf["estimate"]):
            assert 100 * (values <= estimate).mean() >= percent - 1
            assert 100 * (values < estimate).mean() <= percent + 1


def test_approx_distinct_counts_are_accurate_and_ignore_duplicates(spark, data):
    fetched_df = read_table(spark, data, "fetched_readings")
    rows = collect_rows(
        fetched_df.select(F.to_date("fetched_at"), "city", "time").dropna()
    )
    result_df = estimates.distinct_readings(fetched_df)

    assert {row.fetch_date for row in result_df.collect()} == {row[0] for row in rows}
    for day, received, daily_distinct, cumulative_distinct in result_df.collect():
        assert received == sum(row[0] == day for row in rows)
        assert daily_distinct == pytest.approx(
            len({row[1:] for row in rows if row[0] == day}), rel=0.05
        )
        assert cumulative_distinct == pytest.approx(
            len({row[1:] for row in rows if row[0] <= day}), rel=0.05
        )
    duplicated_result_df = estimates.distinct_readings(
        fetched_df.union(fetched_df).repartition(5)
    )
    assert (
        duplicated_result_df.drop("received").collect()
        == result_df.drop("received").collect()
    )


def test_approx_distinct_counts_are_accurate_beyond_sketch_capacity(spark):
    fetched_df = spark.range(600_000).selectExpr(
        "string(id % 400000) AS city",
        "TIMESTAMP_NTZ'2026-06-01' AS time",
        "TIMESTAMP_NTZ'2026-06-02' AS fetched_at",
    )
    assert estimates.distinct_readings(
        fetched_df
    ).first().distinct_readings == pytest.approx(400_000, rel=0.02)


def test_city_sample_is_complete_uniform_and_independent_of_partitioning(spark, data):
    readings_df = read_table(spark, data, "stored_readings")
    sample_df = estimates.sample_per_city(readings_df)
    repartitioned_sample_df = estimates.sample_per_city(readings_df.repartition(7))
    assert sorted(sample_df.select("id").collect()) == sorted(
        repartitioned_sample_df.select("id").collect()
    )

    full_pdf = readings_df.select("id", "city", "time").toArrow().to_pandas()
    sample_pdf = sample_df.toArrow().to_pandas().sort_values("time")
    city_counts = full_pdf.groupby("city").size()
    assert (
        sample_pdf.groupby("city")["id"].nunique().to_dict()
        == city_counts.clip(upper=100).to_dict()
    )
    assert (sample_pdf.groupby("city").cumcount() + 1 == sample_pdf["sample_no"]).all()

    full_pdf["is_early"] = full_pdf.groupby("city")["time"].rank(pct=True) <= 0.5
    large_groups_pdf = full_pdf[
        full_pdf["id"].isin(sample_pdf["id"])
        & (full_pdf["city"].map(city_counts) >= 200)
    ]
    assert (
        abs(large_groups_pdf["is_early"].mean() - 0.5)
        <= 0.01 + 2 / len(large_groups_pdf) ** 0.5
    )


def assert_good_analogs(readings_df, analogs):
    days_pdf = build_day_profiles(readings_df).toPandas().sort_values("date")
    profiles = dict(
        zip(zip(days_pdf["city"], days_pdf["date"]), map(np.array, days_pdf["profile"]))
    )
    matrix = np.stack(days_pdf["profile"])
    within_tolerance = []
    for city, date in days_pdf.groupby("city")["date"].max().items():
        nearest_distances = np.sort(
            np.linalg.norm(
                matrix[days_pdf["date"] < date] - profiles[city, date], axis=1
            )
        )[:5]
        rows = sorted(row for row in analogs if row.city == city)
        assert [row.position for row in rows] == list(
            range(1, len(nearest_distances) + 1)
        )
        assert len({(row.analog_city, row.analog_date) for row in rows}) == len(
            nearest_distances
        )
        assert [row.distance for row in rows] == sorted(row.distance for row in rows)
        for row in rows:
            assert row.analog_date < row.date == date
            true_distance = np.linalg.norm(
                profiles[city, date] - profiles[row.analog_city, row.analog_date]
            )
            assert row.distance == pytest.approx(true_distance, abs=1e-9)
            within_tolerance.append(row.distance <= 1.2 * nearest_distances[-1])
    assert np.mean(within_tolerance) >= 0.9


@pytest.mark.parametrize(
    "search",
    [
        AnalogSearchConfig(),
        AnalogSearchConfig(days_per_cell=40, rows_per_task=500),
        AnalogSearchConfig(days_per_cell=30, max_leaders=12),
    ],
    ids=["default", "one level", "two levels"],
)
def test_analogs_approximate_exact_nearest_neighbors(spark, sample_data, search):
    readings_df = read_table(spark, sample_data, "stored_readings")
    assert_good_analogs(
        readings_df, find_analog_days(readings_df, search=search).collect()
    )


def test_default_search_is_accurate_when_probing_subset_of_cells(spark, sample_data):
    readings_df = read_table(
        spark, sample_data.replace("sf0.01", "sf0.1"), "stored_readings"
    )
    assert (
        build_day_profiles(readings_df).count()
        > 5 * AnalogSearchConfig().probes * AnalogSearchConfig().days_per_cell
    )
    assert_good_analogs(readings_df, find_analog_days(readings_df).collect())


def test_analogs_handle_identical_profiles_and_short_history(spark):
    def make_day(city, day_offset, temperature, hours=range(24)):
        start = parse_datetime("2026-01-01") + dt.timedelta(day_offset)
        return [
            reading(start + dt.timedelta(hours=hour), city, temperature_2m=temperature)
            for hour in hours
        ]

    rows = (
        make_day("First", 0, 9.0)
        + make_day("Second", 1, -9.0)
        + make_day("Partial", 0, 1.0, range(23))
    )
    rows += make_day("Shifted", 0, 1.0, [hour + 0.5 for hour in range(24)])
    for day in range(2, 60):
        rows += (
            make_day("Stuck", day, 1.0)
            + make_day("Twin", day, 1.0)
            + make_day("Varied", day, day / 7)
        )
    readings_df = make_stored_df(spark, rows)
    analogs = find_analog_days(
        readings_df, search=AnalogSearchConfig(days_per_cell=5)
    ).collect()

    assert {row.city for row in analogs} == {"Second", "Stuck", "Twin", "Varied"}
    assert_good_analogs(readings_df, analogs)


def test_analogs_when_most_cities_have_only_the_latest_day(spark):
    temperatures = np.random.default_rng(4).uniform(-20, 40, 700).tolist()
    city_days = [("Old", day) for day in range(100)] + [
        (f"New {city}", 100) for city in range(600)
    ]
    rows = [
        reading(
            parse_datetime("2026-01-01") + dt.timedelta(day, hours=hour),
            city,
            temperature_2m=temperature,
        )
        for (city, day), temperature in zip(city_days, temperatures)
        for hour in range(24)
    ]
    readings_df = make_stored_df(spark, rows)
    assert_good_analogs(
        readings_df,
        find_analog_days(
            readings_df, search=AnalogSearchConfig(days_per_cell=5, rows_per_task=50)
        ).collect(),
    )
