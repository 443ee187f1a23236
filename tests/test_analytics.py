"""Tests for the analytics table and reports, using hand-computed cases."""

import math

import numpy as np
import pytest

from obsflow.analysis import reports
from obsflow.analysis.correlations import (
    OUTLIER_MEASURES,
    measure_correlations,
    detect_multivariate_outliers,
    principal_components,
)
from obsflow.operators.daily import daily_summary
from obsflow.operators.trends import compute_city_analytics, with_rolling_mean
from obsflow.schemas import MEASURES
from obsflow.sources.dataset import read_table
from tests.comparing import assert_same_rows, collect_rows
from tests.making import make_daily_series, reading, make_stored_df


def summary(spark, rows):
    return daily_summary(make_stored_df(spark, rows), by=["city"])


@pytest.mark.parametrize(
    ("calendar", "expected"), [(False, [10, 15, 20]), (True, [10, 15, 30])]
)
def test_rolling_mean_uses_row_window_unless_calendar_is_set(spark, calendar, expected):
    daily_df = summary(
        spark,
        make_daily_series([10.0, 20.0]) + make_daily_series([30.0], start="2026-06-20"),
    )
    rolling_df = with_rolling_mean(daily_df, calendar=calendar).orderBy("date")
    assert [row.rolling_avg_7d for row in rolling_df.collect()] == expected


def test_ties_share_a_rank_and_missing_means_rank_last(spark):
    means = {"a": 20.0, "b": 20.0, "c": 15.0, "d": math.nan}
    readings = make_stored_df(
        spark,
        [
            reading("2026-06-01", city, temperature_2m=mean)
            for city, mean in means.items()
        ],
    )
    assert [
        row.temperature_rank
        for row in compute_city_analytics(readings).orderBy("city").collect()
    ] == [1, 1, 2, 3]


@pytest.mark.parametrize(
    ("means", "statistics", "flags"),
    [
        ([10.0] * 4 + [30.0], (14.0, 8.94), [False] * 5),
        ([10.0] * 5 + [30.0], (13.33, 8.16), [False] * 5 + [True]),
        ([10.004] * 3, (10.0, 0.0), [True] * 3),
        ([10.0, None], (10.0, None), [None, None]),
    ],
)
def test_anomaly_flags_use_rounded_statistics(spark, means, statistics, flags):
    rows = (
        compute_city_analytics(make_stored_df(spark, make_daily_series(means)))
        .orderBy("date")
        .collect()
    )
    assert {(row.city_mean_temp, row.city_stddev_temp) for row in rows} == {statistics}
    assert [row.is_anomaly for row in rows] == flags


def test_grouping_by_country_separates_cities_with_same_name(spark):
    rows = [
        reading("2026-06-01", temperature_2m=10.0),
        reading("2026-06-02", country="Sudland", temperature_2m=30.0),
    ]
    by_city, by_city_country = (
        compute_city_analytics(make_stored_df(spark, rows), keys)
        for keys in (["city"], ["city", "country"])
    )
    assert {row.city_mean_temp for row in by_city.collect()} == {20}
    assert {row.city_mean_temp for row in by_city_country.collect()} == {10, 30}


def test_mean_temperature_report_weights_days_equally_and_is_sorted(spark, many_slices):
    rows = [
        reading(f"2026-05-31T0{hour}:00", temperature_2m=10.0) for hour in range(3)
    ] + make_daily_series([20.0])
    rows += (
        make_daily_series([None], "Blank")
        + make_daily_series([16.0], "Warm")
        + make_daily_series([15.0], "Tied")
    )
    expected = [
        ("Warm", 16.0, 1),
        ("Alba", 15.0, 2),
        ("Tied", 15.0, 3),
        ("Blank", None, 4),
    ]
    assert (
        list(map(tuple, reports.mean_temperature(summary(spark, rows)).collect()))
        == expected
    )


def test_missing_precipitation_sums_to_null_per_day_and_zero_per_city(spark):
    daily_df = summary(spark, [reading("2026-06-01")])
    assert daily_df.first().total_precipitation is None
    assert reports.total_precipitation(daily_df).first().total_precipitation == 0


def test_temperature_trend_filters_to_selected_cities(spark):
    daily_df = summary(
        spark, make_daily_series([1.0, 2.0]) + make_daily_series([3.0], "Other")
    )
    assert collect_rows(
        reports.temperature_trend(daily_df, ["Alba"]).select(
            "point_no", "avg_temperature"
        )
    ) == [(1, 1), (2, 2)]


def test_wind_hours_have_five_category_columns_unless_drop_empty_is_set(spark):
    wind_speeds = {"Alba": 0.0, "Gale": 61.0}
    readings = make_stored_df(
        spark,
        [
            reading("2026-06-01", city, wind_speed_10m=speed)
            for city, speed in wind_speeds.items()
        ],
    )
    assert sorted(collect_rows(reports.wind_category_hours(readings))) == [
        ("Alba", 0, 0, 0, 0, 0),
        ("Gale", 0, 0, 0, 0, 1),
    ]
    assert reports.wind_category_hours(readings, drop_empty=True).columns == [
        "city",
        "storm",
    ]


def test_correlations_drop_missing_values_pairwise(spark):
    values = [(1.0, 1.0), (2.0, 5.0), (None, 3.0), (4.0, 4.0), (9.0, None)]
    rows = [
        reading(
            "2026-06-01", temperature_2m=t, relative_humidity_2m=h, precipitation=0.1
        )
        for t, h in values
    ]
    matrix = {
        row[:2]: row[2:]
        for row in measure_correlations(make_stored_df(spark, rows)).collect()
    }
    assert matrix["Temperature", "Humidity"] == pytest.approx((3, 0.576557), abs=1e-6)
    assert matrix["Temperature", "Temperature"] == (4, 1.0)
    assert matrix["Temperature", "Precipitation"] == (4, None)
    assert matrix["Pressure", "Humidity"] == (0, None)


def test_principal_components_match_numpy_svd(spark, awkward_data):
    readings = read_table(spark, awkward_data, "stored_readings")
    values = readings.select(*MEASURES).toPandas().to_numpy()
    _, variances, vectors = np.linalg.svd(
        np.corrcoef(values[np.isfinite(values).all(axis=1)].T)
    )
    expected = [
        (
            i + 1,
            measure,
            float(loading * np.sign(max(vector, key=abs))),
            float(variances[i] / 6),
        )
        for i, vector in enumerate(vectors)
        for measure, loading in zip(MEASURES, vector)
    ]
    assert_same_rows(principal_components(readings).collect(), expected)
    assert principal_components(readings.where("precipitation = 0")).isEmpty()


@pytest.mark.parametrize("dataset", ["sample_data", "awkward_data"])
def test_outlier_scores_match_squared_mahalanobis_distance(spark, request, dataset):
    readings = read_table(spark, request.getfixturevalue(dataset), "stored_readings")
    pdf = readings.select("id", "city", *OUTLIER_MEASURES).toPandas()
    expected = []
    for _, city_pdf in pdf[
        np.isfinite(pdf[list(OUTLIER_MEASURES)]).all(axis=1)
    ].groupby("city"):
        values = city_pdf[list(OUTLIER_MEASURES)].to_numpy()
        if (
            len(city_pdf) >= 100
            and np.ptp(values, axis=0).all()
            and np.linalg.det(np.corrcoef(values.T)) >= 1e-6
        ):
            centred = values - values.mean(axis=0)
            scores = ((centred @ np.linalg.inv(np.cov(centred.T))) * centred).sum(
                axis=1
            )
            expected += [
                (int(row_id), float(score))
                for row_id, score in zip(city_pdf["id"], scores)
                if score > 25
            ]
    assert expected
    assert_same_rows(
        detect_multivariate_outliers(readings).select("id", "score").collect(), expected
    )


def test_cities_with_constant_or_collinear_measures_have_no_outliers(spark):
    noise = np.random.default_rng(1).normal(size=(200, 4))
    noise[0, :2] = 50
    values_by_city = {
        "Free": noise,
        "Constant": noise * [1, 1, 1, 0] + 0.1,
        "Collinear": noise[:, [0, 1, 2, 2]],
        "Few": noise[:99],
    }
    rows = [
        reading("2026-06-01", city, **dict(zip(OUTLIER_MEASURES, row)))
        for city, values in values_by_city.items()
        for row in values.tolist()
    ]
    assert {
        row.city
        for row in detect_multivariate_outliers(make_stored_df(spark, rows)).collect()
    } == {"Free"}
