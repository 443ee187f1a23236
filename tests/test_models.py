"""Evaluate models on held-out days and check for target leakage."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsflow.functions.clock import timestamp_ntz_lit
from obsflow.models import climates, forecasts, regimes
from obsflow.sources.dataset import read_table
from tests.comparing import assert_same_rows, connect, collect_rows
from tests.making import parse_datetime, parse_date, reading, make_stored_df

CUTOFF_DATE = parse_date("2026-10-07")

DAY_PAIRS_SQL = f"""
    WITH means AS (
        SELECT city, time::DATE AS date, avg(temperature_2m) AS mean
        FROM stored_readings WHERE isfinite(temperature_2m) GROUP BY ALL)
    SELECT b.city, b.date, b.mean, a.mean FROM means a JOIN means b ON b.city = a.city AND b.date = a.date + 1
    WHERE b.date >= '{CUTOFF_DATE}'"""
HOUR_PAIRS_SQL = f"""
    SELECT a.city, a.time, b.precipitation > 0
    FROM stored_readings a JOIN stored_readings b ON b.city = a.city AND b.time = a.time + INTERVAL 1 HOUR
    WHERE isfinite(a.precipitation) AND isfinite(b.precipitation) AND a.time >= '{CUTOFF_DATE}'"""
MISSING_HUMIDITY_SQL = f"""
    SELECT id, city, time, if(isfinite(relative_humidity_2m), relative_humidity_2m, NULL) AS observed
    FROM stored_readings WHERE observed IS NULL OR time >= '{CUTOFF_DATE}'"""


@pytest.fixture
def readings(spark, sample_data):
    return read_table(spark, sample_data, "stored_readings")


@pytest.mark.parametrize(
    ("model", "expected", "bounds"),
    [
        (forecasts.forecast_daily_temperature, DAY_PAIRS_SQL, (-100, 100)),
        (forecasts.predict_rain_next_hour, HOUR_PAIRS_SQL, (0, 1)),
        (forecasts.impute_humidity, MISSING_HUMIDITY_SQL, (0, 100)),
    ],
    ids=["temperature", "rain", "humidity"],
)
@pytest.mark.parametrize("has_training_days", [True, False])
def test_every_eligible_row_gets_a_prediction(
    spark, awkward_data, model, expected, bounds, has_training_days
):
    df = read_table(spark, awkward_data, "stored_readings")
    result = collect_rows(
        model(
            (
                df
                if has_training_days
                else df.where(F.col("time") >= timestamp_ntz_lit(CUTOFF_DATE))
            ),
            CUTOFF_DATE,
        )
    )
    assert result and all(bounds[0] <= row[-1] <= bounds[1] for row in result)
    if has_training_days:
        assert_same_rows(
            [row[:-1] for row in result], connect(awkward_data).sql(expected).fetchall()
        )


def test_temperature_forecast_beats_persistence_baseline(readings):
    result_pdf = forecasts.forecast_daily_temperature(readings, CUTOFF_DATE).toPandas()
    assert (result_pdf.predicted - result_pdf.actual).abs().mean() <= 0.9 * (
        result_pdf.previous_day - result_pdf.actual
    ).abs().mean()


def test_rain_probability_beats_constant_baseline(readings):
    result_pdf = forecasts.predict_rain_next_hour(readings, CUTOFF_DATE).toPandas()
    assert (
        (result_pdf.probability - result_pdf.rained) ** 2
    ).mean() <= 0.5 * result_pdf.rained.var()


def test_humidity_imputation_beats_median_baseline(readings):
    result_pdf = forecasts.impute_humidity(readings, CUTOFF_DATE).toPandas().dropna()
    baseline_mae = (result_pdf.observed - result_pdf.observed.median()).abs().mean()
    assert (
        result_pdf.estimated - result_pdf.observed
    ).abs().mean() <= 0.6 * baseline_mae


@pytest.mark.parametrize(
    ("model", "measure", "changed_from", "unaffected"),
    [
        (
            forecasts.forecast_daily_temperature,
            "temperature_2m",
            parse_date("2026-10-12"),
            "date <= '2026-10-12'",
        ),
        (
            forecasts.predict_rain_next_hour,
            "precipitation",
            parse_date("2026-10-12"),
            "time < '2026-10-12'",
        ),
        (forecasts.impute_humidity, "relative_humidity_2m", CUTOFF_DATE, "true"),
    ],
    ids=["temperature", "rain", "humidity"],
)
def test_predictions_have_no_target_leakage(
    readings, model, measure, changed_from, unaffected
):
    def collect_predictions(df):
        return [
            (*row[:2], row[-1])
            for row in collect_rows(model(df, CUTOFF_DATE).where(unaffected))
        ]

    shift = F.when(F.col("time") >= timestamp_ntz_lit(changed_from), 7).otherwise(0)
    assert_same_rows(
        collect_predictions(readings.withColumn(measure, F.col(measure) + shift)),
        collect_predictions(readings),
    )


def test_climate_clusters_are_compact_and_ordered_by_temperature(readings):
    result_pdf = climates.climate_clusters(readings).toPandas()
    features = result_pdf[list(climates.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(result_pdf.cluster).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.avg_temperature.is_monotonic_increasing
    )
    assert (sq_distances.argmin(axis=1) == result_pdf.cluster).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(result_pdf)), result_pdf.cluster].sum()
        <= 0.6 * (scaled.to_numpy() ** 2).sum()
    )


def test_clustering_handles_constant_features_and_fewer_climates_than_clusters(spark):
    fixed_measures = {
        "relative_humidity_2m": 0.1,
        "precipitation": 0.0,
        "wind_speed_10m": 3.0,
    }
    rows = [
        reading(
            "2026-06-01", f"City {n}", temperature_2m=20.0 * (n % 2), **fixed_measures
        )
        for n in range(7)
    ]
    result_df = climates.climate_clusters(
        make_stored_df(spark, [*rows, reading("2026-06-01", "Blank", **fixed_measures)])
    )
    assert (
        sorted(collect_rows(result_df.select("avg_temperature", "cluster")))
        == [(0.0, 0)] * 4 + [(20.0, 1)] * 3
    )


def test_all_clusters_are_used_despite_extreme_outliers(spark):
    fixed_measures = {
        "relative_humidity_2m": 50.0,
        "precipitation": 0.0,
        "wind_speed_10m": 3.0,
    }
    means = [1e9, 1e7, 1e5, *map(float, range(20))]
    rows = [
        reading("2026-06-01", f"City {mean}", temperature_2m=mean, **fixed_measures)
        for mean in means
    ]
    assert {
        row.cluster
        for row in climates.climate_clusters(make_stored_df(spark, rows)).collect()
    } == set(range(5))


def test_recovers_synthetic_regimes_and_transition_probabilities(spark):
    rng = np.random.default_rng(2)
    rows = []
    true_labels = {}
    for city in "ABC":
        is_stormy = False
        for hour in range(1500):
            is_stormy ^= rng.random() < 0.05
            time = parse_datetime("2026-01-01") + dt.timedelta(hours=hour)
            true_labels[city, time] = int(is_stormy)
            cloud, wind = rng.normal(30 + 45 * is_stormy, 20), rng.normal(
                10 + 12 * is_stormy, 6
            )
            measures = {"cloud_cover": cloud, "wind_speed_10m": wind}
            rows.append(reading(time, city, **({} if hour % 10 == 0 else measures)))
    sequences = regimes.build_city_sequences(make_stored_df(spark, rows))
    model = regimes.fit_regime_model(sequences, count=2)

    predicted_labels = {
        (row.city, row.time): row.regime
        for row in regimes.label_hours(sequences, model).collect()
    }
    assert (
        np.mean(
            [predicted_labels[key] == regime for key, regime in true_labels.items()]
        )
        > 0.95
    )
    assert np.diag(model.transitions) == pytest.approx([0.95, 0.95], abs=0.02)
    valid_samples = [
        (true_labels[row["city"], row["time"]], row["cloud_cover"])
        for row in rows
        if 0 <= row.get("cloud_cover", -1) <= 100
    ]
    expected_means = [
        np.mean([cloud for regime, cloud in valid_samples if regime == label])
        for label in (0, 1)
    ]
    assert [
        row.cloud_cover for row in regimes.describe_regimes(spark, model).collect()
    ] == pytest.approx(expected_means, abs=1)


def test_separates_and_summarizes_moderate_and_heavy_rain_regimes(spark):
    rng = np.random.default_rng(3)
    rainfall = [
        rng.uniform(0.8, 1.2) * (20 if hour // 30 % 2 else 3) for hour in range(1200)
    ]
    rows = [
        reading(
            parse_datetime("2026-01-01") + dt.timedelta(hours=hour), precipitation=mm
        )
        for hour, mm in enumerate(rainfall)
    ]
    sequences = regimes.build_city_sequences(
        make_stored_df(spark, [*rows, reading("2025-12-31", precipitation=9999.0)])
    )
    summaries = regimes.describe_regimes(
        spark, regimes.fit_regime_model(sequences, count=2)
    ).collect()
    assert [row.precipitation for row in summaries] == pytest.approx([3, 20], rel=0.02)
    assert all(row.converged and row.cloud_cover is None for row in summaries)
    assert not regimes.fit_regime_model(sequences, count=2, max_iterations=1).converged


def test_regimes_are_independent_of_week_boundaries(spark):
    rng = np.random.default_rng(4)
    city_hours = [
        (city, hour)
        for city in "AB"
        for hour in range(900)
        if not 300 < hour < 690 and rng.random() < 0.8
    ]
    clouds = rng.uniform(0, 100, len(city_hours)).tolist()

    def fit_and_label(start):
        rows = [
            reading(start + dt.timedelta(hours=hour), city, cloud_cover=c)
            for (city, hour), c in zip(city_hours, clouds)
        ]
        sequences = regimes.build_city_sequences(make_stored_df(spark, rows))
        labels_df = regimes.label_hours(
            sequences, regimes.fit_regime_model(sequences, max_iterations=3)
        )
        return [
            (city, time - start, *label)
            for city, time, *label in collect_rows(labels_df)
        ]

    assert_same_rows(
        fit_and_label(parse_datetime("2026-01-04")),
        fit_and_label(parse_datetime("2026-01-01")),
    )


def test_every_hour_gets_one_regime(spark, awkward_data):
    sequences = regimes.build_city_sequences(
        read_table(spark, awkward_data, "stored_readings")
    )
    result = collect_rows(
        regimes.label_hours(
            sequences, regimes.fit_regime_model(sequences, max_iterations=2)
        )
    )
    city_hours = (
        connect(awkward_data)
        .sql("SELECT DISTINCT city, date_trunc('hour', time) FROM stored_readings")
        .fetchall()
    )
    assert_same_rows([row[:2] for row in result], city_hours)
    assert all(
        0 <= regime < 4 and 0.25 <= probability <= 1 + 1e-9
        for *_, regime, probability in result
    )
