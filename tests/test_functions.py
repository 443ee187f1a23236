"""Test column functions. The malformed JSON and edge-case names are synthetic."""

import json
import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from obsflow.functions import clock, numbers
from obsflow.functions.categories import PRECIPITATION_BINS, WIND_BINS
from obsflow.functions.geo import distance_km, make_site
from obsflow.functions.text import (
    normalize_name,
    landing_name,
    parse_json_object,
    reading_count,
    with_json_fields,
)
from tests.making import parse_datetime, make_document, make_df, parse_date


def evaluate_expression(spark, data_type, values, expression):
    df = make_df(spark, {"x": data_type}, [{"x": value} for value in values])
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(spark, data_type, expression, expected):
    assert evaluate_expression(spark, data_type, expected, expression) == list(
        expected.values()
    )


def test_wind_bins_include_upper_bound(spark):
    expected = {
        -1: None,
        0: None,
        0.1: "Calm",
        5: "Calm",
        5.1: "Light",
        20: "Light",
        40: "Moderate",
        60: "Strong",
    }
    expected |= {60.1: "Storm", None: None, math.nan: None, math.inf: None}
    assert_expression_results(spark, "double", WIND_BINS.category("x"), expected)


def test_include_lowest_classifies_zero_wind_as_calm(spark):
    assert_expression_results(
        spark,
        "double",
        replace(WIND_BINS, include_lowest=True).category("x"),
        {-0.1: None, 0: "Calm", 5: "Calm"},
    )


def test_precipitation_categories(spark):
    expected = {
        -0.1: None,
        -0.05: "None",
        0: "None",
        0.1: "Light",
        2.5: "Light",
        7.5: "Moderate",
        50: "Heavy",
    }
    assert_expression_results(
        spark, "double", PRECIPITATION_BINS.category("x"), {**expected, 50.1: "Extreme"}
    )


def test_non_finite_values_become_null(spark):
    assert_expression_results(
        spark,
        "double",
        numbers.finite_or_null("x"),
        {-1e308: -1e308, math.nan: None, -math.inf: None, None: None},
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    expected = {
        1.005: 1.01,
        1.0049999999999: 1.01,
        -1.005: -1.01,
        1.004999: 1.0,
        1e30: 1e30,
    }
    assert_expression_results(
        spark, "double", numbers.round_to_two_decimals("x"), expected
    )


def test_arithmetic_rounding_matches_spark_round(spark):
    means_df = spark.range(-300_000, 300_000).select(
        (F.col("id") / 10 / (F.abs(F.hash("id") % 48) + 1)).alias("x")
    )
    is_match = (numbers.settled("x") == F.round("x", 9)) & (
        numbers.round_to_two_decimals("x") == F.round(F.round("x", 9), 2)
    )
    assert means_df.where(~is_match).take(3) == []


def test_daytime_includes_6am_and_excludes_10pm(spark):
    expected = {"05:59": False, "06:00": True, "21:59": True, "22:00": False}
    assert_expression_results(
        spark,
        "timestamp_ntz",
        clock.is_daytime("x"),
        {parse_datetime(f"2026-06-01T{t}"): v for t, v in expected.items()},
    )


def test_timestamp_in_session_dst_gap_is_not_shifted(spark):
    dst_gap_time = parse_datetime("2026-03-29T02:30")
    assert_expression_results(
        spark,
        "timestamp_ntz",
        clock.format_minute("x"),
        {dst_gap_time: "2026-03-29T02:30"},
    )
    assert_expression_results(
        spark,
        "timestamp_ntz",
        clock.from_epoch_hour(clock.to_epoch_hour("x")),
        {dst_gap_time: parse_datetime("2026-03-29T02:00")},
    )
    assert_expression_results(
        spark,
        "string",
        clock.parse_minute(F.col("x")),
        {"2026-03-29T02:30": dst_gap_time},
    )


def test_epoch_micros_are_exact_before_and_after_1970(spark):
    times = [
        parse_datetime("1969-12-31T23:59:59.999999"),
        parse_datetime("2026-03-29T02:30:00.000001"),
        parse_datetime("0001-01-01"),
        parse_datetime("9999-12-31"),
    ]
    expected = {
        time: (time - parse_datetime("1970-01-01")) // time.resolution for time in times
    }
    assert_expression_results(
        spark, "timestamp_ntz", clock.to_epoch_micros("x"), expected
    )


def test_parse_minute_returns_null_for_invalid_or_malformed_timestamps(spark):
    inputs = [
        "2026-02-29T00:00",
        "2026-06-01T24:00",
        "2026-6-1T00:00",
        "2026-06-01T00:00:00",
        "2026-06-01T00:00\n",
        "",
    ]
    assert_expression_results(
        spark,
        "string",
        clock.parse_minute(F.col("x")),
        dict.fromkeys([*inputs, "0000-01-01T00:00", None]),
    )


def test_name_normalization_changes_only_case_and_surrounding_spaces(spark):
    assert_expression_results(
        spark, "string", normalize_name("x"), {" ÅДА  b ": "åда  b", "\ta": "\ta"}
    )
    assert_expression_results(
        spark,
        "string",
        landing_name("x", F.lit(parse_date("2026-06-01"))),
        {"ÅДА ": "åда _2026-06-01.json"},
    )


def test_json_must_be_exactly_one_object(spark):
    wrong_shape = [None, "", "null", "[{}]", "{} {}", "{},{}", '{"a": "1"}']
    malformed = [
        "{}]}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"b": [1',
        '{"b": {"c": [1',
        '{"a": 1} x',
    ]
    expected = {
        "{}": True,
        ' {"a": 1, "b": [{}]}\n': True,
        **dict.fromkeys(wrong_shape + malformed, False),
    }
    assert_expression_results(
        spark, "string", parse_json_object("x", "a double").isNotNull(), expected
    )


@pytest.mark.parametrize(
    "text",
    [
        "{}",
        '{"a": {"city": 1.10}, "b": "}"} \n',
        '{"city": 5, "q\\"": null, "z": [1, "é"]}',
    ],
)
def test_with_json_fields_preserves_other_fields(spark, text):
    city = 'Ада "Old", \\ Town'
    (updated_json,) = evaluate_expression(
        spark, "string", [text], with_json_fields(F.col("x"), {"city": F.lit(city)})
    )
    assert json.loads(updated_json) == {**json.loads(text), "city": city}
    assert [key for key, _ in json.loads(updated_json, object_pairs_hook=list)].count(
        "city"
    ) == 1


def test_with_json_fields_handles_duplicate_keys(spark):
    text = '{"city": "Old", "units": {"a": 1, "a": 2}}'
    (updated_json,) = evaluate_expression(
        spark, "string", [text], with_json_fields(F.col("x"), {"city": F.lit("New")})
    )
    assert json.loads(updated_json) == {"city": "New", "units": {"a": 2}}


def test_reading_count(spark):
    expected = {
        make_document(): 4,
        make_document(time=[]): 0,
        make_document(without=["hourly"]): 0,
        make_document(time="[1]"): 0,
    }
    assert_expression_results(spark, "string", reading_count(F.col("x")), expected)


def test_distance_across_antimeridian(spark):
    distance = distance_km(
        make_site(F.lit(0.0), "x"), make_site(F.lit(0.0), F.lit(-179.5))
    )
    km_per_degree = math.pi * 6371 / 180
    assert evaluate_expression(
        spark, "double", [179.5, 0.5, -179.5], distance
    ) == pytest.approx([km_per_degree, 180 * km_per_degree, 0])
