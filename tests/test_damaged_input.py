"""Fuzz tests comparing the JSON and CSV parsers with Python's standard library on corrupted synthetic input."""

import csv
import json
import random
import re
from collections import Counter

from obsflow.analysis.drift import schema_drift
from obsflow.operators.documents import parse_documents
from obsflow.schemas import MEASURES
from obsflow.sources.snapshots import parse_lines
from tests.awkward import make_snapshot_line
from tests.comparing import collect_rows
from tests.making import parse_datetime, make_document, make_df, parse_date

TEXT = (str, type(None))
NUMBER = (int, float, type(None))


def generate_corrupted_texts(text, fragments, n_variants=3000):
    rng = random.Random(5)
    for _ in range(n_variants):
        start = rng.randrange(len(text) + 1)
        yield text[:start] + rng.choice([*fragments, "", ""]) + text[
            start + rng.choice([0, 0, 1, 1, 4]) :
        ]


def is_valid_timestamp(text, template):
    try:
        return bool(
            re.fullmatch(template.replace("9", "[0-9]"), text or "")
            and parse_datetime(text)
        )
    except ValueError:
        return False


def is_array_of(values, allowed_types):
    return values is None or (
        isinstance(values, list)
        and all(type(value) in allowed_types for value in values)
    )


def expected_rejection_reason(body):
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(document, dict) or not isinstance(
        document.get("hourly"), dict | None
    ):
        return "malformed"
    hourly = document.get("hourly") or {}
    names = [document.get("city"), document.get("country")]
    coordinates = [document.get("latitude"), document.get("longitude")]
    times = hourly.get("time")
    measures = [hourly.get(measure) for measure in MEASURES]
    strings_valid = is_array_of(names, TEXT) and is_array_of(times, TEXT)
    numbers_valid = all(
        is_array_of(values, NUMBER)
        for values in [coordinates, [document.get("elevation")], *measures]
    )
    if not (strings_valid and numbers_valid):
        return "malformed"
    if None in [
        *names,
        *coordinates,
        times,
        *map(hourly.get, ["temperature_2m", "precipitation", "wind_speed_10m"]),
    ]:
        return "missing_field"
    if any(values is not None and len(values) != len(times) for values in measures):
        return "unequal_lengths"
    return (
        None
        if all(is_valid_timestamp(time, "9999-99-99T99:99") for time in times)
        else "bad_time"
    )


def parse_city_if_valid(line):
    try:
        (
            time,
            *measures,
            city,
            country,
            latitude,
            longitude,
            elevation,
            date,
            hour,
            weekday,
            month,
            year,
            flag,
            degrees,
            _,
            _,
        ) = next(csv.reader([line], strict=True))
        list(
            map(
                float,
                [latitude, longitude, *filter(None, [*measures, elevation, degrees])],
            )
        )
        list(map(int, [hour, month, year]))
    except (ValueError, csv.Error):
        return None
    dates_valid = is_valid_timestamp(
        time, "9999-99-99 99:99:99"
    ) and is_valid_timestamp(date, "9999-99-99")
    return (
        city
        if len(measures) == 6
        and dates_valid
        and country
        and weekday
        and flag in ("True", "False")
        else None
    )


def test_corrupted_document_rejection_reasons_match_reference(spark):
    compact_json = json.dumps(
        json.loads(make_document(units={"a": [1, {"b": "°C"}]})), separators=(",", ":")
    )
    bodies = set(
        generate_corrupted_texts(
            compact_json,
            [
                *"{}[],:\"\\ 0-.e\n'/",
                "null",
                "true",
                '""',
                "[]",
                "NaN",
                "\x00",
                "\\u00",
            ],
        )
    )
    parsed_df = parse_documents(
        make_df(spark, {"body": "string"}, [{"body": body} for body in bodies])
    )
    expected = {body: expected_rejection_reason(body) for body in bodies}
    assert dict(collect_rows(parsed_df.select("body", "reason"))) == expected
    assert len(set(expected.values())) == 5


def get_field_types(body):
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return set()
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    hourly = document["hourly"] if isinstance(document.get("hourly"), dict) else {}
    elements = [
        (name, value)
        for name, values in hourly.items()
        if isinstance(values, list)
        for value in values
    ]
    levels = {
        "document": document.items(),
        "hourly": hourly.items(),
        "element": elements,
    }
    return {
        (level, name, json_types.get(type(value), "number"))
        for level in levels
        for name, value in levels[level]
    }


def test_schema_drift_on_corrupted_documents_matches_reference(spark):
    compact_json = json.dumps(
        json.loads(make_document(units={"a": [1, {"b": "°C"}]})), separators=(",", ":")
    )
    bodies = list(
        generate_corrupted_texts(
            compact_json,
            [
                *'{}[],:"\\ 0e',
                "null",
                "true",
                '""',
                "[]",
                '"",',
                "{},",
                '"city":1,',
                '\\"',
            ],
        )
    )
    documents_df = make_df(
        spark,
        {"fetch_date": "date", "body": "string"},
        [{"fetch_date": parse_date("2026-06-01"), "body": b} for b in bodies],
    )
    actual = {
        (row.level, row.field, row.json_type): row.documents
        for row in schema_drift(documents_df).collect()
    }
    assert actual == Counter(
        field for body in bodies for field in get_field_types(body)
    )


def test_corrupted_csv_line_parsing_matches_reference(spark):
    lines = set(
        generate_corrupted_texts(
            make_snapshot_line(city='"Alba, ""Old"" Town"'), ',," \\x-.0e\t'
        )
    )
    parsed_df = parse_lines(
        make_df(spark, {"line": "string"}, [{"line": line} for line in lines])
    )
    expected = {line: city for line in lines if (city := parse_city_if_valid(line))}
    assert (
        dict(collect_rows(parsed_df.where("reason IS NULL").select("line", "city")))
        == expected
    )
    assert 0 < len(expected) < len(lines)


def test_oversized_quoted_field_is_rejected_as_too_long(spark):
    line = make_snapshot_line(city='"' + 'a""' * 100_000 + '"')
    assert (
        parse_lines(make_df(spark, {"line": "string"}, [{"line": line}])).first().reason
        == "too_long"
    )
