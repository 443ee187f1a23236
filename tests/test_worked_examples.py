"""Test queries on small synthetic edge-case datasets against hand-calculated results."""

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from obsflow.queries.catalog import all_queries
from tests.comparing import assert_same_rows, collect_rows
from tests.making import (
    parse_datetime,
    make_daily_series,
    make_location,
    parse_date,
    reading,
    write_dataset,
)

EXAMPLES = {}


def example(build):
    """Register a test case builder that is named after a query and returns its input tables and expected rows."""
    EXAMPLES[build.__name__] = build


def make_time_series(measure, values, city="Alba"):
    return [reading(time, city, **{measure: value}) for time, value in values.items()]


def hourly(measure, values, start="2026-06-01T00:00", city="Alba"):
    return make_time_series(
        measure,
        {
            parse_datetime(start) + dt.timedelta(hours=hour): value
            for hour, value in enumerate(values)
        },
        city,
    )


def make_stored_readings(rows):
    return {
        "stored_readings": [
            {"id": reading_id, **row} for reading_id, row in enumerate(rows, 1)
        ]
    }


def june_date(day):
    return dt.date(2026, 6, day)


@example
def trailing_anomalies():
    # The first seven days have mean 10 and standard deviation 1. The window for 2 July excludes 1 June.
    means = [9.0, 9.0, 9.0, 10.0, 11.0, 11.0, 11.0, 12.0]
    rows = make_daily_series(means) + make_daily_series([13.0], start="2026-07-02")
    warmup_rows = [
        ("Alba", june_date(day + 1), means[day], day, None, None, None)
        for day in range(7)
    ]
    scored_rows = [
        ("Alba", june_date(8), 12.0, 7, 10.0, 1.0, False),
        ("Alba", parse_date("2026-07-02"), 13.0, 7, 10.43, 1.13, True),
    ]
    return make_stored_readings(rows), warmup_rows + scored_rows


@example
def anomaly_flag_changes():
    # In 0, 0, 0, 0, 0, 6 the last value is over two standard deviations from the mean (5 > 2 * 2.45).
    # A late-arriving second 6 clears the flag (4.29 < 2 * 2.93).
    late_rows = make_daily_series([6.0], start="2026-06-07") + make_daily_series(
        [2.0], "Berg", "2026-06-02"
    )
    rows = make_daily_series([0.0] * 5 + [6.0]) + make_daily_series([1.0], "Berg")
    rows += [{**row, "ingested_at": parse_datetime("2026-10-14")} for row in late_rows]
    return make_stored_readings(rows), [
        ("Alba", june_date(6), 6.0, True, False),
        ("Berg", june_date(1), 1.0, None, False),
    ]


@example
def warm_spells():
    # The threshold is the 27th of 30 sorted daily maxima. In Berg a null temperature breaks the streak.
    rows = make_daily_series([10.0] * 26 + [20.0, 21.0, 23.0, 22.0])
    rows += make_daily_series([10.0] * 27 + [21.0, 23.0, None, 22.0], "Berg")
    return make_stored_readings(rows), [
        ("Alba", june_date(28), june_date(30), 3, 23.0, 20.0)
    ]


@example
def record_days():
    # Day 7 has too little history to count as a record, and day 8 only ties it.
    rows = make_daily_series([5.0, 3.0, 3.0, 5.0, 5.0, 5.0, 9.0, 9.0, 9.5]) + [
        reading("2026-06-09T05:00", temperature_2m=2.0)
    ]
    return make_stored_readings(rows), [
        ("Alba", june_date(9), "high", 9.5, 9.0, june_date(7)),
        ("Alba", june_date(9), "low", 2.0, 3.0, june_date(2)),
    ]


@example
def dry_spells():
    # Ten readings of 0.1 mm count as a wet day, even though their floating-point sum is less than 1.
    daily_rainfall = {
        "2026-06-01": 0.0,
        "2026-06-02": 0.99,
        "2026-06-04": 0.0,
        "2026-06-05": 0.0,
        "2026-06-06": None,
        "2026-06-07": 0.0,
    }
    rows = make_time_series("precipitation", daily_rainfall) + hourly(
        "precipitation", [0.1] * 10, "2026-06-03"
    )
    return make_stored_readings(rows), [("Alba", 5, 3, 2, june_date(1), june_date(2))]


@example
def rain_events():
    rainfall = {
        "2026-06-01T20:00": 1.0,
        "2026-06-01T23:00": 0.0,
        "2026-06-02T02:00": 2.5,
        "2026-06-02T08:01": 50.5,
    }
    return make_stored_readings(make_time_series("precipitation", rainfall)), [
        (
            "Alba",
            parse_datetime("2026-06-01T20:00"),
            parse_datetime("2026-06-02T02:00"),
            2,
            3.5,
            2.5,
            "Light",
        ),
        (
            "Alba",
            parse_datetime("2026-06-02T08:01"),
            parse_datetime("2026-06-02T08:01"),
            1,
            50.5,
            50.5,
            "Extreme",
        ),
    ]


@example
def peak_rainfall():
    # The window's lower bound is exclusive: a reading exactly one duration earlier is not counted.
    rainfall = {
        "2026-06-01T00:00": 4.0,
        "2026-06-01T01:00": -9.0,
        "2026-06-01T06:00": 4.0,
        "2026-06-01T11:30": 1.0,
    }
    rainfall |= {"2026-06-02T00:00": 2.0, "2026-06-04T00:00": 3.0}
    window_ends = {
        1: "2026-06-01T00:00",
        6: "2026-06-01T11:30",
        24: "2026-06-01T11:30",
        72: "2026-06-02T00:00",
    }
    totals = {1: 4.0, 6: 5.0, 24: 9.0, 72: 11.0}
    return make_stored_readings(make_time_series("precipitation", rainfall)), [
        ("Alba", hours, totals[hours], parse_datetime(window_ends[hours]))
        for hours in window_ends
    ]


@example
def stream_sliding_rainfall():
    rows = make_time_series(
        "precipitation", {"2026-06-02T00:00": 1.0, "2026-06-01T23:59": 2.0}
    )
    rows += make_time_series("precipitation", {"2026-06-02T00:00": 9.0})
    window_starts = [
        parse_datetime("2026-06-01") + dt.timedelta(hours=6 * i) for i in range(5)
    ]
    window_metrics = [
        (1, 2.0, 2.0),
        (2, 3.0, 2.0),
        (2, 3.0, 2.0),
        (2, 3.0, 2.0),
        (1, 1.0, 1.0),
    ]
    return {
        "fetched_readings": [
            {"reading_id": reading_id, **row} for reading_id, row in enumerate(rows)
        ]
    }, [
        ("Alba", start, start + dt.timedelta(1), *metrics)
        for start, metrics in zip(window_starts, window_metrics)
    ]


@example
def implausible_readings():
    rows = hourly("temperature_2m", [5.1, 15.1, 5.1, 61.0, 5.0, None, 60.0])
    rows += [
        reading(
            "2026-06-02", cloud_cover=100.0, wind_speed_10m=-0.1, pressure_msl=math.inf
        )
    ]
    return make_stored_readings(rows), [
        (
            4,
            "temperature_2m",
            "range",
            "Alba",
            parse_datetime("2026-06-01T03:00"),
            61.0,
        ),
        (
            4,
            "temperature_2m",
            "spike",
            "Alba",
            parse_datetime("2026-06-01T03:00"),
            61.0,
        ),
        (8, "wind_speed_10m", "range", "Alba", parse_datetime("2026-06-02"), -0.1),
    ]


@example
def stuck_temperatures():
    rows = hourly("temperature_2m", [7.0] * 6 + [None] + [7.0] * 5, "2026-06-01T21:00")
    rows += hourly("temperature_2m", [7.0] * 5, "2026-06-02T09:01")
    return make_stored_readings(rows), [
        (
            "Alba",
            parse_datetime("2026-06-01T21:00"),
            parse_datetime("2026-06-02T02:00"),
            6,
            7.0,
        )
    ]


@example
def temperature_level_shifts():
    rows = (
        make_daily_series([10.0] * 15 + [3.0] * 14)
        + make_daily_series([1.0] * 29, "Berg")
        + make_daily_series([1.0] * 27, "Cove")
    )
    return make_stored_readings(rows), [
        ("Alba", june_date(16), 10.0, 3.0, -7.0),
        ("Berg", june_date(15), 1.0, 1.0, 0.0),
    ]


@example
def city_name_collisions():
    variants = [
        (1, "Élan", "N"),
        (1, "Élan", "N"),
        (2, "Élan", "N"),
        (3, " éLAN ", "S"),
        (4, "Elan", "N"),
        (5, "Elan", None),
    ]
    rows = [
        reading("2026-06-01", city, reading_id=reading_id, country=country)
        for reading_id, city, country in variants
    ]
    return {"fetched_readings": rows}, [
        ("Élan", "N", "élan", 2, 2, 2),
        (" éLAN ", "S", "élan", 2, 2, 1),
    ]


@example
def summary_audit():
    daily_values = [(1, 1.0000005, math.nan), (2, 2.0, 0.0), (4, 4.0, None)]
    summaries = [
        {
            "city": "Alba",
            "date": june_date(day),
            "avg_temperature": t,
            "total_precipitation": p,
        }
        for day, t, p in daily_values
    ]
    return {
        **make_stored_readings(make_daily_series([1.0, 2.0, 3.0])),
        "stored_summaries": summaries,
    }, [
        ("Alba", june_date(2), "stale", 2.0, 2.0, 0.0, None),
        ("Alba", june_date(3), "missing", None, 3.0, None, None),
        ("Alba", june_date(4), "orphaned", 4.0, None, None, None),
    ]


@example
def reading_gaps():
    # DST skips 02:00 on 29 March in the request time zone, but the query counts 24 wall-clock hours per date.
    rows = map(reading, ["2026-03-28T22:59", "2026-03-28T23:00", "2026-03-29T03:30"])
    return make_stored_readings(rows), [
        (
            "Alba",
            parse_datetime("2026-03-29T00:00"),
            parse_datetime("2026-03-29T02:00"),
            3,
        )
    ]


@example
def fill_short_gaps():
    temperatures = {
        "2026-06-01T00:30": 0.0,
        "2026-06-01T02:00": None,
        "2026-06-01T06:30": 12.0,
        "2026-06-01T12:31": 0.0,
    }
    interpolated_rows = [
        ("Alba", dt.datetime(2026, 6, 1, hour), 2.0 * hour - 1, hour == 2)
        for hour in range(1, 7)
    ]
    return (
        make_stored_readings(make_time_series("temperature_2m", temperatures)),
        interpolated_rows,
    )


@example
def city_coverage():
    rows = [*map(reading, ["2026-06-02T09:00", "2026-06-02T09:30", "2026-06-02T12:00"])]
    rows += [reading("2026-06-01T12:00", "Berg"), reading("2026-06-01T11:59", "Cove")]
    return {
        **make_stored_readings(rows),
        "locations": [
            make_location(1, "Alba"),
            make_location(2, "Dale"),
            make_location(3, "Dale"),
        ],
    }, [
        (
            "Alba",
            True,
            parse_datetime("2026-06-02T09:00"),
            parse_datetime("2026-06-02T12:00"),
            2,
            4,
            "current",
        ),
        (
            "Berg",
            False,
            parse_datetime("2026-06-01T12:00"),
            parse_datetime("2026-06-01T12:00"),
            1,
            1,
            "current",
        ),
        (
            "Cove",
            False,
            parse_datetime("2026-06-01T11:59"),
            parse_datetime("2026-06-01T11:59"),
            1,
            1,
            "stale",
        ),
        ("Dale", True, None, None, 0, 0, "no_data"),
    ]


@example
def backfill_plan():
    # Data is complete through 12 October, except for one hour on 23 August.
    temperatures = [None if hour == 30 else 1.0 for hour in range(52 * 24)]
    tables = {
        **make_stored_readings(hourly("temperature_2m", temperatures, "2026-08-22")),
        "locations": [make_location(1, "Alba")],
    }
    return tables, [
        ("Alba", parse_date("2026-08-23"), parse_date("2026-08-23"), 1),
        ("Alba", parse_date("2026-10-13"), parse_date("2026-10-19"), 168),
        ("Alba", parse_date("2026-10-20"), parse_date("2026-10-20"), 24),
    ]


@example
def country_month_rollup():
    rows = [
        reading("2026-05-31T23:00", country="N", temperature_2m=1.0, precipitation=0.0),
        reading("2026-06-01T00:00", country="N", temperature_2m=5.0, precipitation=0.1),
        reading("2026-06-01T01:00", country="S", temperature_2m=math.nan),
    ]
    return make_stored_readings(rows), [
        ("country_month", "N", "2026-05", 1, 1, 1.0, 1.0, 1.0, 0.0),
        ("country_month", "N", "2026-06", 1, 1, 5.0, 5.0, 5.0, 1.0),
        ("country_month", "S", "2026-06", 1, 1, None, None, None, None),
        ("country", "N", "*", 2, 1, 3.0, 1.0, 5.0, 0.5),
        ("country", "S", "*", 1, 1, None, None, None, None),
        ("month", "*", "2026-05", 1, 1, 1.0, 1.0, 1.0, 0.0),
        ("month", "*", "2026-06", 2, 1, 5.0, 5.0, 5.0, 1.0),
        ("total", "*", "*", 3, 1, 3.0, 1.0, 5.0, 0.5),
    ]


@example
def balanced_country_temperature():
    # Berg is ten degrees warmer and starts reporting on day 2. The two date effects are -e and e / 2, where
    # e starts at 1 and is updated to 1 + e / 4 each iteration. The mean city level is 16 - e / 8, using the
    # previous iteration's e.
    rows = make_daily_series([10.0, 12.0]) + make_daily_series(
        [21.0], "Berg", "2026-06-02"
    )
    previous_effect, final_effect = (
        4 / 3 * (1 - 4.0**-iteration) for iteration in (9, 10)
    )
    mean_level = 16 - previous_effect / 8
    expected = [
        ("Norland", june_date(1), 1, 10.0, mean_level - final_effect),
        ("Norland", june_date(2), 2, 16.5, mean_level + final_effect / 2),
    ]
    return make_stored_readings(rows), expected


@example
def calendar_rolling_week():
    rows = [
        reading("2026-06-01", temperature_2m=1.0, precipitation=0.5),
        reading("2026-06-07", temperature_2m=1.01),
        reading("2026-06-08"),
        reading("2026-06-14"),
    ]
    window_metrics = {
        1: (1, 1.0, 0.5),
        7: (2, 1.01, 0.5),
        8: (1, 1.01, 0.0),
        14: (0, None, 0.0),
    }
    return make_stored_readings(rows), [
        ("Alba", june_date(day), *metrics) for day, metrics in window_metrics.items()
    ]


@example
def hottest_cities_per_day():
    means = {
        "Twin": 30.0,
        "Blank": None,
        **{f"City {rank}": 31.0 - rank for rank in range(1, 12)},
    }
    rows = [
        reading("2026-06-01", city, temperature_2m=mean) for city, mean in means.items()
    ]
    return make_stored_readings(rows), [
        (june_date(1), "Twin", 30.0, 1),
        *((june_date(1), f"City {n}", 31.0 - n, n) for n in range(1, 11)),
    ]


@example
def diurnal_profile():
    rows = make_time_series(
        "temperature_2m",
        {"2026-06-01T03:00": 1.0, "2026-06-02T03:30": 3.0, "2026-06-01T15:00": 2.0},
    )
    return make_stored_readings(
        [*rows, reading("2026-06-01T23:00", "Berg", wind_speed_10m=4.0)]
    ), [
        ("Alba", 3, 2, 2.0, None, None, True),
        ("Alba", 15, 1, 2.0, None, None, False),
        ("Berg", 23, 1, None, None, 4.0, False),
    ]


@example
def city_temperature_percentiles():
    rows = hourly(
        "temperature_2m", [10.0, 0.0, 10.0, math.nan, 30.0]
    ) + make_daily_series([4.0], "Berg")
    return make_stored_readings(rows), [
        ("Alba", 4, 1.5, 7.5, 10.0, 15.0, 27.0),
        ("Berg", 1, 4.0, 4.0, 4.0, 4.0, 4.0),
    ]


@example
def degree_days():
    rows = make_daily_series([18.0, 20.5, 0.0, None], start="2026-05-31")
    rows += hourly("temperature_2m", [-1.0, 7.0], "2026-06-09")
    return make_stored_readings(rows), [
        ("Alba", parse_date("2026-05-01"), 1, 0.0, 0.0, 0),
        ("Alba", june_date(1), 3, 33.0, 2.5, 1),
    ]


@example
def year_over_year():
    # 29 February 2024 has no matching date in the previous or following year.
    rows = make_daily_series([1.0, 2.0], start="2023-02-28") + make_daily_series(
        [4.0, 50.0, 2.0], start="2024-02-28"
    )
    return make_stored_readings(rows + make_daily_series([3.0], start="2025-02-28")), [
        ("Alba", parse_date("2024-02-01"), 1, 4.0, 1.0, 1),
        ("Alba", parse_date("2024-03-01"), 1, 2.0, 2.0, 0),
        ("Alba", parse_date("2025-02-01"), 1, 3.0, 4.0, 0),
    ]


@example
def city_temperature_slopes():
    rows = make_daily_series([1.0, 3.0, None, 7.0]) + make_daily_series(
        [0.0, 3.0, 3.0], "Berg"
    )
    rows += make_daily_series([0.1] * 3, "Cove") + make_daily_series([1.0, 2.0], "Dale")
    return make_stored_readings(rows), [
        ("Alba", 3, 2.0, 1.0, 1.0),
        ("Berg", 3, 1.5, 0.5, 0.75),
        ("Cove", 3, 0.0, 0.1, None),
    ]


@example
def readings_in_utc():
    conversions = {
        "2026-03-29T01:59": (parse_datetime("2026-03-29T00:59"), "normal"),
        "2026-03-29T02:00": (None, "skipped"),
        "2026-03-29T03:00": (parse_datetime("2026-03-29T01:00"), "normal"),
        "2026-10-25T02:00": (parse_datetime("2026-10-25T00:00"), "ambiguous"),
        "2026-10-25T02:59": (parse_datetime("2026-10-25T00:59"), "ambiguous"),
        "2026-10-25T03:00": (parse_datetime("2026-10-25T02:00"), "normal"),
    }
    return make_stored_readings(map(reading, conversions)), [
        (n, "Alba", parse_datetime(time), *conversions[time])
        for n, time in enumerate(conversions, 1)
    ]


@example
def smoothed_temperature():
    return make_stored_readings(
        make_daily_series([10.0, 14.0, None, 7.1]) + make_daily_series([3.0], "Berg")
    ), [
        ("Alba", june_date(1), 10.0, None, 10.0),
        ("Alba", june_date(2), 14.0, 10.0, 11.0),
        ("Alba", june_date(4), 7.1, 11.1, 10.1),
        ("Berg", june_date(1), 3.0, None, 3.0),
    ]


@example
def retry_plan():
    # Two runs request 1 to 7 and 3 to 9 June. Location 1 succeeds on the second run; location 3 gets
    # non-retryable errors.
    runs = [
        {"run_no": day, "run_date": june_date(day), "mode": "scheduled"}
        for day in (7, 9)
    ]
    statuses = {(1, 7): 503, (1, 9): 200, (2, 7): 429, (3, 7): 400, (3, 9): 404}
    responses = [
        {
            "response_id": 10 * location_id + day,
            "location_id": location_id,
            "status": status,
            "body": "{}",
        }
        | {"start_date": june_date(day - 6), "end_date": june_date(day)}
        for (location_id, day), status in statuses.items()
    ]
    tables = {
        "fetch_runs": runs,
        "api_responses": responses,
        "locations": [make_location(n, f"Town {n}") for n in (1, 2, 3)],
    }
    return tables, [
        (1, june_date(1), june_date(2), 1),
        (2, june_date(1), june_date(7), 2),
        (2, june_date(8), june_date(9), 1),
    ]


@example
def step_metrics():
    events = [
        ("started", parse_datetime("2026-06-01T23:58"), 0),
        ("failed", parse_datetime("2026-06-01T23:59"), 3),
        ("started", parse_datetime("2026-06-02T00:00"), 0),
        *[("success", parse_datetime("2026-06-02T00:01"), 40)] * 2,
        ("success", None, 7),
    ]
    run_log = [
        dict(
            zip(("status", "created_at", "rows_affected"), event),
            run_id="r",
            step="load",
        )
        for event in events
    ]
    return {"run_log": run_log}, [
        (june_date(1), "load", 1, 0, 1, 0),
        (june_date(2), "load", 1, 1, 0, 40),
        (None, "load", 0, 1, 0, 7),
    ]


@example
def payload_schema_drift():
    payloads = [
        (
            1,
            "a.json",
            r'{"n": "x", "n": "1", "hourly": {"t": 0, "t": [1, 2.5e3, "2", null, [true], {}], "u\"": false}}',
        ),
        (1, "b.json", ' {"n": 1, "hourly": "{\\"t\\": 1}"}'),
        (1, "cut.json", '{"n": 1'),
        (1, "list.json", '[{"n": 1}]'),
        (1, "c.JSON", '{"n": 1}'),
        (2, "d.json", '{"n": -1, "": null, "hourly": [{"t": 1}]}'),
        (2, "e.json", "{}"),
        (2, "f.json", '{"n": 0}'),
    ]
    files = [
        {"fetch_date": june_date(day), "path": path, "body": body}
        for day, path, body in payloads
    ]
    first_day_fields = [
        ("document", "n", "string"),
        ("document", "n", "number"),
        ("hourly", "t", "array"),
    ]
    first_day_fields += [
        ("document", "hourly", "object"),
        ("document", "hourly", "string"),
        ("hourly", 'u"', "boolean"),
    ]
    first_day_fields += [
        ("element", "t", json_type)
        for json_type in ("number", "string", "null", "array", "object")
    ]
    return {"landed_files": files}, [
        *((june_date(1), *field, 1, 0.5, june_date(1)) for field in first_day_fields),
        (june_date(2), "document", "n", "number", 2, 2 / 3, june_date(1)),
        (june_date(2), "document", "", "null", 1, 1 / 3, june_date(2)),
        (june_date(2), "document", "hourly", "array", 1, 1 / 3, june_date(2)),
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected examples in a thread pool and yield their futures, keyed by query name.

    They run concurrently because a single query on such small data leaves most cores idle.
    """

    def run_example(name, data_dir):
        tables, expected = EXAMPLES[name]()
        assert_same_rows(
            collect_rows(all_queries()[name](spark, write_dataset(data_dir, **tables))),
            expected,
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    outcomes[name].result()
