"""Edge-case test dataset. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections.abc import Iterator

from obsflow.schemas import MEASURES, RUN_STEPS
from obsflow.sources.snapshots import HEADER
from tests.making import (
    parse_datetime,
    make_document,
    make_location,
    parse_date,
    reading,
)

LONG_NAME = "ä" * 101
PLACEHOLDER_TIMES = ("0001-01-01T23:00", "1582-10-04T12:00", "9999-12-29T12:00")
# One of the ten days skipped by the Gregorian calendar reform. They are valid in Spark but not in JDBC.
GREGORIAN_GAP_DAY = "1582-10-10"

# (latitude, longitude) by city: clusters across the antimeridian and around the pole, with duplicate coordinates.
SITES = {
    "Ada": (-17.0, 179.95),
    "ada": (-17.0, 179.95),
    "Ada ": (-17.0, 179.95),
    "Ада": (-17.1, -179.9),
    'Ada, "Old" Town': (-17.4, -180.0),
    "𝔸da": (-17.8, 179.8),
    "Ａda": (89.9, 10.0),
    "": (89.8, -170.0),
    "Pole": (90.0, 0.0),
    "Nowhere": (95.0, 10.0),
    "Unknown": (math.nan, 10.0),
}
BOUNDARY_VALUES = {
    "temperature_2m": [-90.0, 60.0, 60.1, 0.0, -0.0],
    "relative_humidity_2m": [0.0, 100.0, 127.0],
    "precipitation": [-0.1, -0.05, 2.5, 7.5, 50.0, 50.1],
    "wind_speed_10m": [-1.0, 0.0, 5.0, 20.0, 40.0, 60.0, 60.1],
    "pressure_msl": [849.9, 1100.0],
    "cloud_cover": [-1.0, 100.0],
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    readings = [
        {"id": row_id, **row}
        for row_id, row in enumerate(_make_stored_readings(rng), -5)
    ]
    rng.shuffle(readings)
    return {
        "stored_readings": readings,
        "fetched_readings": list(_make_fetched_readings(rng)),
        "stored_summaries": _make_summaries(),
        "locations": _make_locations(rng),
        "fetch_runs": _make_runs(),
        "api_responses": list(_make_responses(rng)),
        "landed_files": _make_landed_files(),
        "snapshot_lines": _make_snapshot_lines(),
        "run_log": list(_make_run_log(rng)),
    }


def _make_measures(rng: random.Random, time: dt.datetime) -> dict:
    values = {
        "temperature_2m": round(
            6 * math.sin(time.toordinal() / 5) + time.hour % 12 / 3 + rng.gauss(0, 1), 1
        ),
        "relative_humidity_2m": float(rng.randint(30, 100)),
        "precipitation": round(rng.expovariate(0.8), 1) if rng.random() < 0.2 else 0.0,
        "wind_speed_10m": round(rng.expovariate(0.04), 1),
        "pressure_msl": round(rng.gauss(1013, 8), 1),
        "cloud_cover": float(rng.randint(0, 100)),
    }
    for measure in MEASURES:
        if rng.random() < 0.05:
            values[measure] = rng.choice([None, math.nan, math.inf, -math.inf])
        elif rng.random() < (0.003 if measure == "temperature_2m" else 0.02):
            values[measure] = rng.choice(BOUNDARY_VALUES[measure])
    return values


def _make_series(
    rng: random.Random,
    city: str,
    start: str,
    n_steps: int,
    minutes: int = 60,
    **overrides,
) -> Iterator[dict]:
    """Yield a time series of readings with occasional gaps and timestamps not aligned to the hour."""
    latitude, longitude = SITES.get(city, (44.8, 20.5))
    location = {
        "latitude": latitude,
        "longitude": longitude,
        "elevation": 100.0 * len(city),
    }
    step = 0
    while step < n_steps:
        time = parse_datetime(start) + dt.timedelta(minutes=step * minutes)
        if minutes == 60 and rng.random() < 0.02:
            time += rng.choice([dt.timedelta(minutes=30), dt.timedelta(microseconds=1)])
        ingested_at = rng.choice([None, time, time, time + dt.timedelta(days=20)])
        yield reading(
            time,
            city,
            **{
                **location,
                **_make_measures(rng, time),
                "ingested_at": ingested_at,
                **overrides,
            },
        )
        step += rng.choice([2, 6, 7, 30]) if rng.random() < 0.01 else 1


def _make_stored_readings(rng: random.Random) -> Iterator[dict]:
    for i, city in enumerate(SITES):
        yield from _make_series(
            rng, city, f"2026-09-{10 + i}", 24 * 32, country=f"Land {i % 2}"
        )
    yield from _make_series(rng, "Busy", "2026-10-15", 60 * 24 * 2, minutes=1)
    for start in (
        "1969-12-29",
        "2023-02-25",
        "2024-02-25",
        "2025-02-25",
        "2025-10-24",
        "2026-03-27",
    ):
        yield from _make_series(rng, "Old", start, 24 * 7)
    yield from _make_series(
        rng, "Blank", "2026-10-01", 48, **dict.fromkeys([*MEASURES, "elevation"])
    )
    yield from _make_series(rng, "Moved", "2026-10-01", 36)
    yield from _make_series(
        rng,
        "Moved",
        "2026-10-02T13:00",
        400,
        country="Sudland",
        latitude=-17.2,
        longitude=179.9,
    )
    for hour in range(24 * 17):
        yield reading(
            parse_datetime("2026-10-01") + dt.timedelta(hours=hour),
            "Stuck",
            temperature_2m=10.004,
            precipitation=0.0,
        )
    for hour in range(6):
        yield reading(
            parse_datetime("2026-10-04T21:00") + dt.timedelta(hours=hour),
            "Sunday",
            temperature_2m=3.0,
        )
    for time in PLACEHOLDER_TIMES:
        yield reading(time, "Old", temperature_2m=1.0)
    yield reading("2026-10-20T23:00", "Once", temperature_2m=1.005, wind_speed_10m=0.0)


def _make_fetched_readings(rng: random.Random) -> Iterator[dict]:
    reading_id = -50
    for fetch_id in range(80):
        city = rng.choice(
            ["Ada", "Ada", "Ada", "ada", " ADA ", "", "New", "x" * 100, LONG_NAME]
        )
        start = rng.choice(
            ["2026-03-28", "2026-09-29", "2026-09-30T12:00", "2026-10-11", "2026-10-24"]
        )
        fetch_metadata = {
            "fetch_id": fetch_id,
            "fetched_at": parse_datetime("2026-10-22")
            + dt.timedelta(hours=12 * rng.randint(0, 8)),
        }
        rows = list(
            _make_series(
                rng, city, start, 60, country=rng.choice(["Land 0"] * 5 + ["Sudland"])
            )
        )
        if fetch_id % 9 == 0:
            rows[3][
                rng.choice(["city", "country", "latitude", "longitude", "time"])
            ] = None
        for row in rows:
            if row["time"] and rng.random() < 0.6:
                row.update(
                    _make_measures(random.Random(row["time"].isoformat()), row["time"])
                )
            reading_id += 1
            yield from [
                {**row, **fetch_metadata, "reading_id": reading_id}
            ] * rng.choice([1, 1, 1, 2])
    yield reading(
        None,
        None,
        reading_id=reading_id + 1,
        fetch_id=-1,
        fetched_at=parse_datetime("2026-10-01"),
    )
    for row_id, time in enumerate(
        [*PLACEHOLDER_TIMES, GREGORIAN_GAP_DAY], reading_id + 2
    ):
        yield reading(
            time,
            "New",
            reading_id=row_id,
            fetch_id=-2,
            fetched_at=parse_datetime("2026-10-25"),
            wind_speed_10m=50.0,
        )


def _make_summaries() -> list[dict]:
    rows = [
        ("Stuck", "2026-10-02", 10.004, 0.0),
        ("Stuck", "2026-10-03", 10.004, None),
        ("Stuck", "2026-10-04", math.nan, 0.0),
        ("Blank", "2026-10-01", 5.0, math.inf),
        ("Blank", "2026-10-02", math.nan, None),
        ("Moved", "2026-10-02", 1.0, 1.0),
        ("Gone", "2020-01-01", math.nan, 3.0),
    ]
    return [
        dict(
            id=row_id,
            city=city,
            country="Former",
            date=parse_date(day),
            avg_temperature=avg_temp,
            total_precipitation=total_precip,
        )
        for row_id, (city, day, avg_temp, total_precip) in enumerate(rows)
    ]


def _make_locations(rng: random.Random) -> list[dict]:
    locations = [(name, *coords) for name, coords in SITES.items()]
    locations += [
        (LONG_NAME, 1.0, 1.0),
        ("a/b", 2.0, 2.0),
        (" NOWHERE", 99.0, 0.0),
        ("Pole 2", 90.0, 77.0),
    ]
    locations += [
        (f"Chain {i}", 0.0, (359.5 + 0.017 * i) % 360 - 180) for i in range(60)
    ]
    locations += [(f"Same {i}", 10.0, 10.0) for i in range(40)]
    locations += [
        (f"Town {i}", 10 + rng.random() / 4, 10 + rng.random() / 4) for i in range(150)
    ]
    return [
        make_location(location_id, *location)
        for location_id, location in enumerate(locations, 1)
    ]


def _make_runs() -> list[dict]:
    date_range = {
        "start_date": parse_date("2026-10-25"),
        "end_date": parse_date("2026-10-26"),
    }
    return [
        dict(
            run_no=1,
            run_date=parse_date("2026-10-26"),
            mode="scheduled",
            start_date=parse_date("2020-01-01"),
        ),
        dict(run_no=2, run_date=parse_date("2026-10-27"), mode="standalone"),
        dict(run_no=3, run_date=parse_date("2026-10-27"), mode="manual", **date_range),
        dict(run_no=4, run_date=parse_date("2026-10-28"), mode="Scheduled"),
    ]


def _make_responses(rng: random.Random) -> Iterator[dict]:
    valid_body = make_document(without=["city", "country"], day="2026-10-21")
    edge_case_bodies = [
        None,
        "",
        "[1]",
        "{}",
        valid_body[:-9],
        valid_body + " x",
        make_document(latitude="north"),
        make_document(hourly=3),
        make_document(),
    ]
    for i in range(90):
        yield {
            "response_id": i,
            "location_id": rng.randint(1, 20),
            "start_date": parse_date(rng.choice(["2026-10-20", "2026-10-25"])),
            "end_date": parse_date("2026-10-26"),
            "requested_at": parse_datetime("2026-03-29T01:30")
            + dt.timedelta(minutes=5 * rng.randint(0, 30)),
            "status": rng.choice([200] * 8 + [304, 400, 429, None]),
            "elapsed_ms": rng.choice([None, i]),
            "body": rng.choice([valid_body] * 6 + edge_case_bodies),
        }


def _make_landed_files() -> list[dict]:
    times = [f"2026-03-29T0{hour}:00" for hour in (1, 2, 2, 3)]
    invalid_times = [None, "2026-02-30T00:00", "2026-02-03T24:00", "2026-02-03 10:00"]
    bodies = [
        make_document(),
        make_document(temperature_2m=[1, 2, 3, None]),
        make_document(
            city="Ада",
            time=times,
            wind_speed_10m=[0, -1, 60, 61],
            precipitation=[-0.1, -0.05, None, 51],
        ),
        make_document(
            without=["elevation", "cloud_cover"],
            city="",
            pressure_msl=None,
            unknown={"time": 1},
        ),
        make_document(city=LONG_NAME),
        make_document(**dict.fromkeys(["time", *MEASURES], [])),
        *[
            "",
            "null",
            "<html>",
            make_document()[:-1],
            make_document() + "}",
            f"[{make_document()}]",
            make_document() + make_document(),
        ],
        *[
            make_document(city=5),
            make_document(latitude="1"),
            make_document(hourly=[]),
            make_document(cloud_cover=[1, "2", 3, 4]),
        ],
        *[
            make_document(time=[1, 2, 3, 4], without=["city"]),
            make_document(time="now"),
            make_document(precipitation=[True] * 4),
        ],
        *[
            make_document(without=["hourly"]),
            make_document(country=None),
            make_document(without=["wind_speed_10m"], time=[None]),
        ],
        *[make_document(cloud_cover=[]), make_document(time=["x"])],
        *[
            make_document(time=[*times[:3], invalid_time])
            for invalid_time in invalid_times
        ],
    ]
    paths = [f"city {i}.json" for i in range(len(bodies))] + [
        "a.JSON",
        "a.json.tmp",
        "old/a.json",
    ]
    return [
        dict(
            path=path,
            fetch_date=parse_date("2026-10-30") - dt.timedelta(i % 2),
            modified_at=parse_datetime("2026-10-31"),
            body=body,
        )
        for i, (path, body) in enumerate(
            zip(paths, [*bodies, *[make_document(city="Ignored")] * 3])
        )
    ]


def make_snapshot_line(**overrides: str) -> str:
    defaults = "2026-10-21 05:00:00,1.5,80,0.0,3.0,1013,50,Alba,Norland,44,20,,2020-01-01,7,Someday,1,1,False,9,Calm,None"
    return ",".join(
        {**dict(zip(HEADER.split(","), defaults.split(","))), **overrides}.values()
    )


def _make_snapshot_lines() -> list[dict]:
    city_names = [
        " Alba ",
        '"Ada, ""Old"" Town"',
        "a\\b",
        "",
        '""',
        "x" * 100,
        LONG_NAME,
    ]
    latest_lines = [
        *[
            HEADER,
            "",
            make_snapshot_line(temperature_celsius="n/a"),
            make_snapshot_line(),
            make_snapshot_line(hour="8"),
            HEADER,
        ],
        *[make_snapshot_line(city=name) for name in city_names],
        *[make_snapshot_line(city="Short")[:-5], make_snapshot_line(city="Long") + ","],
        make_snapshot_line(
            city="Gaps",
            temperature_celsius="nan",
            wind_speed_kmh="inf",
            wind_category="",
        ),
        make_snapshot_line(city="Spring", time="2026-03-29 02:00:00"),
        make_snapshot_line(city="Once", time="2026-10-20 23:00:00"),
        make_snapshot_line(city="Unit", temperature_celsius="20F"),
        make_snapshot_line(city="Flag", is_daytime="yes"),
        make_snapshot_line(city="Never", time="2026-02-30 00:00:00"),
        make_snapshot_line(city="Wordy", wind_category="w" * 21),
    ]
    lines = [("b.csv", "2026-10-28", line) for line in latest_lines]
    lines += [
        ("a.csv", "2026-10-28", make_snapshot_line(city="Tied")),
        ("c.csv", "2026-10-27", make_snapshot_line(city="Old")),
    ]
    return [
        dict(
            line_id=line_id,
            snapshot=filename,
            modified_at=parse_datetime(modified_at),
            line=line,
        )
        for line_id, (filename, modified_at, line) in enumerate(lines)
    ]


def _make_run_log(rng: random.Random) -> Iterator[dict]:
    for row_id in range(600):
        minutes = 30 * rng.randint(0, 8)
        time = parse_datetime(
            rng.choice(["2026-03-29T00:30", "2026-10-31T22:00"])
        ) + dt.timedelta(minutes=minutes)
        yield {
            "id": row_id,
            "run_id": f"run {min(rng.randint(0, 30), 20)}",
            "step": rng.choice([*RUN_STEPS, "cleanup"]),
            "status": rng.choice(
                ["started", "started", "success", "failed", "failed", "Success"]
            ),
            "created_at": rng.choice(
                [time] * 6 + [None, time + dt.timedelta(seconds=0.6)]
            ),
        }
    yield {"id": 600, "run_id": "other", "step": "cleanup", "status": "failed"}
    for day in (1, 2, 3):
        yield dict(
            id=600 + day,
            run_id="doomed",
            step="extract",
            status="failed",
            created_at=parse_datetime(f"2026-10-0{day}"),
        )
