"""Time-zone-independent arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_timestamp`` all convert through the
session time zone, which shifts timestamps in a daylight saving gap. These functions do not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.functions.columns import as_column

# Inclusive range of daytime hours, i.e. 06:00 to 21:59.
DAYTIME_HOURS = (6, 21)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

MICROS_PER_HOUR = 3_600_000_000
ISO_MINUTE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}\z"


def timestamp_ntz_lit(value: dt.datetime | dt.date) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would interpret a naive datetime in the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime, as stored in audit columns."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def hours_interval(hours: Column | int) -> Column:
    return F.make_dt_interval(hours=F.lit(hours))


def date_of(time: Column | str) -> Column:
    return as_column(time).cast("date")


def is_on_dates(column: str, dates: Collection[dt.date]) -> Column:
    """Check whether a date or timestamp falls on one of ``dates``. The range bounds allow predicate pushdown."""
    if not dates:
        return F.lit(False)
    date = f"CAST(`{column}` AS DATE)"
    literals = [f"DATE'{day.isoformat()}'" for day in sorted(dates)]
    return F.expr(
        f"{date} >= {literals[0]} AND {date} <= {literals[-1]} AND {date} IN ({', '.join(literals)})"
    )


def trunc_to_month(time: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_of(time), "month")


def trunc_to_week(time: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_of(time), "week")


def to_epoch_hour(time: Column | str) -> Column:
    """Convert ``time`` to wall-clock hours since 1970-01-01, rounded down."""
    return F.unix_date(date_of(time)) * 24 + F.hour(time)


def from_epoch_hour(epoch_hour: Column | str) -> Column:
    """Return the start timestamp of an hour produced by :func:`to_epoch_hour`."""
    return timestamp_ntz_lit(dt.date(1970, 1, 1)) + hours_interval(
        as_column(epoch_hour).cast("int")
    )


def to_epoch_micros(time: Column | str) -> Column:
    """Convert ``time`` to wall-clock microseconds since 1970-01-01."""
    time, date = as_column(time), date_of(time)
    # Casting an interval truncates to whole seconds, so scale by 1e6 first to preserve microseconds.
    return F.unix_date(date) * (24 * MICROS_PER_HOUR) + (
        (time - date) * 1_000_000
    ).cast("bigint")


def weekday_name(date: Column | str) -> Column:
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(date))


def is_daytime(time: Column | str) -> Column:
    return F.hour(time).between(*DAYTIME_HOURS)


def parse_minute(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm``, returning null for other formats and for invalid dates or times."""
    return F.when(text.rlike(ISO_MINUTE_PATTERN), text.try_cast("timestamp_ntz"))


def format_minute(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm``."""
    return F.replace(
        F.substring(as_column(time).cast("string"), 1, 16), F.lit(" "), F.lit("T")
    )
