"""Convert reading timestamps from local wall-clock time to UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.clock import MICROS_PER_HOUR, to_epoch_micros
from obsflow.functions.columns import first_matching_label
from obsflow.schemas import REQUEST_ZONE


def with_utc_time(readings: DataFrame, time_zone: str = REQUEST_ZONE) -> DataFrame:
    """Add ``utc_time`` and ``kind``: ``normal``, ``ambiguous`` (uses the earlier instant) or ``skipped`` (null time).

    The only candidate UTC offsets are those in effect one day before and one day after. They differ
    only around a transition such as DST, and only then is each validated against the time zone.
    """
    local_micros = F.col("_wall")
    micros_per_day = 24 * MICROS_PER_HOUR

    def get_utc_offset(epoch_micros: Column) -> Column:
        return (
            F.unix_micros(
                F.from_utc_timestamp(F.timestamp_micros(epoch_micros), time_zone)
            )
            - epoch_micros
        )

    def is_valid(offset: Column) -> Column:
        return get_utc_offset(local_micros - offset) == offset

    old_offset = F.col("_old")
    new_offset = F.col("_new")
    offset = F.when((old_offset == new_offset) | is_valid(old_offset), old_offset).when(
        is_valid(new_offset), new_offset
    )
    kind = first_matching_label(
        {
            "normal": (old_offset == new_offset)
            | (is_valid(old_offset) != is_valid(new_offset)),
            "ambiguous": is_valid(old_offset),
        },
        "skipped",
    )
    utc_time = F.col("time") - offset * F.expr("INTERVAL '0.000001' SECOND")
    return (
        readings.withColumn("_wall", to_epoch_micros("time"))
        .withColumns(
            {
                "_old": get_utc_offset(local_micros - micros_per_day),
                "_new": get_utc_offset(local_micros + micros_per_day),
            }
        )
        .select(*readings.columns, utc_time.alias("utc_time"), kind.alias("kind"))
    )
