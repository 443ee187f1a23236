"""Holt's linear exponential smoothing of the daily mean temperature."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.operators.daily import daily_means


def smoothed_temperature(
    readings: DataFrame, level_weight: float = 0.25, trend_weight: float = 0.1
) -> DataFrame:
    """Return each daily mean with its smoothed ``level`` and one-step-ahead ``forecast``.

    Window functions cannot express a recurrence, so each city's daily means are collected into a sorted
    array. An Arrow UDF then iterates over the days, vectorised across all cities in a batch.
    """

    @F.arrow_udf("array<struct<forecast: double, level: double>>")
    def smooth(series: pa.Array) -> pa.Array:
        means = series.flatten().to_numpy()
        lengths = series.value_lengths().to_numpy()
        end_offsets = np.cumsum(lengths)
        forecasts = np.zeros_like(means)
        levels = means.copy()
        trends = np.zeros_like(means)
        is_first = np.ones(len(means), bool)
        for step in range(1, lengths.max(initial=0)):
            idx = (end_offsets - lengths)[lengths > step] + step
            forecasts[idx], is_first[idx] = levels[idx - 1] + trends[idx - 1], False
            levels[idx] = (
                level_weight * means[idx] + (1 - level_weight) * forecasts[idx]
            )
            trends[idx] = (
                trend_weight * (levels[idx] - levels[idx - 1])
                + (1 - trend_weight) * trends[idx - 1]
            )
        smoothed = pa.StructArray.from_arrays(
            [pa.array(forecasts, mask=is_first), levels], ["forecast", "level"]
        )
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, end_offsets), pa.int32()), smoothed
        )

    sorted_days = F.sort_array(
        F.collect_list(F.struct("date", "avg_temperature"))
    ).alias("days")
    series_df = (
        daily_means(readings)
        .groupBy("city")
        .agg(sorted_days)
        .withColumn("smoothed", smooth("days.avg_temperature"))
    )
    return series_df.select("city", F.inline(F.arrays_zip("days", "smoothed"))).select(
        "city", "days.*", "smoothed.*"
    )
