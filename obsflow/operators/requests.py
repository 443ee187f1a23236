"""Plan API requests by location and date range."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from obsflow.functions.columns import alias_columns
from obsflow.operators.ranking import with_global_row_number
from obsflow.operators.series import with_streak_id
from obsflow.schemas import MEASURES, REQUEST_ZONE, RUN_COLUMNS

# Days between the end of a run's trailing window and its run date. Other modes supply explicit dates.
WINDOW_LAGS = {"scheduled": 0, "standalone": 1}
WINDOW_DAYS = 7

# Maximum number of runs to send to every task as one small array literal.
MAX_INLINE_RUNS = 1000


def build_single_run(
    spark: SparkSession,
    run_date: dt.date,
    mode: str = "scheduled",
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
) -> DataFrame:
    values = {
        "run_no": 1,
        "run_date": run_date,
        "mode": mode,
        "start_date": start_date,
        "end_date": end_date,
    }
    columns = {
        name: F.lit(values[name]).cast(dtype) for name, dtype in RUN_COLUMNS.items()
    }
    return spark.range(1, numPartitions=1).select(*alias_columns(columns))


def run_windows(runs: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Return each run's inclusive start and end dates as ISO strings."""
    lag = F.coalesce(
        *[F.when(F.col("mode") == mode, lag) for mode, lag in WINDOW_LAGS.items()]
    )
    window_end = F.date_sub("run_date", lag)
    return runs.select(
        "run_no",
        "run_date",
        F.coalesce(F.date_sub(window_end, days - 1), "start_date")
        .cast("string")
        .alias("start_date"),
        F.coalesce(window_end, "end_date").cast("string").alias("end_date"),
    )


def covering_windows(
    requested_dates: DataFrame,
    series_col: str,
    *aggregates: Column,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Split each streak of consecutive requested dates into windows of length ``days``; the last may be shorter."""
    day_offset = F.datediff(
        "date", F.min("date").over(Window.partitionBy(series_col, "spell"))
    )
    return (
        with_streak_id(requested_dates, series_col)
        .withColumn("window", F.floor(day_offset / days))
        .groupBy(series_col, "spell", "window")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            *aggregates,
        )
        .drop("spell", "window")
    )


def plan_requests(
    runs: DataFrame,
    locations: DataFrame,
    measures: Sequence[str] = MEASURES,
    timezone: str = REQUEST_ZONE,
    inline_runs: int = MAX_INLINE_RUNS,
) -> DataFrame:
    """Build one request per run and location, with all its query parameters.

    Up to ``inline_runs`` runs are inlined as a literal and exploded per location without a shuffle.
    Above that, the runs are numbered, and each location is replicated per row number and joined on it.
    """
    windows = run_windows(runs)
    request_locations = locations.select(
        "location_id", F.col("name").alias("city"), "country", "latitude", "longitude"
    )
    # Fetch at most one row beyond the limit, which is enough to tell whether all runs can be inlined.
    json_rows = [
        json_row
        for (json_row,) in windows.select(F.to_json(F.struct("*"))).take(
            inline_runs + 1
        )
    ]
    if len(json_rows) <= inline_runs:
        requests = request_locations.select(
            "*",
            F.inline(
                F.from_json(
                    F.lit(f"[{','.join(json_rows)}]"), ArrayType(windows.schema)
                )
            ),
        )
    else:
        row_numbers = F.explode(F.sequence(F.lit(1), F.lit(windows.count())))
        numbered_windows = with_global_row_number(windows, ["run_no"], "number")
        requests = (
            request_locations.withColumn("number", row_numbers)
            .join(numbered_windows, "number")
            .drop("number")
        )
    return requests.withColumns(
        {"hourly": F.lit(",".join(measures)), "timezone": F.lit(timezone)}
    )
