"""Operational metrics for fetches, loads and pipeline runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.clock import (
    MICROS_PER_HOUR,
    to_epoch_micros,
    date_of,
    hours_interval,
)
from obsflow.functions.columns import first_matching_label, sum_columns
from obsflow.operators.requests import covering_windows
from obsflow.operators.series import block_window, split_into_time_blocks
from obsflow.operators.validation import with_rejection
from obsflow.schemas import READING_KEY, RUN_STEPS
from obsflow.sources.service import OUTCOMES

# Deduplication key for run log events.
EVENT_KEY = ("run_id", "step", "status", "created_at")


def fetch_outcomes(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the requested locations for each run, in total and by outcome."""
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    per_run = responses.groupBy("run_no").agg(F.count("*").alias("asked"), *counts)
    return runs.select("run_no").join(per_run, "run_no", "left").fillna(0)


def build_retry_plan(responses: DataFrame) -> DataFrame:
    """Build retry windows for dates that had a transient failure and no successful request.

    Runs overlap, so most failures leave no gap. Client errors (a 4xx status other than 408 or 429)
    are excluded because a retry would fail again.
    """
    is_non_retryable = F.col("status").between(400, 499) & ~F.col("status").isin(
        408, 429
    )
    start_date = F.to_date("start_date")
    end_date = F.to_date("end_date")
    days = (
        responses.where((start_date <= end_date) & ~is_non_retryable.eqNullSafe(True))
        .select(
            "location_id",
            "outcome",
            F.explode(F.sequence(start_date, end_date)).alias("date"),
        )
        .groupBy("location_id", "date")
        .agg(
            F.count("*").alias("requests"),
            F.bool_or(F.col("outcome") == "succeeded").alias("is_fetched"),
        )
    )
    return covering_windows(
        days.where("NOT is_fetched"),
        "location_id",
        F.max("requests").alias("failed_attempts"),
    )


def fetch_health(responses: DataFrame, duration: str = "15 minutes") -> DataFrame:
    """Aggregate service timeouts, errors and response times per window. Supports streaming input."""
    windows = responses.groupBy(F.window("requested_at", duration)).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("status").isNull()).alias("timeouts"),
        F.count_if(F.col("status") >= 400).alias("http_errors"),
        F.count_if(F.col("status") == 429).alias("rate_limited"),
        F.avg("elapsed_ms").alias("avg_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )
    return windows.select(
        F.col("window.start").alias("window_start"), *windows.columns[1:]
    )


def load_metrics(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Count rejected, already stored, inserted and duplicate rows per fetch date.

    A new key counts as inserted on its first fetch date, so no row-level deduplication is needed.
    Both tables are reduced to a bitmask of hours per city and date before the shuffle.
    """
    # The 24 timestamps of a date with the same offset past the hour share a bitmask.
    time_parts = {
        "date": date_of("time"),
        "past": to_epoch_micros("time") % MICROS_PER_HOUR,
        "hour": F.hour("time"),
    }
    mask_key = ["city", "date", "past"]
    hour_mask = F.bit_or(F.expr("shiftleft(1, hour)"))
    stored_masks = (
        stored.withColumns(time_parts).groupBy(*mask_key).agg(hour_mask.alias("stored"))
    )

    hourly_counts = F.expr(
        f"array({', '.join(f'count_if(hour = {hour})' for hour in range(24))})"
    )
    fetched_masks = (
        with_rejection(fetched)
        .withColumns(
            {
                name: F.when(F.col("reason").isNull(), F.col(name))
                for name in READING_KEY
            }
        )
        .withColumns(time_parts)
        .groupBy(*mask_key, date_of("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("rows"),
            hour_mask.alias("hours"),
            hourly_counts.alias("copies"),
        )
    )
    already_stored_sql = " + ".join(
        f"copies[{hour}] * getbit(stored, {hour})" for hour in range(24)
    )
    prior_days_window = (
        Window.partitionBy(*mask_key)
        .orderBy("fetch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_counts = (
        fetched_masks.join(stored_masks, mask_key, "left")
        .withColumn("earlier", F.bit_or("hours").over(prior_days_window))
        .fillna(0, ["hours", "stored", "earlier"])
        .groupBy("fetch_date")
        .agg(
            F.sum("rows").alias("received"),
            F.expr("sum(IF(city IS NULL, rows, 0))").alias("rejected"),
            F.expr(f"sum({already_stored_sql})").alias("already_stored"),
            F.expr("sum(bit_count(hours & ~stored & ~earlier))").alias("inserted"),
        )
    )
    return daily_counts.withColumn(
        "repeated", F.expr("received - rejected - already_stored - inserted")
    )


def find_restart_points(log: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Return each run's final state and the first step that has not succeeded."""
    events = log.select(*EVENT_KEY).distinct()

    def count_outcomes(step: str) -> Column:
        counts = [
            F.count_if((F.col("step") == step) & (F.col("status") == s)).alias(s)
            for s in ("success", "failed")
        ]
        return F.struct(F.lit(step).alias("step"), *counts).alias(step)

    steps = [F.col(step) for step in RUN_STEPS]
    pending = F.coalesce(*[F.when(step.success == 0, step) for step in steps])
    state = first_matching_label(
        {"complete": pending.isNull(), "gave_up": pending.failed >= max_attempts},
        "stopped",
    )
    return (
        events.groupBy("run_id")
        .agg(*map(count_outcomes, RUN_STEPS))
        .select(
            "run_id",
            state.alias("state"),
            pending.step.alias("resume_step"),
            sum_columns((step.success > 0).cast("int") for step in steps).alias(
                "steps_done"
            ),
            sum_columns(step.failed for step in steps).alias("failures"),
        )
    )


def step_metrics(log: DataFrame) -> DataFrame:
    """Count attempts, successes, failures and affected rows per date and step.

    Events without a timestamp are reported under a null date.
    """
    events = log.groupBy(*EVENT_KEY).agg(F.max("rows_affected").alias("rows"))
    status = F.col("status")
    return events.groupBy(date_of("created_at").alias("date"), "step").agg(
        F.count_if(status == "started").alias("attempts"),
        F.count_if(status == "success").alias("successes"),
        F.count_if(status == "failed").alias("failures"),
        F.zeroifnull(F.sum(F.when(status == "success", F.col("rows")))).alias(
            "rows_affected"
        ),
    )


def step_events(log: DataFrame) -> DataFrame:
    """Return deduplicated start and end events, dropping those with a null key column."""
    return (
        log.where(F.col("status").isin("started", "success", "failed"))
        .select(*EVENT_KEY)
        .dropna()
        .distinct()
    )


def step_attempts(events: DataFrame, timeout_hours: int = 1) -> DataFrame:
    """Match each start from :func:`step_events` to the step's next end event within ``timeout_hours``."""
    step_key = ("run_id", "step")
    blocks = split_into_time_blocks(
        events.withColumnRenamed("created_at", "time"),
        hours_ahead=timeout_hours,
        series=step_key,
    )
    # In descending order, the next end event is a running minimum. "failed" sorts first, so it wins ties.
    descending_window = block_window(step_key).orderBy(F.desc("micros"))
    next_end = F.min(
        F.when(F.col("status") != "started", F.struct("time", "status"))
    ).over(descending_window)
    elapsed = F.col("end.time") - F.col("time")
    return (
        blocks.withColumn("end", next_end)
        .where("is_own AND status = 'started'")
        .withColumn(
            "end", F.when(elapsed <= hours_interval(timeout_hours), F.col("end"))
        )
        .select(
            "run_id",
            "step",
            F.col("time").alias("started_at"),
            F.col("end.time").alias("ended_at"),
            elapsed.cast("bigint").alias("seconds"),
            F.coalesce("end.status", F.lit("unfinished")).alias("outcome"),
        )
    )
