"""Analog day search: find earlier days, in any city, with the most similar 24-hour temperature profile.

This is an approximate nearest-neighbour search using multi-level cluster pruning (Chierichetti et al.,
PODS 2007). A random sample of the days in a cell become *leaders*, and each day is assigned to the cell
of its nearest leader. A query instead probes several of its nearest leaders, and is finally compared
with the days in those cells. Because leaders are sampled from the data, cells are roughly balanced
regardless of the distribution, and the cost per query does not grow with the data.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.clock import date_of
from obsflow.functions.numbers import is_finite
from obsflow.operators.arrivals import first_per_key, top_n_per_key
from obsflow.operators.daily import collect_distinct_dates
from obsflow.operators.skew import add_salt
from obsflow.workspace import checkpoint, run_concurrently

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Candidate days and queries share one DataFrame; only queries have a `search` id.
_IS_DAY = "search IS NULL"
_IS_SEARCH = "search IS NOT NULL"


@dataclass(frozen=True)
class AnalogSearchConfig:
    """Tuning parameters for the analog search.

    Each query scans ``probes`` cells of about ``days_per_cell`` days; increasing either improves recall
    at a higher cost. A cell is split among at most about ``max_leaders`` leaders per level, and a task
    holds about ``rows_per_task`` of a cell's rows.
    """

    probes: int = 8
    days_per_cell: int = 400
    max_leaders: int = 512
    rows_per_task: int = 50_000


def build_day_profiles(readings: DataFrame) -> DataFrame:
    """Build a temperature ``profile`` for each city-day that has all 24 on-the-hour temperatures."""
    on_the_hour = F.expr("minute(time) = 0 AND extract(SECOND FROM time) = 0")
    profile = F.expr(
        f"array({', '.join(f'max(IF(hour = {hour}, temperature_2m, NULL))' for hour in range(24))})"
    )
    profiles_df = (
        readings.where(is_finite("temperature_2m") & on_the_hour)
        # Adding zero normalises -0.0 to 0.0, so that equal profiles have the same representation.
        .withColumns(
            {"hour": F.hour("time"), "temperature_2m": F.col("temperature_2m") + 0.0}
        )
        .groupBy("city", date_of("time").alias("date"))
        .agg(profile.alias("profile"))
    )
    return profiles_df.where(~F.exists("profile", F.isnull))


def find_analog_days(
    readings: DataFrame, k: int = 5, search: AnalogSearchConfig = AnalogSearchConfig()
) -> DataFrame:
    """Find ``k`` earlier complete days that are similar to each city's latest complete day.

    Distances are exact. Fewer than ``k`` analogs are returned only if fewer earlier days exist.
    """
    profiles_df = checkpoint(build_day_profiles(readings))
    targets_df, candidates_df = run_concurrently(
        readings.sparkSession,
        lambda: checkpoint(first_per_key(profiles_df, ["city"], [F.desc("date")])),
        # Duplicate profiles cannot be split across cells, and only the earliest k are ever needed.
        lambda: checkpoint(
            top_n_per_key(profiles_df, ["profile"], ["date", "city"], k, "copy").drop(
                "copy"
            )
        ),
    )
    earliest_days, counts_by_date, target_dates = run_concurrently(
        readings.sparkSession,
        lambda: candidates_df.orderBy("date", "city").limit(k).toArrow(),
        lambda: dict(candidates_df.groupBy("date").count().collect()),
        lambda: collect_distinct_dates(targets_df, "date"),
    )
    dates = sorted({*counts_by_date, *target_dates})
    n_days_before = dict(
        zip(
            dates,
            accumulate((counts_by_date.get(date, 0) for date in dates), initial=0),
        )
    )
    cells_df = _assign_periods(
        candidates_df, targets_df, _choose_index_cutoffs(n_days_before, target_dates)
    )
    cells_df = _partition_into_cells(
        cells_df, max(n_days_before.values(), default=0), search
    )

    def search_cell(queries: pa.Table, days: pa.Table) -> pa.Table:
        # Also search the globally earliest days in every cell, so that each query gets enough results.
        return pa.concat_tables(
            [
                _find_nearest_earlier_days(queries, candidates, k)
                for candidates in (days, earliest_days)
            ]
        )

    schema = "search string, analog_city string, analog_date date, distance double"
    matches_df = _apply_per_cell(
        cells_df.where(_IS_SEARCH), cells_df.where(_IS_DAY), search_cell, schema, search
    )
    top_k_df = top_n_per_key(
        matches_df.distinct(),
        ["search"],
        ["distance", "analog_date", "analog_city"],
        k,
        "position",
    )
    return (
        targets_df.withColumn("search", _search_id())
        .join(top_k_df, "search")
        .select("city", "date", "position", "analog_city", "analog_date", "distance")
    )


def _search_id() -> Column:
    """Hash the date and profile into a query id, so that cities with identical latest days share one query."""
    return F.sha1(F.to_json(F.struct("date", "profile")))


def _choose_index_cutoffs(
    n_days_before: dict[dt.date, int], target_dates: list[dt.date]
) -> list[dt.date]:
    """Choose the cutoff dates, each of which gets an index of all days before it.

    In an index of the full history, a city that stopped reporting long ago would find few earlier days
    per cell. It searches a shorter period instead, in which at least a quarter of the days precede its date.
    """
    cutoffs = []
    for date in sorted(target_dates, reverse=True):
        if not cutoffs or 4 * n_days_before[date] < n_days_before[cutoffs[-1]]:
            cutoffs.append(date)
    return cutoffs


def _assign_periods(
    candidates_df: DataFrame, targets_df: DataFrame, cutoffs: list[dt.date]
) -> DataFrame:
    """Assign days to the root ``cell`` of every period containing them, and queries to their shortest eligible period."""
    periods = F.lit(cutoffs).cast("array<date>")
    date = F.col("date")
    days_df = candidates_df.withColumn(
        "period", F.explode(F.filter(periods, lambda cutoff: date < cutoff))
    )
    queries_df = (
        targets_df.select("date", "profile")
        .distinct()
        .withColumns(
            {
                "period": F.array_min(F.filter(periods, lambda cutoff: date <= cutoff)),
                "search": _search_id(),
            }
        )
    )
    # `own_cell` is the cell id used if the day becomes a leader; `gap` is the distance to the current leader.
    initial_cols = {
        "cell": F.xxhash64("period"),
        "own_cell": F.xxhash64("period", "city", "date"),
        "gap": F.lit(0.0),
    }
    return (
        days_df.unionByName(queries_df, allowMissingColumns=True)
        .withColumns(initial_cols)
        .drop("period")
    )


def _partition_into_cells(
    df: DataFrame, n_days: int, search: AnalogSearchConfig
) -> DataFrame:
    """Split the cells over one or more levels until each holds about ``days_per_cell`` days."""
    n_days = max(n_days, search.days_per_cell)
    n_cells = n_days / search.days_per_cell
    n_levels = max(1, math.ceil(math.log(n_cells, search.max_leaders)))

    def assign_cells(members: pa.Table, leaders: pa.Table) -> pa.Table:
        return _assign_to_nearest_leaders(
            members.drop_columns("salt"), leaders, search.probes
        )

    for level in range(1, n_levels + 1):
        # Sampling by hash keeps each level's leaders in the next level's sample, so every cell has a leader.
        sample_fraction = n_cells ** (level / n_levels) / n_days
        leaders_df = df.where(_IS_DAY).where(
            F.abs(F.col("own_cell") / 2.0**63) < sample_fraction
        )
        assigned_df = checkpoint(
            _apply_per_cell(
                df, leaders_df, assign_cells, df.schema.toNullable().toDDL(), search
            )
        )
        probes_df = top_n_per_key(
            assigned_df.where(_IS_SEARCH),
            ["search"],
            ["gap", "cell"],
            search.probes,
            "probe",
        )
        df = (
            assigned_df
            if level == 1
            else assigned_df.where(_IS_DAY).unionByName(probes_df.drop("probe"))
        )
    return df


def _apply_per_cell(
    df: DataFrame,
    shared_df: DataFrame,
    func: Callable,
    schema: str,
    search: AnalogSearchConfig,
) -> DataFrame:
    """Salt each cell into bounded groups and apply ``func`` to each, along with all the cell's ``shared_df`` rows."""
    df, shared_df = add_salt(df, shared_df, ["cell"], search.rows_per_task)
    # Both sides share the same lineage, so alias the columns to avoid ambiguous references.
    shared_df = shared_df.select(
        *[F.col(name).alias(name) for name in shared_df.columns]
    )
    return (
        df.groupBy("cell", "salt")
        .cogroup(shared_df.groupBy("cell", "salt"))
        .applyInArrow(func, schema)
    )


def _to_profile_matrix(table: pa.Table) -> np.ndarray:
    return table["profile"].combine_chunks().flatten().to_numpy().reshape(-1, 24)


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, k: int, only_earlier: bool = False
) -> tuple[np.ndarray, ...]:
    """Return query indices, candidate indices and distances for each query's ``k`` nearest candidates."""
    query_vectors = _to_profile_matrix(queries)
    candidate_vectors = _to_profile_matrix(candidates)
    query_dates = queries["date"].to_numpy()
    candidate_dates = candidates["date"].to_numpy()
    k = min(k, len(candidate_vectors))
    half_sq_norms = (candidate_vectors**2).sum(axis=1) / 2
    neighbours = np.empty((len(query_vectors), k), dtype=np.int64)
    for start in range(0, len(query_vectors) if k else 0, 1024):
        chunk = slice(start, start + 1024)
        # The score equals half the squared distance, up to a per-query constant.
        scores = half_sq_norms - query_vectors[chunk] @ candidate_vectors.T
        if only_earlier:
            scores[candidate_dates >= query_dates[chunk, None]] = np.inf
        neighbours[chunk] = np.argpartition(scores, k - 1, axis=1)[:, :k]
    query_idx = np.repeat(np.arange(len(query_vectors)), k)
    candidate_idx = neighbours.ravel()
    if only_earlier:
        is_earlier = candidate_dates[candidate_idx] < query_dates[query_idx]
        query_idx = query_idx[is_earlier]
        candidate_idx = candidate_idx[is_earlier]
    return (
        query_idx,
        candidate_idx,
        np.linalg.norm(
            query_vectors[query_idx] - candidate_vectors[candidate_idx], axis=1
        ),
    )


def _assign_to_nearest_leaders(
    members: pa.Table, leaders: pa.Table, probes: int
) -> pa.Table:
    """Assign each day to its nearest leader's cell, and each query to the cells of its ``probes`` nearest leaders."""
    if not leaders.num_rows:
        return members
    assigned = []
    for mask, k in (
        (members["search"].is_null(), 1),
        (members["search"].is_valid(), probes),
    ):
        rows = members.filter(mask)
        row_idx, leader_idx, distances = _find_nearest_neighbours(rows, leaders, k)
        rows = rows.take(row_idx).drop_columns(["cell", "gap"])
        assigned.append(
            rows.append_column(
                "cell", leaders["own_cell"].take(leader_idx)
            ).append_column("gap", [distances])
        )
    return pa.concat_tables(assigned)


def _find_nearest_earlier_days(queries: pa.Table, days: pa.Table, k: int) -> pa.Table:
    query_idx, day_idx, distances = _find_nearest_neighbours(
        queries, days, k, only_earlier=True
    )
    columns = [
        queries["search"].take(query_idx),
        days["city"].take(day_idx),
        days["date"].take(day_idx),
        distances,
    ]
    return pa.table(columns, names=["search", "analog_city", "analog_date", "distance"])
