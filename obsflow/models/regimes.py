"""Weather regimes: a single hidden Markov model over the full hourly sequences of all cities.

The model is fitted by expectation-maximisation (Baum-Welch). Readings are first aggregated to one row
per hour, so a city's sequence length is bounded by its time range, however often it was fetched. Each
task splits its sequences into week-long chunks and vectorises across them. Each chunk is reduced to a
transfer matrix, and a city's matrices are chained, so every hour is conditioned on the full sequence
and chunking does not affect the result. In each iteration, tasks emit only a few dozen expected counts
for Spark to sum.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.analysis.plausibility import PHYSICAL_LIMITS
from obsflow.functions.clock import to_epoch_hour, from_epoch_hour, trunc_to_week
from obsflow.operators.skew import repartition_by_size
from obsflow.sources.literals import create_local_df
from obsflow.workspace import checkpoint

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

# The measures used as features, each with an invertible transform to a scale where 0 is normal and 1 is
# clearly worse weather. Temperature is excluded because it would cluster hours by climate and season.
FEATURE_TRANSFORMS = {
    "cloud_cover": lambda percent: (percent - 50) / 30,
    "precipitation": lambda mm: np.log1p(3 * mm),
    "relative_humidity_2m": lambda percent: (percent - 70) / 15,
    "wind_speed_10m": lambda kmh: (kmh - 14) / 10,
    "pressure_msl": lambda hpa: (1013 - hpa) / 8,
}

_CHUNK_HOURS = 168
_CHUNKS_PER_BATCH = 1000
# Variance floor, in squared feature units. Without it, dry hours would collapse the variance to zero.
_MIN_VARIANCE = 0.05


@dataclass(frozen=True)
class RegimeModel:
    """Per-regime parameters: hourly transition probabilities, a Gaussian per feature, and raw measure means."""

    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    typical: np.ndarray
    converged: bool = False

    @property
    def shares(self) -> np.ndarray:
        """The stationary distribution over regimes, also used as the initial state distribution."""
        n_regimes = len(self.transitions)
        return np.linalg.solve(
            (np.eye(n_regimes) - self.transitions + 1).T, np.ones(n_regimes)
        )


def describe_regimes(spark: SparkSession, model: RegimeModel) -> DataFrame:
    """Return each regime's mean measures, its expected duration in hours, and whether the fit ``converged``."""
    summary = np.column_stack([model.typical, 1 / (1 - np.diag(model.transitions))])
    rows = [
        (regime, *row, model.converged)
        for regime, row in enumerate(
            np.where(np.isnan(summary), None, summary).tolist()
        )
    ]
    measures_ddl = ", ".join(
        f"{name} double" for name in (*FEATURE_TRANSFORMS, "typical_hours")
    )
    return create_local_df(
        spark, rows, f"regime int, {measures_ddl}, converged boolean"
    )


def transition_probabilities(spark: SparkSession, model: RegimeModel) -> DataFrame:
    """Return the one-hour transition probability for each pair of regimes."""
    rows = [
        (*pair, float(probability))
        for pair, probability in np.ndenumerate(model.transitions)
    ]
    return create_local_df(
        spark, rows, "regime int, next_regime int, probability double"
    )


def build_city_sequences(readings: DataFrame) -> DataFrame:
    """Build each city's sorted array of hourly means. Only physically impossible values are treated as missing."""
    measures = [
        F.avg(F.when(F.col(name).between(*PHYSICAL_LIMITS[name]), F.col(name))).alias(
            name
        )
        for name in FEATURE_TRANSFORMS
    ]
    n_rows = readings.count()
    keyed_df = readings.select(
        "city",
        trunc_to_week("time").alias("week"),
        to_epoch_hour("time").alias("hour"),
        *FEATURE_TRANSFORMS,
    )
    hourly_df = (
        repartition_by_size(keyed_df, ["city", "week"], n_rows)
        .groupBy("city", "week", "hour")
        .agg(*measures)
    )
    by_city_df = repartition_by_size(hourly_df.drop("week"), ["city"], n_rows)
    return checkpoint(
        by_city_df.groupBy("city").agg(
            F.sort_array(F.collect_list(F.struct("hour", *FEATURE_TRANSFORMS))).alias(
                "hours"
            )
        )
    )


def fit_regime_model(
    sequences: DataFrame,
    count: int = 4,
    max_iterations: int = 50,
    tolerance: float = 0.005,
) -> RegimeModel:
    """Fit ``count`` regimes, with initial means evenly spaced from the data's good weather to its bad.

    The fit converges once the log-likelihood per hour improves by less than ``tolerance``. If
    ``max_iterations`` is reached first, the model has ``converged=False`` and a warning is logged.
    """
    zeros = np.zeros((1, len(FEATURE_TRANSFORMS)))
    stats = _compute_expected_counts(
        sequences, RegimeModel(np.ones((1, 1)), zeros, zeros + 1, zeros)
    )
    pooled_model = (
        _reestimate_parameters(stats, 1)
        if stats
        else RegimeModel(np.ones((1, 1)), zeros, zeros + 1, zeros + np.nan)
    )
    model = RegimeModel(
        transitions=0.9 * np.eye(count) + 0.1 / count,
        means=pooled_model.means
        + np.linspace(-1.0, 1.5, count)[:, None] * np.sqrt(pooled_model.variances),
        variances=pooled_model.variances.repeat(count, axis=0),
        typical=pooled_model.typical.repeat(count, axis=0),
    )
    if not stats:
        return model
    prev_log_likelihood = -np.inf
    for _ in range(max_iterations):
        stats = _compute_expected_counts(sequences, model)
        model = _reestimate_parameters(stats, count)
        log_likelihood = stats["log_likelihood"][0] / stats["hours"][0]
        if log_likelihood - prev_log_likelihood < tolerance:
            return replace(model, converged=True)
        prev_log_likelihood = log_likelihood
    logger.warning("the regimes had not converged after %d iterations", max_iterations)
    return model


def label_hours(sequences: DataFrame, model: RegimeModel) -> DataFrame:
    """Label each hour with its most likely ``regime`` and posterior probability, given the city's full sequence."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            city_idx, hour, measures = _unpack_batch(batch)
            posteriors = _forward_backward(
                city_idx, hour, _compute_features(measures), model
            )[0]
            columns = [
                batch["city"].take(city_idx),
                hour,
                posteriors.argmax(axis=1).astype("int32"),
                posteriors.max(axis=1),
            ]
            yield pa.record_batch(
                columns, names=["city", "hour", "regime", "probability"]
            )

    labelled_df = sequences.mapInArrow(
        label_batches, "city string, hour int, regime int, probability double"
    )
    return labelled_df.select(
        "city", from_epoch_hour("hour").alias("time"), "regime", "probability"
    )


def _compute_expected_counts(
    sequences: DataFrame, model: RegimeModel
) -> dict[str, np.ndarray]:
    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            city_idx, hour, measures = _unpack_batch(batch)
            features = _compute_features(measures)
            posteriors, transition_counts, log_likelihood = _forward_backward(
                city_idx, hour, features, model
            )
            stats = {
                "moves": transition_counts,
                "seen": posteriors.T @ ~np.isnan(features),
                "sums": posteriors.T @ np.nan_to_num(features),
                "squares": posteriors.T @ np.nan_to_num(features) ** 2,
                "measures": posteriors.T @ np.nan_to_num(measures),
                "log_likelihood": log_likelihood,
                "hours": float(len(hour)),
            }
            yield pa.record_batch(
                [list(stats), [np.ravel(value) for value in stats.values()]],
                ["name", "values"],
            )

    partials_df = sequences.select("hours").mapInArrow(
        compute_partial_stats, "name string, values array<double>"
    )
    totals_df = (
        partials_df.select("name", F.posexplode("values"))
        .groupBy("name", "pos")
        .sum("col")
    )
    totals = {}
    for name, _, value in sorted(totals_df.collect()):
        totals.setdefault(name, []).append(value)
    return {name: np.array(values) for name, values in totals.items()}


def _reestimate_parameters(stats: dict[str, np.ndarray], count: int) -> RegimeModel:
    """Run the M-step. A small pseudocount keeps every regime and transition probability above zero."""
    names = "moves", "seen", "sums", "squares", "measures"
    transition_counts, obs_counts, sums, squares, measure_sums = (
        stats[name].reshape(count, -1) for name in names
    )
    weight = np.maximum(obs_counts, 1e-9)
    variances = np.maximum(squares / weight - (sums / weight) ** 2, _MIN_VARIANCE)
    return RegimeModel(
        _normalise(transition_counts + 0.1),
        sums / weight,
        variances,
        np.where(obs_counts > 1e-9, measure_sums / weight, np.nan),
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``_CHUNKS_PER_BATCH`` chunks each, without splitting a city."""
    for batch in filter(len, batches):
        city_idx, hour, _ = _unpack_batch(batch)
        first_chunk_ids = _assign_chunk_ids(city_idx, hour)[
            np.flatnonzero(np.diff(city_idx, prepend=-1))
        ]
        split_points = np.flatnonzero(np.diff(first_chunk_ids // _CHUNKS_PER_BATCH)) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *split_points, len(batch)])
        )


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a batch into per-hour arrays: city row index, epoch hour, and measures (NaN where missing)."""
    hours = batch["hours"].flatten()
    city_idx = np.repeat(
        np.arange(len(batch)), batch["hours"].value_lengths().to_numpy()
    )
    measures = np.column_stack(
        [
            hours.field(name).to_numpy(zero_copy_only=False)
            for name in FEATURE_TRANSFORMS
        ]
    )
    return city_idx, hours.field("hour").to_numpy(), measures


def _compute_features(measures: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            transform(values)
            for transform, values in zip(FEATURE_TRANSFORMS.values(), measures.T)
        ]
    )


def _assign_chunk_ids(city_idx: np.ndarray, hour: np.ndarray) -> np.ndarray:
    """Return the zero-based chunk id of each hour."""
    return (
        np.cumsum(
            (np.diff(city_idx, prepend=-1) != 0)
            | (np.diff(hour // _CHUNK_HOURS, prepend=0) != 0)
        )
        - 1
    )


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _forward_backward(
    city_idx: np.ndarray, hour: np.ndarray, features: np.ndarray, model: RegimeModel
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the given hours' regime posteriors, the expected transition counts into them, and the log-likelihood."""
    is_present = ~np.isnan(features)
    values = np.nan_to_num(features)
    constants = model.means**2 / model.variances + np.log(2 * np.pi * model.variances)
    log_emissions = values @ (model.means / model.variances).T
    log_emissions -= (
        values**2 @ (1 / model.variances).T + is_present @ constants.T
    ) / 2
    log_scales = log_emissions.max(axis=1, keepdims=True)

    step = hour % _CHUNK_HOURS
    chunk_ids = _assign_chunk_ids(city_idx, hour)
    emissions = np.ones((_CHUNK_HOURS, chunk_ids[-1] + 1, len(model.transitions)))
    emissions[step, chunk_ids] = np.exp(log_emissions - log_scales)
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))

    # Index n holds the message just before the chunk's hour n; the last index holds the one after its final hour.
    forward, backward = np.empty((2, _CHUNK_HOURS + 1, *emissions.shape[1:]))
    forward[0], backward[-1] = _propagate_boundary_messages(
        city_idx[chunk_starts], hour[chunk_starts] // _CHUNK_HOURS, emissions, model
    )
    for t_fwd, t_bwd in zip(range(_CHUNK_HOURS), reversed(range(_CHUNK_HOURS))):
        forward[t_fwd + 1] = _normalise(
            forward[t_fwd] @ model.transitions * emissions[t_fwd]
        )
        backward[t_bwd] = _normalise(
            emissions[t_bwd] * backward[t_bwd + 1] @ model.transitions.T
        )

    prev_alpha = forward[step, chunk_ids]
    emission = emissions[step, chunk_ids]
    beta = backward[step + 1, chunk_ids]
    joint = prev_alpha @ model.transitions * emission
    normaliser = (joint * beta).sum(axis=1, keepdims=True)
    transition_counts = (
        prev_alpha.T @ (emission * beta / normaliser) * model.transitions
    )
    return (
        joint * beta / normaliser,
        transition_counts,
        float(np.log(joint.sum(axis=1)).sum() + log_scales.sum()),
    )


def _propagate_boundary_messages(
    city_idx: np.ndarray, week: np.ndarray, emissions: np.ndarray, model: RegimeModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward message at the start of each chunk and the backward message at its end."""
    n_regimes = len(model.transitions)
    transfers = np.tile(np.eye(n_regimes), (len(city_idx), 1, 1))
    for emission in emissions:
        transfers = (transfers.reshape(-1, n_regimes) @ model.transitions).reshape(
            transfers.shape
        ) * emission[:, None]
        transfers /= transfers.sum(axis=(1, 2), keepdims=True)

    # Gap transition matrices cover the weeks without readings between a chunk and the previous one.
    chunk_rank = np.arange(len(city_idx)) - np.searchsorted(city_idx, city_idx)
    gaps, inverse = np.unique(
        np.where(chunk_rank > 0, np.diff(week, prepend=0) - 1, 0), return_inverse=True
    )
    gap_transitions = np.stack(
        [
            np.linalg.matrix_power(model.transitions, int(gap) * _CHUNK_HOURS)
            for gap in gaps
        ]
    )[inverse]

    forward = np.tile(model.shares, (len(city_idx), 1))
    backward = np.ones((len(city_idx), n_regimes))
    chunks_by_rank = [
        np.flatnonzero(chunk_rank == rank) for rank in range(1, chunk_rank.max() + 1)
    ]
    for idx in chunks_by_rank:
        forward[idx] = _normalise(
            np.einsum(
                "pi,pij->pj",
                forward[idx - 1],
                transfers[idx - 1] @ gap_transitions[idx],
            )
        )
    for idx in reversed(chunks_by_rank):
        backward[idx - 1] = _normalise(
            np.einsum(
                "pij,pj->pi", gap_transitions[idx] @ transfers[idx], backward[idx]
            )
        )
    return forward, backward
