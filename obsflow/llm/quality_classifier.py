"""Document quality classifier trained with positive-unlabelled (PU) learning, without negative examples.

An unlabelled document is high quality with some probability, the class *prior*. The risk on negatives
can therefore be estimated without negative labels: it is the negative-class loss on the unlabelled data
minus ``prior`` times the same loss on the trusted (positive) data. Training minimises the resulting
unbiased risk while keeping this term non-negative, since a flexible model would otherwise drive it
below zero (nnPU; Kiryo, Niu, du Plessis and Sugiyama, NeurIPS 2017). The prior comes from best-bin
estimation (Garg et al., NeurIPS 2021).

Only the trusted documents are sampled. The unlabelled set is the full corpus: each pass averages the
features within a few thousand histogram bins (*cells*) of documents that the current model treats
similarly, then runs gradient descent on the risk over those bins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.columns import alias_columns
from obsflow.llm.documents import pack_columns, unpack_columns
from obsflow.llm.staging import staged
from obsflow.llm.statistics import (
    FEATURES,
    sample_features,
    compute_features,
    text_counts,
)

SAMPLE_ROWS = 20_000
DEFAULT_SCORE_THRESHOLD = 0.3

# Model inputs measure how far each feature is below (-1) or above (+1) these quantiles of the trusted documents.
_QUANTILES = (0.002, 0.05, 0.95, 0.998)
_SIDES = (-1, -1, 1, 1)
_STEPS = 400
_LEARNING_RATE = 0.1
_SHRINKAGE = 0.25
_RISK_PASSES = 2
_LOGIT_EDGES = np.arange(-8, 8, 0.25)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over saturating ramp functions, four per text feature."""

    knots: np.ndarray  # feature value at which each ramp activates
    slopes: np.ndarray
    weights: np.ndarray  # one per ramp, followed by the bias
    prior: float = 0.5

    def score(self, counts: Column) -> Column:
        """Return the probability that a text with these counts is high quality. Text with no words scores 0."""
        values = F.array(*compute_features(counts).values())
        ramp_inputs = F.flatten(
            F.transform(values, lambda value: F.array_repeat(value, len(_SIDES)))
        )
        knots, slopes, weights = (
            F.lit(array.ravel()) for array in (self.knots, self.slopes, self.weights)
        )
        terms = F.transform(
            ramp_inputs,
            lambda x, i: weights[i]
            * F.tanh(F.greatest((x - knots[i]) * slopes[i], F.lit(0))),
        )
        logit = F.aggregate(
            terms, F.lit(float(self.weights[-1])), lambda acc, term: acc + term
        )
        return F.when(counts["n_words"] > 0, 1 / (1 + F.exp(-logit))).otherwise(0.0)


class _CorpusHistogram(NamedTuple):
    """Mean model inputs and document count for each histogram bin of the corpus."""

    inputs: np.ndarray
    sizes: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    trusted_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Fit a model using all ``docs`` as unlabelled data and those with a ``doc_id`` in ``trusted_df`` as positives.

    At most ``sample_rows`` trusted documents are used, with 16 features each. Texts with no words are
    excluded from training. Null and duplicate ids in ``trusted_df`` have no effect. With fewer than two
    trusted texts, training is skipped and the model scores any text containing a word as 0.5.
    """
    counts_df = staged(
        docs.select("doc_id", text_counts("text").alias("counts"))
    ).where("counts.n_words > 0")
    sample = sample_features(
        staged(counts_df.join(trusted_df.select("doc_id"), "doc_id", "left_semi")),
        sample_rows,
        seed,
    )
    shape = len(FEATURES), len(_SIDES)
    model = QualityModel(np.zeros(shape), np.zeros(shape), np.zeros(np.prod(shape) + 1))
    if len(sample) < 2:
        return model

    features_df = counts_df.select(*alias_columns(compute_features(F.col("counts"))))
    scales = (
        3 * sample.std(axis=0)
        + _round_for_determinism(features_df.agg(*map(F.stddev_pop, FEATURES)).first())
        / 10
        + 1e-3
    )
    model = replace(
        model,
        knots=np.quantile(sample, _QUANTILES, axis=0).T,
        slopes=np.array(_SIDES) / scales[:, None],
    )
    positive = _build_design_matrix(sample, model.knots, model.slopes)

    # Train a ranking model on half of the positives and hold out the other half to estimate the prior.
    model = _optimize_with_adam(
        model,
        positive[::2],
        _build_corpus_histogram(features_df, model),
        _logistic_loss_gradient,
    )
    histogram = _build_corpus_histogram(features_df, model)
    prior = _estimate_class_prior(
        positive[1::2] @ model.weights,
        histogram.inputs @ model.weights,
        histogram.sizes,
    )
    # Bias the prior downwards: overestimating it underfits negatives, while underestimating mostly rescales positive scores.
    gradient_fn = partial(
        _nnpu_risk_gradient, prior=prior * (1 - 0.5 / np.sqrt(len(positive)))
    )
    for pass_index in range(_RISK_PASSES):
        model = _optimize_with_adam(
            model,
            positive,
            _build_corpus_histogram(features_df, model) if pass_index else histogram,
            gradient_fn,
        )
    return replace(model, prior=prior)


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Add ``score``, computed from the full text only, and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null, empty or blank text scores 0. Identical texts get identical scores, duplicate rows are kept,
    and empty input produces empty output. Other columns are preserved unless their names collide with
    an output column. No shuffle is required.
    """
    scored_df = pack_columns(docs, counts=text_counts("text")).withColumn(
        "score", model.score(F.col("counts"))
    )
    return unpack_columns(
        scored_df,
        score=F.col("score"),
        predicted=(F.col("score") >= threshold).cast("int"),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_documents` predicts to be high quality, with only their input columns."""
    return unpack_columns(
        pack_columns(docs, counts=text_counts("text")).where(
            model.score(F.col("counts")) >= threshold
        )
    )


def _round_for_determinism(values: np.ndarray) -> np.ndarray:
    """Round values so that Spark's floating-point summation order does not affect training."""
    return np.round(np.array(values, np.float64), 7)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _build_design_matrix(
    features: np.ndarray, knots: np.ndarray, slopes: np.ndarray
) -> np.ndarray:
    """Return each row's ramp activations, followed by a constant 1 for the bias."""
    ramps = np.tanh(np.maximum((features[:, :, None] - knots) * slopes, 0)).reshape(
        len(features), -1
    )
    return np.column_stack([ramps, np.ones(len(features))])


def _build_corpus_histogram(
    features_df: DataFrame, model: QualityModel
) -> _CorpusHistogram:
    """Bin documents by their most active ramp and their logit, or by their top two ramps if all weights are 0."""
    knots = model.knots
    slopes = model.slopes
    weights = model.weights

    def sum_by_bin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = _build_design_matrix(
                np.column_stack([column.to_numpy() for column in batch.columns]),
                knots,
                slopes,
            )
            ranked_ramps = np.argsort(-inputs[:, :-1], axis=1, kind="stable")
            secondary_key = (
                np.digitize(inputs @ weights, _LOGIT_EDGES)
                if weights.any()
                else ranked_ramps[:, 1]
            )
            bin_ids, inverse = np.unique(
                ranked_ramps[:, 0] << 8 | secondary_key, return_inverse=True
            )
            sums = np.column_stack(
                [np.bincount(inverse, column) for column in inputs.T]
            )
            row, column = sums.nonzero()
            yield pa.record_batch(
                [bin_ids[row], column, sums[row, column]], ["cell", "input", "total"]
            )

    totals_df = (
        features_df.mapInArrow(sum_by_bin, "cell long, input long, total double")
        .groupBy("cell", "input")
        .sum("total")
    )
    bin_id, column, total = (
        values.to_numpy() for values in totals_df.toArrow().columns
    )
    bin_ids, inverse = np.unique(bin_id, return_inverse=True)
    sums = np.zeros((len(bin_ids), len(weights)))
    sums[inverse, column] = total
    return _CorpusHistogram(_round_for_determinism(sums / sums[:, -1:]), sums[:, -1])


def _logistic_loss_gradient(
    positive: np.ndarray, unlabelled: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the gradient of the positive-versus-unlabelled logistic loss with respect to each logit."""
    return -_sigmoid(-positive) / len(positive), _sigmoid(unlabelled) * shares


def _nnpu_risk_gradient(
    positive: np.ndarray, unlabelled: np.ndarray, shares: np.ndarray, prior: float
) -> tuple[np.ndarray, ...]:
    """Return the gradient of the non-negative PU risk (logistic loss) with respect to each logit."""
    negative_risk = (
        np.logaddexp(0, unlabelled) @ shares - prior * np.logaddexp(0, positive).mean()
    )
    grad_positive = -prior * _sigmoid(positive) / len(positive)
    grad_unlabelled = _sigmoid(unlabelled) * shares
    if negative_risk < 0:
        # The true risk cannot be below zero, so the model is overfitting. Take a gradient ascent step on this term.
        return -grad_positive, -grad_unlabelled
    return grad_positive - prior * _sigmoid(-positive) / len(positive), grad_unlabelled


def _optimize_with_adam(
    model: QualityModel,
    positive: np.ndarray,
    histogram: _CorpusHistogram,
    gradient_fn: Callable,
) -> QualityModel:
    """Optimise the weights with Adam using ``gradient_fn``. L2 regularisation is stronger with fewer positives."""
    weights = model.weights
    shares = histogram.sizes / histogram.sizes.sum()
    l2_penalty = np.append(np.full(model.knots.size, _SHRINKAGE / len(positive)), 0)
    first_moment = second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        grad_positive, grad_unlabelled = gradient_fn(
            positive @ weights, histogram.inputs @ weights, shares
        )
        grad = (
            grad_positive @ positive
            + grad_unlabelled @ histogram.inputs
            + l2_penalty * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-3)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * direction
    return replace(model, weights=weights)


def _estimate_class_prior(
    trusted_logits: np.ndarray, corpus_logits: np.ndarray, bin_counts: np.ndarray
) -> float:
    """Estimate the class prior using best-bin estimation.

    Above a logit threshold that only positives reach, the corpus fraction is ``prior`` times the trusted
    fraction. Each threshold therefore gives an upper bound; the lowest after adding sampling error is used.
    """
    thresholds = np.append(-np.inf, _LOGIT_EDGES[_LOGIT_EDGES <= trusted_logits.max()])[
        :, None
    ]
    trusted_fraction = (trusted_logits >= thresholds).mean(axis=1)
    corpus_fraction = (corpus_logits >= thresholds) @ bin_counts / bin_counts.sum()
    sampling_error = np.sqrt(2 / len(trusted_logits)) + np.sqrt(2 / bin_counts.sum())
    best_index = np.argmin((corpus_fraction + sampling_error) / trusted_fraction)
    return float(
        np.clip(corpus_fraction[best_index] / trusted_fraction[best_index], 0.01, 0.99)
    )
