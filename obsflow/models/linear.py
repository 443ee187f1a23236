"""Ridge regression in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.columns import sum_columns
from obsflow.functions.numbers import clamp, finite_or_null


def feature(value: Column, centre: float = 0.0, scale: float = 1.0) -> Column:
    """Centre and scale ``value``, clipping outliers to [-4, 4] and replacing null or non-finite values with 0."""
    return F.coalesce(
        clamp(finite_or_null((value - centre) / scale), -4.0, 4.0), F.lit(0.0)
    )


def fit_linear(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    l2_penalty: float = 1.0,
) -> Column:
    """Fit a ridge regression of ``label`` on ``features`` and return the prediction as a column expression.

    Only a small matrix of sums of products is collected to the driver. Predicts 0 if ``train_df`` is empty.
    """
    terms = [F.lit(1.0), *features]
    n_terms = len(terms)
    design_df = train_df.select(
        *[value.alias(f"x{i}") for i, value in enumerate([*terms, label])]
    )
    upper_idx = np.triu_indices(n_terms, m=n_terms + 1)
    sums = np.zeros((n_terms, n_terms + 1))
    sums[upper_idx] = design_df.selectExpr(
        *[f"coalesce(sum(x{i} * x{j}), 0)" for i, j in zip(*upper_idx)]
    ).first()

    gram = (
        sums[:, :n_terms]
        + np.triu(sums[:, :n_terms], 1).T
        + np.diag([0.0] + [l2_penalty] * len(features))
    )
    weights = np.linalg.lstsq(gram, sums[:, n_terms], rcond=None)[0]
    return sum_columns(term * weight for term, weight in zip(terms, weights.tolist()))
