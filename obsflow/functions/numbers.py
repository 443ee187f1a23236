"""Numeric helpers for missing values, rounding and anomaly detection."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.functions.columns import as_column

ANOMALY_STDDEV_THRESHOLD = 2.0


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null.

    Spark sorts NaN above every number, so it would rank as the highest temperature and be binned as a storm.
    """
    return F.when(is_finite(value), as_column(value))


def _round_half_up(value: Column) -> Column:
    """Round ties away from zero. ``rint`` rounds ties to even, so scale by the next double above 1 first."""
    return F.rint(value * math.nextafter(1.0, 2.0))


def _round_in_two_steps(
    value: Column | str, initial_scale: int, final_scale: int
) -> Column:
    """Round to ``initial_scale`` and then to ``final_scale`` decimal places, with ties away from zero.

    Spark's ``round`` converts every value through a string, at over ten times the cost of this
    arithmetic. It is used only for values large enough to lose precision when scaled.
    """
    value = as_column(value)
    scaled = _round_half_up(value * 10.0**initial_scale)
    if final_scale != initial_scale:
        scaled = _round_half_up(scaled / 10.0 ** (initial_scale - final_scale))
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(F.abs(value) < 1e4, scaled / 10.0**final_scale + 0.0).otherwise(
        F.round(F.round(value, initial_scale), final_scale)
    )


def settled(value: Column | str) -> Column:
    """Round a mean to nine decimal places to remove floating-point noise caused by summation order."""
    return _round_in_two_steps(value, 9, 9)


def round_to_six_decimals(value: Column | str) -> Column:
    """Round a sum or difference to six decimal places to remove floating-point noise (see :func:`settled`)."""
    return _round_in_two_steps(value, 6, 6)


def round_to_two_decimals(value: Column | str) -> Column:
    """Round to two decimal places, with ties away from zero. The result is independent of partitioning.

    Project a window expression into its own column first, or Spark evaluates it multiple times.
    """
    return _round_in_two_steps(value, 9, 2)


def celsius_to_fahrenheit(celsius: Column) -> Column:
    return celsius * 9 / 5 + 32


def is_anomaly(
    value: Column | str,
    mean: Column | str,
    stddev: Column | str,
    num_stddevs: float = ANOMALY_STDDEV_THRESHOLD,
) -> Column:
    """Check whether ``value`` is strictly more than ``num_stddevs * stddev`` from ``mean``; null if unknown."""
    return settled(F.abs(as_column(value) - as_column(mean))) > num_stddevs * as_column(
        stddev
    )


def varies(value: Column | str) -> Column:
    """Aggregate: check for at least two distinct values. Variance is unreliable due to floating-point noise."""
    return F.max(value) > F.min(value)


def safe_corr(a: Column | str, b: Column | str) -> Column:
    """Aggregate: compute the Pearson correlation of two non-null columns; null if either is constant.

    The built-in ``corr`` raises on a constant column when ANSI mode is on.
    """
    stddev_product = F.stddev_pop(a) * F.stddev_pop(b)
    return F.when(
        varies(a) & varies(b), F.try_divide(F.covar_pop(a, b), stddev_product)
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
