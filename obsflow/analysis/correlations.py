"""Correlation, PCA and multivariate outlier detection, using moments that support map-side aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.columns import all_of, prevent_inlining, sum_columns
from obsflow.functions.numbers import is_finite, round_to_six_decimals, varies
from obsflow.operators.enrich import with_finite_measures
from obsflow.schemas import MEASURES
from obsflow.sources.literals import create_local_df
from obsflow.workspace import materialize

# Display names, in the same order as MEASURES.
MEASURE_LABELS = (
    "Temperature",
    "Humidity",
    "Precipitation",
    "Wind Speed",
    "Pressure",
    "Cloud Cover",
)

OUTLIER_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "pressure_msl",
)


def _agg_per_measure(agg_func: str, measures: Sequence[str]) -> Column:
    """Return an array expression that applies the SQL aggregate ``agg_func`` to each measure."""
    return F.expr(
        f"array({', '.join(f'{agg_func}({measure})' for measure in measures)})"
    )


def _covariance_matrix(measures: Sequence[str]) -> Column:
    """Aggregate the population covariance matrix as nested arrays, computing symmetric entries only once."""

    def covariance_sql(a: str, b: str) -> str:
        return f"var_pop({a})" if a == b else f"covar_pop({min(a, b)}, {max(a, b)})"

    rows = [
        f"array({', '.join(covariance_sql(a, b) for b in measures)})" for a in measures
    ]
    return F.expr(f"array({', '.join(rows)})")


def measure_correlations(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for all 36 ordered pairs of measures, pooled across cities.

    Missing values are handled by pairwise deletion. To avoid tracking separate moments for every
    pair, readings are grouped by null pattern (at most 64), and each pair merges the moments of
    the patterns in which both measures are present.
    """
    # An all-null placeholder row counts toward no pair, but guarantees 36 output rows even for empty input.
    placeholder_row = readings.sparkSession.range(1, numPartitions=1).select()
    values = with_finite_measures(readings.select(*MEASURES)).unionByName(
        placeholder_row, allowMissingColumns=True
    )
    null_mask = sum_columns(
        F.col(measure).isNull().cast("int") * 2**bit
        for bit, measure in enumerate(MEASURES)
    )
    pattern_stats = values.groupBy(null_mask.alias("pattern")).agg(
        F.count("*").alias("readings"),
        _agg_per_measure("sum", MEASURES).alias("sums"),
        _agg_per_measure("min", MEASURES).alias("lows"),
        _agg_per_measure("max", MEASURES).alias("highs"),
        _covariance_matrix(MEASURES).alias("covariances"),
    )

    labels = F.lit(list(MEASURE_LABELS))
    a = F.col("a")
    b = F.col("b")
    has_both = F.get("sums", a).isNotNull() & F.get("sums", b).isNotNull()
    weight = F.when(has_both, F.col("readings"))
    pair_window = Window.partitionBy("measure_a", "measure_b")

    def mean_offset(measure_index: Column) -> Column:
        """Return the pattern's mean minus the pooled mean over all readings for the pair."""
        total = F.when(has_both, F.get("sums", measure_index))
        return total / weight - F.sum(total).over(pair_window) / F.sum(weight).over(
            pair_window
        )

    def comoment(left: str, right: str) -> Column:
        within_covariance = F.get(F.get("covariances", left), right)
        return F.sum(
            weight
            * (within_covariance + F.col(f"offset_{left}") * F.col(f"offset_{right}"))
        )

    def has_variance(measure_index: Column) -> Column:
        return F.max(F.when(has_both, F.get("highs", measure_index))) > F.min(
            F.when(has_both, F.get("lows", measure_index))
        )

    coefficient = F.try_divide(
        comoment("a", "b"), F.sqrt(comoment("a", "a") * comoment("b", "b"))
    )
    return (
        pattern_stats.select("*", F.posexplode(labels).alias("a", "measure_a"))
        .select("*", F.posexplode(labels).alias("b", "measure_b"))
        .withColumns({"offset_a": mean_offset(a), "offset_b": mean_offset(b)})
        .groupBy("measure_a", "measure_b")
        .agg(
            F.coalesce(F.sum(weight), F.lit(0)).alias("pairs"),
            F.when(has_variance(a) & has_variance(b), coefficient).alias("correlation"),
        )
    )


def principal_components(readings: DataFrame) -> DataFrame:
    """Run PCA on the correlation matrix, using only readings where all six measures are finite.

    Each eigenvector is oriented so its largest-magnitude loading is positive. The result is empty if a
    measure is constant, its variance overflows, or there are too few readings for a full-rank matrix.
    """
    complete_readings = readings.where(all_of(map(is_finite, MEASURES)))
    count, all_vary, covariances = complete_readings.agg(
        F.count("*"), all_of(map(varies, MEASURES)), _covariance_matrix(MEASURES)
    ).first()
    rows = []
    if count > len(MEASURES) and all_vary and np.isfinite(covariances).all():
        stddevs = np.sqrt(np.diag(covariances))
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.array(covariances) / np.outer(stddevs, stddevs)
        )
        for component, index in enumerate(np.argsort(-eigenvalues), start=1):
            vector = eigenvectors[:, index]
            vector = vector * np.sign(vector[np.argmax(np.abs(vector).round(12))])
            variance_ratio = float(eigenvalues[index]) / len(MEASURES)
            rows += [
                (component, measure, loading, variance_ratio)
                for measure, loading in zip(MEASURES, vector.tolist())
            ]
    schema = "component int, measure string, loading double, explained_share double"
    return create_local_df(readings.sparkSession, rows, schema)


def detect_multivariate_outliers(
    readings: DataFrame,
    measures: Sequence[str] = OUTLIER_MEASURES,
    threshold: float = 25.0,
    min_readings: int = 100,
    min_determinant: float = 1e-6,
) -> DataFrame:
    """Return readings whose squared Mahalanobis distance from their city's mean exceeds ``threshold``.

    A city is skipped if any measure is constant or the measures are nearly collinear, meaning the
    determinant of their correlation matrix is below ``min_determinant``.
    """
    complete_readings = readings.where(all_of(map(is_finite, measures))).select(
        "id", "city", "time", *measures
    )
    city_stats = complete_readings.groupBy("city").agg(
        F.count("*").alias("readings"),
        all_of(map(varies, measures)).alias("all_vary"),
        _agg_per_measure("avg", measures).alias("means"),
        _covariance_matrix(measures).alias("covariances"),
    )
    num_measures = len(measures)
    inverted = _with_inverse(
        city_stats.where(F.col("all_vary") & (F.col("readings") >= min_readings)),
        num_measures,
    )
    # Flatten the arrays to scalar columns so the generated per-row code stays small enough for the JVM to compile.
    index_pairs = list(combinations_with_replacement(range(num_measures), 2))
    mean_exprs = [f"means[{i}] AS mean_{i}" for i in range(num_measures)]
    # Off-diagonal entries count twice by symmetry. The last factor converts from population to sample covariance.
    weight_exprs = [
        f"inverse[{i}][{j}] * {len({i, j})} * (1 - 1 / readings) AS weight_{i}_{j}"
        for i, j in index_pairs
    ]
    models = materialize(
        inverted.selectExpr("city", "determinant", *mean_exprs, *weight_exprs)
    )

    score = F.expr(
        " + ".join(f"weight_{i}_{j} * offset_{i} * offset_{j}" for i, j in index_pairs)
    )
    return (
        complete_readings.join(
            models.where(F.col("determinant") >= min_determinant), "city"
        )
        .withColumns(
            {
                f"offset_{i}": F.col(measure) - F.col(f"mean_{i}")
                for i, measure in enumerate(measures)
            }
        )
        .select("id", "city", "time", prevent_inlining(score).alias("score"))
        .where(round_to_six_decimals("score") > threshold)
    )


# One step of in-place Gauss-Jordan elimination, pivoting on row and column k.
_GAUSS_JORDAN_STEP_SQL = """
    transform(inverse, (row, i) -> transform(row, (entry, j) ->
        CASE WHEN i = {k} AND j = {k} THEN 1 / pivot
             WHEN i = {k} THEN entry / pivot
             WHEN j = {k} THEN -entry / pivot
             ELSE entry - row[{k}] * inverse[{k}][j] / pivot END))
"""


def _with_inverse(city_stats: DataFrame, num_measures: int) -> DataFrame:
    """Add the covariance matrix's ``inverse`` and the correlation matrix's ``determinant``; null if singular."""
    city_stats = city_stats.withColumns(
        {"inverse": F.col("covariances"), "determinant": F.lit(1.0)}
    )
    for k in range(num_measures):
        pivot = F.col("inverse")[k][k]
        city_stats = city_stats.withColumn(
            "pivot", F.when(pivot > 0, pivot)
        ).withColumns(
            {
                "inverse": F.expr(_GAUSS_JORDAN_STEP_SQL.format(k=k)),
                "determinant": F.col("determinant")
                * F.try_divide("pivot", F.col("covariances")[k][k]),
            }
        )
    return city_stats
