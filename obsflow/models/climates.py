"""Cluster cities into climate types using k-means on their long-term means."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.numbers import finite_or_null
from obsflow.workspace import checkpoint, observed

# Each feature is the per-city mean of one measure.
FEATURES = {
    "avg_temperature": "temperature_2m",
    "avg_humidity": "relative_humidity_2m",
    "avg_precipitation": "precipitation",
    "avg_wind_speed": "wind_speed_10m",
}

# A standard deviation this small is rounding error, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def climate_clusters(
    readings: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster cities on four standardised features, skipping cities that lack any. Cluster 0 is the coldest."""
    means_df = readings.groupBy("city").agg(
        *[
            F.avg(finite_or_null(measure)).alias(name)
            for name, measure in FEATURES.items()
        ]
    )
    cities_df, observation = observed(
        means_df.dropna(),
        cities=F.count("*"),
        centres=F.array(*map(F.avg, FEATURES)),
        deviations=F.array(*map(F.stddev_pop, FEATURES)),
    )
    cities_df = checkpoint(cities_df)
    if not observation.get["cities"]:
        return cities_df.withColumn("cluster", F.lit(0))

    standardised = [
        (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, mean, stddev in zip(
            FEATURES, observation.get["centres"], observation.get["deviations"]
        )
    ]
    features_df = cities_df.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = _fit_kmeans(features_df, n_clusters, seed)
    temperature_ranks = np.argsort(
        np.argsort([centre[0] for centre in model.clusterCenters()])
    )
    return model.transform(features_df).select(
        *cities_df.columns,
        F.get(F.lit(temperature_ranks.tolist()), "prediction").alias("cluster"),
    )


def _fit_kmeans(
    features_df: DataFrame, n_clusters: int, seed: int, max_attempts: int = 3
) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more initialisation steps if any cluster is empty."""
    for attempt in range(max_attempts):
        init_params = {"seed": seed + attempt, "initSteps": 2 + n_clusters * attempt}
        model = KMeans(k=n_clusters, maxIter=100, tol=1e-3, **init_params).fit(
            features_df
        )
        if all(model.summary.clusterSizes):
            break
    return model
