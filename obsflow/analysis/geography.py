"""Geospatial analyses. Locations with invalid coordinates have no neighbours."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.clock import date_of
from obsflow.functions.columns import all_of
from obsflow.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    has_valid_coordinates,
    make_site,
)
from obsflow.functions.numbers import (
    safe_corr,
    is_finite,
    settled,
    round_to_six_decimals,
)
from obsflow.functions.text import normalize_name
from obsflow.operators.components import with_connected_component
from obsflow.operators.daily import figure
from obsflow.operators.skew import with_group_aggregates
from obsflow.operators.spatial import (
    find_cube_edges,
    find_nearest_neighbours,
    order_statistics_nearby,
    with_cube_node,
    self_join_within_radius,
)
from obsflow.workspace import checkpoint


def nearest_locations(locations: DataFrame, k: int = 3) -> DataFrame:
    """Find each location's ``k`` nearest neighbours, for use as fallbacks when its fetch fails."""
    points = locations.select(
        F.col("location_id").alias("id"), make_site().alias("site")
    ).where(has_valid_coordinates("site"))
    return find_nearest_neighbours(points, k).withColumnsRenamed(
        {"id": "location_id", "other_id": "neighbour_id"}
    )


def group_duplicate_locations(
    locations: DataFrame, radius_km: float = 2.0
) -> DataFrame:
    """Group duplicate locations into connected components, linked by matching names or nearby coordinates.

    Names are matched within a country, ignoring case and leading or trailing spaces. Each group is
    identified by its lowest ``location_id``.
    """
    is_valid_site = has_valid_coordinates(make_site())
    nodes = locations.select(
        "location_id",
        F.struct("country", normalize_name("name").alias("name")).alias("name"),
        F.when(is_valid_site, make_site())
        .otherwise(make_site(F.lit(0.0), F.lit(0.0)))
        .alias("site"),
        # Give each location with invalid coordinates its own scope so it never matches by distance.
        F.when(~is_valid_site, F.col("location_id")).alias("scope"),
    )
    nodes = with_cube_node(nodes, radius_km, F.col("scope"))
    # Link locations with the same name to one representative instead of generating all pairs.
    name_edges = with_group_aggregates(nodes, "name", F.min("node").alias("b")).select(
        F.col("node").alias("a"), "b"
    )
    edges = find_cube_edges(nodes, radius_km).union(name_edges)
    components = with_connected_component(nodes.select("location_id", "node"), edges)
    aggregates = F.min("location_id").alias("group_id"), F.count("*").alias(
        "group_size"
    )
    return with_group_aggregates(components, "component", *aggregates).select(
        "location_id", "group_id", "group_size"
    )


def _daily_metric_with_site(readings: DataFrame, metric: str) -> DataFrame:
    """Return non-null daily values of ``metric`` per city, with the ``site`` of the city's latest reading."""
    daily = readings.groupBy("city", date_of("time").alias("date")).agg(
        figure(metric),
        make_site(F.max_by("latitude", "time"), F.max_by("longitude", "time")).alias(
            "site"
        ),
    )
    with_latest_site = daily.withColumn(
        "site", F.max_by("site", "date").over(Window.partitionBy("city"))
    )
    return with_latest_site.where(
        has_valid_coordinates("site") & F.col(metric).isNotNull()
    )


def neighbour_temperature_check(
    readings: DataFrame,
    radius_km: float = 50.0,
    tolerance: float = 5.0,
    min_neighbours: int = 2,
) -> DataFrame:
    """Compare each city's daily mean with the exact median of its neighbours' means.

    Cities at the same site share a neighbourhood, so the middle order statistics are computed once per
    site and date over all cities. Each city's leave-one-out median is then derived from them.
    """
    means = checkpoint(_daily_metric_with_site(readings, "avg_temperature"))
    neighbour_count = F.col("size") - 1
    lower_rank = F.floor((neighbour_count - 1) / 2)
    upper_rank = F.floor(neighbour_count / 2)
    order_stats = order_statistics_nearby(
        means.select("site", "date", F.col("avg_temperature").alias("value")),
        ["date"],
        radius_km,
        {
            "lower": lower_rank,
            "after_lower": lower_rank + 1,
            "upper": upper_rank,
            "after_upper": upper_rank + 1,
        },
    )

    def leave_one_out(stat_col: str) -> Column:
        return F.when(
            F.col(stat_col) < F.col("avg_temperature"), F.col(stat_col)
        ).otherwise(F.col(f"after_{stat_col}"))

    median = (leave_one_out("lower") + leave_one_out("upper")) / 2
    return means.join(
        order_stats.where(neighbour_count >= min_neighbours), ["site", "date"]
    ).select(
        "city",
        "date",
        "avg_temperature",
        neighbour_count.cast("int").alias("neighbours"),
        median.alias("neighbour_median"),
        (
            round_to_six_decimals(F.abs(F.col("avg_temperature") - median)) > tolerance
        ).alias("is_suspect"),
    )


def nearby_correlations(
    readings: DataFrame, radius_km: float = 50.0, min_days: int = 14
) -> DataFrame:
    """Correlate the daily mean temperatures of each pair of nearby cities over their common dates.

    The output has one row per pair, so only pairs within the radius are generated. Each city's
    series is collected into one array before the join, so no shuffle is needed afterwards.
    """
    daily_entry = F.struct(
        F.unix_date("date").alias("day"), settled("avg_temperature").alias("mean")
    )
    series = F.sort_array(F.collect_list(daily_entry)).alias("series")
    city_series = (
        _daily_metric_with_site(readings, "avg_temperature")
        .groupBy("city", "site")
        .agg(series)
    )
    pairs = self_join_within_radius(
        checkpoint(city_series.where(F.size("series") >= min_days)), radius_km
    ).where("city < other_city")
    return (
        pairs.withColumn("common", _correlate_series("series", "other_series"))
        .selectExpr("city AS city_a", "other_city AS city_b", "distance_km", "common.*")
        .where(F.col("common_days") >= min_days)
    )


def _correlate_series(left_col: str, right_col: str) -> Column:
    """Count the ``common_days`` of two sorted ``day, mean`` arrays and compute their ``correlation`` on those days."""

    @F.arrow_udf("common_days int, correlation double")
    def pearson_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        def flatten_series(series: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            days, means = (field.to_numpy() for field in series.flatten().flatten())
            return (series.value_parent_indices().to_numpy() << 32) + (
                1 << 31
            ) + days, means

        (left_keys, a), (right_keys, b) = flatten_series(left_batch), flatten_series(
            right_batch
        )
        match_idx = np.minimum(right_keys.searchsorted(left_keys), len(right_keys) - 1)
        is_common = right_keys[match_idx] == left_keys
        pair_idx, a, b = (
            left_keys[is_common] >> 32,
            a[is_common],
            b[match_idx[is_common]],
        )
        day_counts = np.bincount(pair_idx, minlength=len(left_batch))
        # Subtract the value on the first common day so that a constant series sums to exactly zero.
        start_idx = (np.cumsum(day_counts) - day_counts)[pair_idx]
        a, b = a - a[start_idx], b - b[start_idx]
        with np.errstate(all="ignore"):
            a, b, aa, bb, ab = (
                np.bincount(pair_idx, term, len(day_counts)) / day_counts
                for term in (a, b, a * a, b * b, a * b)
            )
            pearson = (ab - a * b) / np.sqrt(aa - a * a) / np.sqrt(bb - b * b)
        columns = [
            pa.array(day_counts, pa.int32()),
            pa.array(pearson, mask=(aa == 0) | (bb == 0)),
        ]
        return pa.StructArray.from_arrays(columns, ["common_days", "correlation"])

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference to its result.
    return pearson_udf.asNondeterministic()(left_col, right_col)


def gridded_temperature(readings: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Interpolate daily means onto a one-degree grid, weighted by inverse squared distance (floored at 1 km)."""
    sites = (
        _daily_metric_with_site(readings, "avg_temperature")
        .groupBy("site", "date")
        .agg(F.count("*").alias("cities"), F.sum("avg_temperature").alias("total"))
    )
    weight = 1 / F.pow(F.greatest("distance_km", F.lit(1.0)), 2)
    return (
        _with_grid_points(sites, radius_km)
        .groupBy("grid_latitude", "grid_longitude", "date")
        .agg(
            F.sum("cities").cast("int").alias("cities"),
            (F.sum(weight * F.col("total")) / F.sum(weight * F.col("cities"))).alias(
                "temperature"
            ),
        )
    )


def _with_grid_points(sites: DataFrame, radius_km: float) -> DataFrame:
    """Explode each site into the grid points within the radius, derived from its coordinates to avoid a join."""
    latitude = F.col("site.latitude")
    longitude = F.col("site.longitude")
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    sin_lon_delta = math.sin(angular_radius) / F.cos(F.radians(latitude))
    lon_delta = F.when(sin_lon_delta < 1, F.degrees(F.asin(sin_lon_delta))).otherwise(
        180
    )
    min_lon = F.floor(longitude - lon_delta)
    grid_latitudes = F.sequence(
        F.floor(latitude - lat_delta), F.ceil(latitude + lat_delta)
    ).cast("array<int>")
    grid_longitudes = F.sequence(
        min_lon, F.least(F.ceil(longitude + lon_delta), min_lon + 359)
    ).cast("array<int>")
    return (
        sites.withColumn("grid_latitude", F.explode(grid_latitudes))
        .where(
            (F.abs("grid_latitude") < 90)
            & (F.abs(F.col("grid_latitude") - latitude) < lat_delta + 1e-6)
        )
        .withColumn("grid_longitude", F.explode(grid_longitudes))
        .withColumn("grid_longitude", F.pmod(F.col("grid_longitude") + 180, 360) - 180)
        .withColumn(
            "distance_km",
            distance_km("site", make_site("grid_latitude", "grid_longitude")),
        )
        .where(F.col("distance_km") <= radius_km)
    )


def rain_systems(
    readings: DataFrame, min_precipitation_mm: float = 10.0, radius_km: float = 50.0
) -> DataFrame:
    """Cluster wet city-days into rain systems, linking nearby cities on one date and consecutive days in one city.

    Each system is identified by its earliest date and the city name that sorts first on that date.
    """
    wet_days = _daily_metric_with_site(readings, "total_precipitation").where(
        round_to_six_decimals("total_precipitation") >= min_precipitation_mm
    )
    prev_date = F.date_sub("date", 1)
    wet_days = wet_days.withColumn(
        "goes_on",
        F.lag("date").over(Window.partitionBy("city").orderBy("date")) == prev_date,
    )
    wet_days = checkpoint(with_cube_node(wet_days, radius_km, F.col("date")))

    temporal_edges = wet_days.where("goes_on").select(
        F.col("node").alias("a"), F.col("node").withField("scope", prev_date)
    )
    components = with_connected_component(
        wet_days.select("city", "date", "node"),
        find_cube_edges(wet_days, radius_km).union(temporal_edges),
    )
    origin = F.min(F.struct("date", "city"))
    aggregates = (
        origin.date.alias("system_start"),
        origin.city.alias("system_city"),
        F.count("*").alias("system_size"),
    )
    return with_group_aggregates(components, "component", *aggregates).drop(
        "component", "node"
    )


def lapse_rates(readings: DataFrame, min_cities: int = 4) -> DataFrame:
    """Fit a linear regression of city temperature on absolute latitude and elevation for each date.

    The coefficients are null if a predictor is nearly constant or the two are nearly collinear.
    """
    observations = (
        readings.where(
            all_of(map(is_finite, ("temperature_2m", "latitude", "elevation")))
        )
        .groupBy("city", date_of("time").alias("date"))
        .agg(
            F.avg("temperature_2m").alias("temperature"),
            F.avg(F.abs("latitude")).alias("degrees"),
            (F.avg("elevation") / 1000).alias("km"),
        )
    )
    predictor_cov = F.covar_pop("degrees", "km")
    determinant = F.var_pop("degrees") * F.var_pop("km") - predictor_cov * predictor_cov
    range_checks = [F.max(name) - F.min(name) >= 1e-6 for name in ("degrees", "km")]
    is_solvable = all_of(range_checks) & (F.abs(safe_corr("degrees", "km")) <= 0.999)

    def fit_slope(predictor: str, covariate: str) -> Column:
        numerator = (
            F.covar_pop(predictor, "temperature") * F.var_pop(covariate)
            - F.covar_pop(covariate, "temperature") * predictor_cov
        )
        return F.when(is_solvable, F.try_divide(numerator, determinant))

    latitude_slope = fit_slope("degrees", "km")
    elevation_slope = fit_slope("km", "degrees")
    coefficients = observations.groupBy("date").agg(
        F.count("*").alias("cities"),
        (
            F.avg("temperature")
            - latitude_slope * F.avg("degrees")
            - elevation_slope * F.avg("km")
        ).alias("intercept"),
        latitude_slope.alias("per_degree_latitude"),
        elevation_slope.alias("per_km_elevation"),
    )
    return coefficients.where(F.col("cities") >= min_cities)
