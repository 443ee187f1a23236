"""Exact spatial joins implemented as equi-joins on the cubes of a 3D grid."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.columns import (
    any_of,
    prevent_inlining,
    alias_columns,
    sum_columns,
)
from obsflow.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    to_cartesian,
    grid_cell_columns,
    distance_km,
)
from obsflow.functions.numbers import round_to_six_decimals
from obsflow.operators.arrivals import top_n_per_key
from obsflow.operators.ranking import with_global_row_number
from obsflow.operators.skew import salted_join
from obsflow.workspace import checkpoint, materialize, observed

CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]

# Added to every search radius: distances that agree to six decimals count as tied.
_TOLERANCE_KM = 2e-6

# Rows per bucket or salt when splitting a dense cube.
_BUCKET_ROWS = 1000
# Maximum number of pairwise site comparisons between two cells before they are subdivided.
MAX_COMPARISONS = 10_000


def _explode_candidate_cubes(
    sites: DataFrame, radius_km: Column | float, edge_km: Column | float
) -> DataFrame:
    """Return one row for each cube that the search sphere around ``site`` may intersect."""
    search_radius = radius_km + _TOLERANCE_KM
    cube_ranges = {
        name: F.sequence(
            F.floor((coord - search_radius) / edge_km),
            F.floor((coord + search_radius) / edge_km),
        )
        for name, coord in zip(CUBE_COLUMNS, to_cartesian("site"))
    }
    probes = sites.withColumns(cube_ranges)
    for name in CUBE_COLUMNS:
        probes = probes.withColumn(name, F.explode(name))
    return probes


def self_join_within_radius(points: DataFrame, radius_km: float) -> DataFrame:
    """Join each row to all rows whose ``site`` is within ``radius_km``, including itself.

    Adds ``distance_km`` and the matched row's columns, prefixed with ``other_``.
    """
    edge_km = 2.0 * radius_km
    candidates = points.toDF(*[f"other_{name}" for name in points.columns])
    candidates = candidates.withColumns(
        grid_cell_columns(to_cartesian("other_site"), edge_km)
    )
    return (
        salted_join(
            _explode_candidate_cubes(points, radius_km, edge_km),
            candidates,
            CUBE_COLUMNS,
        )
        .withColumn("distance_km", distance_km("site", "other_site"))
        .where(F.col("distance_km") <= radius_km)
        .drop(*CUBE_COLUMNS)
    )


def order_statistics_nearby(
    points: DataFrame,
    scope: Sequence[str],
    radius_km: float,
    positions: Mapping[str, Column],
    bucket_rows: int = _BUCKET_ROWS,
) -> DataFrame:
    """For each ``site`` and ``scope``, compute order statistics of ``value`` over rows within ``radius_km``.

    ``positions`` are zero-based indexes into the ascending values and may reference ``size``, the number
    of rows in the radius. The result has ``size`` and one column per position.

    To avoid materializing site pairs, each cube's candidate values are sorted into buckets and shuffled
    as arrays. Matches are counted per site and bucket, skipping the distance checks if the bucket's
    bounding box is entirely within the radius. Values are then extracted only from the buckets that
    contain a requested position.
    """
    join_keys = [*scope, *CUBE_COLUMNS]
    point = F.array(*to_cartesian("site"))
    chord = (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
    query_sites = (
        points.select("site", *scope)
        .distinct()
        .withColumns(
            {"point": point, **grid_cell_columns(to_cartesian("site"), 2.0 * radius_km)}
        )
    )
    query_sites = checkpoint(query_sites)
    candidates = _explode_candidate_cubes(points, radius_km, 2.0 * radius_km).select(
        *join_keys, "value", point.alias("point")
    )
    candidates = candidates.join(
        materialize(query_sites.select(join_keys).distinct()), join_keys, "left_semi"
    )
    buckets = checkpoint(
        with_global_row_number(candidates, [*join_keys, "value", "point"])
        .groupBy(*join_keys, F.floor(F.col("position") / bucket_rows).alias("bucket"))
        .agg(
            F.sort_array(F.collect_list(F.struct("value", "point"))).alias("entries"),
            _bounding_box("point").alias("box"),
        )
    )

    def is_within_radius(offsets: list[Column]) -> Column:
        return sum_columns(offset * offset for offset in offsets) <= chord * chord

    origin, box = F.col("point"), F.col("box")
    box_in_radius = is_within_radius(
        [
            F.greatest(origin[axis] - box.low[axis], box.high[axis] - origin[axis])
            for axis in range(3)
        ]
    )
    filtered_entries = F.filter(
        "entries",
        lambda entry: is_within_radius(
            [entry.point[axis] - origin[axis] for axis in range(3)]
        ),
    )
    matches = F.when(box_in_radius, F.col("entries")).otherwise(filtered_entries)

    site_window = Window.partitionBy("site", *scope)
    bucket_counts = salted_join(buckets, query_sites, join_keys).select(
        *query_sites.columns, "bucket", F.size(matches).alias("count")
    )
    cumulative_counts = bucket_counts.withColumns(
        {
            "size": F.sum("count").over(site_window),
            "end": F.sum("count").over(site_window.orderBy("bucket")),
        }
    )
    indexes = {
        name: (position - F.col("end") + F.col("count"))
        for name, position in positions.items()
    }
    target_buckets = checkpoint(
        cumulative_counts.where(
            any_of(index.between(0, F.col("count") - 1) for index in indexes.values())
        )
    )
    target_entries = salted_join(
        buckets, target_buckets, [*join_keys, "bucket"]
    ).withColumn("close", prevent_inlining(matches))
    aggregations = [
        F.max(F.get("close", index.try_cast("int")).value).alias(name)
        for name, index in indexes.items()
    ]
    return target_entries.groupBy("site", *scope, "size").agg(*aggregations)


def find_nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``id`` by ``site``, with no distance limit.

    A site's neighbours along a space-filling curve give an upper bound on its search radius.
    The search then uses a grid with cubes of about that size, so the resolution adapts to the
    local point density. Ties go to the lower id.
    """
    # At most `k` neighbours can come from one site, so keep its first `k + 1` ids to allow for the self-match.
    members = top_n_per_key(
        points.select("id", "site"), ["site"], ["id"], k + 1, "member"
    )
    edge_km = F.pow(4.0, F.ceil(F.log(4.0, F.col("radius") + _TOLERANCE_KM)))
    members, observation = observed(
        _with_search_radius(members, k).withColumn("edge", edge_km),
        edges=F.collect_set("edge"),
    )
    members = checkpoint(members)

    query_sites = members.where("member = 1").select("site", "radius", "edge")
    grid_sizes = F.explode(
        F.lit(list(observation.get["edges"])).cast("array<double>")
    ).alias("edge")
    candidates = members.select(
        F.col("id").alias("other_id"), F.col("site").alias("other_site"), grid_sizes
    )
    probes = _explode_candidate_cubes(query_sites, F.col("radius"), F.col("edge"))
    join_keys = ["edge", *CUBE_COLUMNS]
    # Prune unprobed cubes: most are never searched, and one cube of a coarse grid may hold most points.
    candidates = candidates.withColumns(
        grid_cell_columns(to_cartesian("other_site"), F.col("edge"))
    )
    candidates = checkpoint(
        candidates.join(
            materialize(probes.select(join_keys).distinct()), join_keys, "left_semi"
        )
    )
    matches = (
        salted_join(probes, candidates, join_keys, rows_per_salt=_BUCKET_ROWS)
        .withColumn("distance_km", distance_km("site", "other_site"))
        .where(F.col("distance_km") <= F.col("radius") + _TOLERANCE_KM)
        .select("site", "other_id", "distance_km")
    )
    nearest = top_n_per_key(
        matches,
        ["site"],
        [round_to_six_decimals("distance_km"), "other_id"],
        k + 1,
        "closeness",
    )
    neighbours = points.join(nearest, "site").where("id != other_id")
    return top_n_per_key(neighbours, ["id"], ["closeness"], k, "position").select(
        "id", "position", "other_id", "distance_km"
    )


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add a ``radius`` that contains at least ``k`` other points, or all of them if there are fewer."""
    sort_keys = ["curve", "site", "id"]
    partitioned = (
        _with_z_order(points)
        .repartitionByRange(*sort_keys)
        .withColumn("slice", F.spark_partition_id())
    )
    curve_window = Window.partitionBy("slice").orderBy(*sort_keys)
    curve_neighbours = F.array_compact(
        F.array(*[F.lag("site", n).over(curve_window) for n in range(-k, k + 1) if n])
    )
    distances = F.sort_array(
        F.transform("beside", lambda neighbour: distance_km("site", neighbour))
    )
    radius = F.coalesce(F.get(distances, k - 1), F.lit(math.pi * EARTH_RADIUS_KM))
    return partitioned.withColumn("beside", curve_neighbours).select(
        *points.columns, radius.alias("radius")
    )


def _with_z_order(points: DataFrame, bits: int = 21) -> DataFrame:
    """Add ``curve``, the site's Z-order (Morton) code, by interleaving the bits of its three coordinates."""
    scaled = [
        F.floor((coord / EARTH_RADIUS_KM + 1) / 2 * (2**bits - 1))
        for coord in to_cartesian("site")
    ]
    morton_code = F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)),
        F.lit(0).cast("bigint"),
        lambda acc, bit: acc * 8
        + F.getbit("x", bit) * 4
        + F.getbit("y", bit) * 2
        + F.getbit("z", bit),
    )
    coordinates = {axis: prevent_inlining(coord) for axis, coord in zip(AXES, scaled)}
    return points.withColumns(coordinates).select(
        *points.columns, morton_code.alias("curve")
    )


def with_cube_node(df: DataFrame, radius_km: float, scope: Column) -> DataFrame:
    """Add ``node``, a struct of the row's ``scope`` and grid cube.

    Cubes are sized so that any two sites in the same cube are within the radius. Rows that share
    a node are therefore connected without any pairwise comparison.
    """
    chord = (
        2
        * EARTH_RADIUS_KM
        * math.sin((radius_km - _TOLERANCE_KM) / (2 * EARTH_RADIUS_KM))
    )
    cube = grid_cell_columns(to_cartesian("site"), chord / math.sqrt(3))
    return df.withColumn("node", F.struct(scope.alias("scope"), *alias_columns(cube)))


def find_cube_edges(
    df: DataFrame, radius_km: float, max_comparisons: int = MAX_COMPARISONS
) -> DataFrame:
    """Return edges ``(a, b)`` between nodes that share a scope and have sites within ``radius_km``.

    Nodes come from :func:`with_cube_node`. Most cube pairs are resolved by their bounding boxes or by
    one sample site from each. Remaining pairs with few sites are compared exhaustively. Dense pairs
    are repeatedly subdivided and checked the same way, until the cells are too small for bounding
    boxes to prune anything.
    """
    sites = checkpoint(
        df.select("node", "site")
        .distinct()
        .withColumn("point", F.array(*to_cartesian("site")))
    )
    samples_in_radius = distance_km("a.sample", "b.sample") <= radius_km
    is_dense = F.col("a.sites").cast("double") * F.col("b.sites") > max_comparisons
    endpoints = F.col("a.cell.node").alias("a"), F.col("b.cell.node").alias("b")

    edge_dfs, level = [], 0
    pairs = _find_candidate_cube_pairs(
        _aggregate_cells(sites, level, radius_km), radius_km
    )
    while True:
        pairs, observation = observed(
            pairs, crowded=F.count_if(is_dense & ~samples_in_radius)
        )
        pairs = checkpoint(pairs)
        edge_dfs.append(pairs.where(samples_in_radius).select(*endpoints))
        pairs = pairs.where(~samples_in_radius)
        if level:
            known_edges = edge_dfs[-1].select(F.struct("a", "b").alias("link"))
            pairs = pairs.join(
                known_edges, F.struct(*endpoints) == F.col("link"), "left_anti"
            )
        is_last_level = (
            not observation.get["crowded"] or radius_km / 4**level < _TOLERANCE_KM
        )
        edge_dfs.append(
            _compare_cell_sites(
                pairs if is_last_level else pairs.where(~is_dense),
                sites,
                level,
                radius_km,
            )
        )
        if is_last_level:
            return reduce(DataFrame.union, edge_dfs)

        level += 1
        child_cells = materialize(_aggregate_cells(sites, level, radius_km))
        left_expanded = pairs.select(
            F.col("a.cell").alias("parent"), F.col("b.cell").alias("other")
        ).join(child_cells, "parent")
        pairs = left_expanded.select(
            F.col("part").alias("a"), F.col("other").alias("parent")
        ).join(child_cells, "parent")
        pairs = pairs.select("a", F.col("part").alias("b")).where(
            _min_box_distance_km("a.box", "b.box") <= radius_km
        )


def _cell_id(level: int, radius_km: float) -> Column:
    """Return a site's cell id: its whole cube at level 0, then a cell of edge ``radius_km / 4**level``."""
    edge_km = radius_km / 4**level
    indexes = [
        (
            F.floor(F.col("point")[axis] / edge_km)
            if level > 0
            else F.lit(0).cast("bigint")
        )
        for axis in range(3)
    ]
    return F.struct("node", F.array(*indexes).alias("within"))


def _aggregate_cells(sites: DataFrame, level: int, radius_km: float) -> DataFrame:
    """Return each cell's ``parent`` and a ``part`` struct of its id, bounding box, sample site and site count."""
    aggregations = (
        _bounding_box("point").alias("box"),
        F.min("site").alias("sample"),
        F.count("*").alias("sites"),
    )
    cells = sites.groupBy(
        _cell_id(level - 1, radius_km).alias("parent"),
        _cell_id(level, radius_km).alias("cell"),
    ).agg(*aggregations)
    return cells.select(
        "parent", F.struct("cell", "box", "sample", "sites").alias("part")
    )


def _compare_cell_sites(
    pairs: DataFrame, sites: DataFrame, level: int, radius_km: float
) -> DataFrame:
    """Compare the sites of each cell pair and return the node pairs with a match within ``radius_km``."""
    cell_sites = sites.select(
        _cell_id(level, radius_km).alias("cell"),
        "site",
        _make_box(F.col("point"), F.col("point")).alias("box"),
    )
    left_sites = pairs.select(F.col("a.cell").alias("cell"), "b").join(
        cell_sites, "cell"
    )
    candidates = left_sites.where(_min_box_distance_km("box", "b.box") <= radius_km)
    candidates = candidates.selectExpr(
        "cell.node AS a", "site AS other_site", "b.cell AS cell"
    )
    site_pairs = salted_join(
        candidates, cell_sites.drop("box"), ["cell"], rows_per_salt=_BUCKET_ROWS
    )
    return site_pairs.where(distance_km("site", "other_site") <= radius_km).select(
        "a", F.col("cell.node").alias("b")
    )


def _find_candidate_cube_pairs(cubes: DataFrame, radius_km: float) -> DataFrame:
    """Return candidate pairs ``(a, b)`` of level-0 cells. The grid geometry bounds the fan-out per cube."""
    # Wrap the scope in a struct to make the join null-safe.
    cubes = cubes.selectExpr(
        "struct(part.cell.node.scope) AS scope", "part.sample AS site", "part"
    )
    # Each sample is within the radius of all sites in its cube, so samples of connected cubes are at most three radii apart.
    search_radius = 3.0 * radius_km
    edge_km = 6.0 * radius_km
    join_keys = ["scope", *CUBE_COLUMNS]
    probes = _explode_candidate_cubes(cubes, search_radius, edge_km).select(
        *join_keys, F.col("part").alias("a")
    )
    candidates = cubes.withColumns(
        grid_cell_columns(to_cartesian("site"), edge_km)
    ).select(*join_keys, F.col("part").alias("b"))
    is_candidate_pair = (F.col("a.cell.node") < F.col("b.cell.node")) & (
        _min_box_distance_km("a.box", "b.box") <= radius_km
    )
    return probes.join(candidates, join_keys).where(is_candidate_pair).select("a", "b")


def _make_box(low: Column, high: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high"))


def _bounding_box(point_col: str) -> Column:
    """Return an aggregate expression for the axis-aligned bounding box of the group's points."""
    return _make_box(
        *(
            F.array(*[agg_func(F.col(point_col)[axis]) for axis in range(3)])
            for agg_func in (F.min, F.max)
        )
    )


def _min_box_distance_km(left_box: str, right_box: str) -> Column:
    """Return a lower bound on the Euclidean distance between two bounding boxes."""
    a, b = F.col(left_box), F.col(right_box)
    gaps = [
        F.greatest(a.low[axis] - b.high[axis], b.low[axis] - a.high[axis], F.lit(0.0))
        for axis in range(3)
    ]
    return F.sqrt(sum_columns(F.pow(gap, 2) for gap in gaps)) - _TOLERANCE_KM
