"""Compare distributed operators with brute-force results on inputs that span many partitions."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from obsflow.analysis.geography import group_duplicate_locations, nearest_locations
from obsflow.analysis.revisions import reading_versions
from obsflow.functions.geo import make_site
from obsflow.operators.components import with_connected_component
from obsflow.operators.ranking import (
    order_statistics,
    with_dense_rank,
    with_global_row_number,
)
from obsflow.operators.skew import salted_join, split_skewed_keys
from obsflow.operators.spatial import (
    find_cube_edges,
    order_statistics_nearby,
    with_cube_node,
)
from obsflow.schemas import LOCATION_COLUMNS
from obsflow.sources.dataset import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.making import make_df, make_location

pytestmark = pytest.mark.usefixtures("many_slices")

GROUP_LIMITS = pytest.mark.parametrize(
    "limit", [10, 1000, 10_000], ids=["all sliced", "one sliced", "none sliced"]
)


def make_skewed_df(spark):
    """Build a DataFrame with one dominant group, where 5.0 and null each make up about a third of the values."""
    rng = random.Random(3)
    rows = [
        {
            "id": n,
            "group": rng.choice("aaaaaabc"),
            "value": rng.choice([None, 5.0, rng.randint(0, 99) / 10]),
        }
        for n in range(2000)
    ]
    return make_df(spark, {"id": "int", "group": "string", "value": "double"}, rows)


def group_nodes_by_label(pairs):
    groups = {}
    for node, label in pairs:
        groups.setdefault(label, set()).add(node)
    return sorted(map(sorted, groups.values()))


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        old_label, new_label = labels[a], labels[b]
        if old_label != new_label:
            labels = {
                node: new_label if label == old_label else label
                for node, label in labels.items()
            }
    return group_nodes_by_label(labels.items())


def haversine_km(a, b):
    dlat = math.radians(b["latitude"] - a["latitude"])
    dlon = math.radians(b["longitude"] - a["longitude"])
    cos_lat_product = math.cos(math.radians(a["latitude"])) * math.cos(
        math.radians(b["latitude"])
    )
    return (
        2
        * 6371
        * math.asin(
            min(1, math.sin(dlat / 2) ** 2 + cos_lat_product * math.sin(dlon / 2) ** 2)
            ** 0.5
        )
    )


def test_global_row_number_matches_unpartitioned_window(spark):
    order_by = [F.desc("value"), "id"]
    expected_df = make_skewed_df(spark).withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )
    assert (
        with_global_row_number(make_skewed_df(spark), order_by).collect()
        == expected_df.collect()
    )


@GROUP_LIMITS
def test_dense_rank_matches_window_when_ties_span_partitions(spark, limit):
    window = Window.partitionBy("group").orderBy(F.desc("value"))
    expected_df = make_skewed_df(spark).withColumn("rank", F.dense_rank().over(window))
    ranked_df = with_dense_rank(
        make_skewed_df(spark), ["group"], F.col("value"), ["id"], "rank", limit
    )
    assert_same_rows(ranked_df.collect(), expected_df.collect())


@GROUP_LIMITS
def test_order_statistics_match_sorted_list(spark, limit):
    counts_df = make_skewed_df(spark).dropna().withColumn("copies", F.col("id") % 3 + 1)
    size = F.col("size")
    positions = {
        "first": F.lit(0),
        "tenth": F.floor(size / 10),
        "last": size - 1,
        "beyond": size,
    }
    expected = []
    for group in "abc":
        values = sorted(
            row.value
            for row in counts_df.collect()
            if row.group == group
            for _ in range(row.copies)
        )
        expected.append(
            (group, len(values), values[0], values[len(values) // 10], values[-1], None)
        )
    assert_same_rows(
        order_statistics(counts_df, ["group"], positions, limit).collect(), expected
    )


def test_split_skewed_keys_preserves_all_rows(spark):
    regular_df, skewed_df = split_skewed_keys(
        make_skewed_df(spark), ["group"], limit=1200
    )
    assert {row.group for row in skewed_df.collect()} == {"a"}
    assert_same_rows(
        regular_df.union(skewed_df).select("id").collect(),
        make_skewed_df(spark).select("id").collect(),
    )
    assert split_skewed_keys(make_skewed_df(spark), ["group"])[1] is None


def test_salted_join_matches_plain_join_and_distributes_skewed_key(spark):
    left_df = (
        make_skewed_df(spark)
        .where("id < 30")
        .select("group", F.col("id").alias("left_id"))
    )
    right_df = make_skewed_df(spark)
    joined_df = salted_join(left_df, right_df, ["group"], rows_per_salt=20)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "group"))
    )
    assert (
        joined_df.select("group", F.spark_partition_id())
        .where("group = 'a'")
        .distinct()
        .count()
        == 8
    )


@pytest.mark.parametrize("group_limit", [6, 100])
def test_version_history_matches_reference_sql_for_skewed_keys(
    spark, sample_data, group_limit
):
    versions_df = reading_versions(
        read_table(spark, sample_data, "fetched_readings"), group_limit
    )
    assert_matches_sql(versions_df, "reading_versions", sample_data)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(200)] + [
        (300, node) for node in range(300, 400)
    ]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(150)]
    components_df = with_connected_component(
        spark.range(700).toDF("node"), spark.createDataFrame(edges, "a long, b long")
    )
    assert group_nodes_by_label(
        components_df.select("node", "component").collect()
    ) == find_connected_components(range(700), edges)


def test_nearest_locations_match_brute_force_across_densities(spark):
    rng = random.Random(11)
    sites = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    sites += [
        (20 + rng.random() * spread, 30 + rng.random() * spread)
        for spread in [1, 1e-3, 1e-7] * 60
    ]
    sites += [(20.0, 30.0)] * 100 + [
        (90.0, longitude) for longitude in range(-180, 181, 45)
    ]
    locations = [
        make_location(n, "x", *site)
        for n, site in enumerate(rng.sample(sites, len(sites)))
    ]
    expected = []
    for location in locations:
        candidates = [
            (haversine_km(location, other), other["location_id"])
            for other in locations
            if other is not location
        ]
        nearest = sorted(candidates, key=lambda pair: (round(pair[0], 6), pair[1]))[:3]
        expected += [
            (location["location_id"], rank, other_id, km)
            for rank, (km, other_id) in enumerate(nearest, 1)
        ]
    assert_same_rows(
        nearest_locations(make_df(spark, LOCATION_COLUMNS, locations)).collect(),
        expected,
    )


def test_nearest_locations_handles_antipodal_points(spark):
    locations = [
        make_location(1, "a", 10.0, 20.0),
        make_location(2, "b", -10.0, -160.0),
        make_location(3, "c", 91.0, 0.0),
    ]
    nearest_df = nearest_locations(make_df(spark, LOCATION_COLUMNS, locations)).drop(
        "distance_km"
    )
    assert_same_rows(nearest_df.collect(), [(1, 1, 2), (2, 1, 1)])


def test_duplicate_location_groups_match_pairwise_comparison(spark):
    rng = random.Random(13)
    locations = [
        make_location(n, f"Town {n}", rng.uniform(0, 0.4), rng.uniform(0, 0.4))
        for n in range(500)
    ]
    edges = [
        (a["location_id"], b["location_id"])
        for a, b in combinations(locations, 2)
        if haversine_km(a, b) <= 2
    ]
    grouped_df = group_duplicate_locations(make_df(spark, LOCATION_COLUMNS, locations))
    assert group_nodes_by_label(
        grouped_df.select("location_id", "group_id").collect()
    ) == find_connected_components(range(500), edges)


@pytest.mark.parametrize("apart_km", [1.9999, 2.01])
def test_dense_clusters_connect_only_if_a_site_pair_is_within_radius(spark, apart_km):
    deg_per_diagonal_km = math.degrees(1 / 6371) / math.sqrt(2)
    offsets_km = [0.2 * i / 300 for i in range(300)]
    sites = [(offset, offset) for offset in offsets_km] + [
        (offset + 2.01, offset - 2.01) for offset in offsets_km
    ]
    sites.append((offsets_km[170] + apart_km, offsets_km[170] - apart_km))
    locations = [
        make_location(
            n,
            "x",
            0.001 + north * deg_per_diagonal_km,
            0.001 + east * deg_per_diagonal_km,
        )
        for n, (north, east) in enumerate(sites)
    ]
    nodes_df = with_cube_node(
        make_df(spark, LOCATION_COLUMNS, locations).withColumn("site", make_site()),
        2.0,
        F.lit(0),
    )
    components_df = with_connected_component(
        nodes_df, find_cube_edges(nodes_df, 2.0, max_comparisons=500)
    )
    assert len(
        group_nodes_by_label(components_df.select("location_id", "component").collect())
    ) == (1 if apart_km < 2 else 2)


def test_nearby_order_statistics_match_sorted_lists(spark):
    rng = random.Random(17)
    points = [
        {
            "latitude": rng.random() * spread,
            "longitude": rng.random() * spread,
            "day": day,
            "value": rng.randrange(40),
        }
        for spread in [0, 0.01, 1, 1, 5] * 30
        for day in (1, 2)
    ]
    expected = set()
    for point in points:
        nearby = sorted(
            other["value"]
            for other in points
            if other["day"] == point["day"] and haversine_km(point, other) <= 50
        )
        expected.add(
            (
                point["latitude"],
                point["longitude"],
                point["day"],
                len(nearby),
                nearby[len(nearby) // 2],
                nearby[-1],
                None,
            )
        )
    schema = {"latitude": "double", "longitude": "double", "day": "int", "value": "int"}
    points_df = make_df(spark, schema, points).select(
        make_site().alias("site"), "day", "value"
    )
    positions = {
        "middle": F.floor(F.col("size") / 2),
        "last": F.col("size") - 1,
        "beyond": F.col("size"),
    }
    stats_df = order_statistics_nearby(
        points_df, ["day"], 50.0, positions, bucket_rows=7
    )
    assert sorted(
        collect_rows(stats_df.select("site.*", "day", "size", *positions))
    ) == sorted(expected)
