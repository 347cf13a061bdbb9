"""Test the graph and spatial operators against brute-force reference implementations."""

from __future__ import annotations

import math
from itertools import combinations, pairwise
from random import Random

import pytest

from contractflow.functions.geo import point
from contractflow.operators.graph import connected_components, resolve_chains
from contractflow.operators.spatial import (
    cluster_within_radius,
    find_nearest_within_radius,
)
from contractflow.runtime import create_local_df
from tests.tables import collect_sorted_rows


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def distance_km(a, b):
    (lat1, lon1), (lat2, lon2) = map(math.radians, a), map(math.radians, b)
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def make_clustered_points(seed, spread):
    """Generate dense clusters and isolated points scattered by ``spread`` degrees inland, on the antimeridian and at a pole."""
    rng, points = Random(seed), []
    for latitude, longitude in ((48.0, 16.0), (0.0, 180.0), (90 - spread, 0.0)):
        for _ in range(14):
            centre = latitude + rng.uniform(-spread, spread), longitude + rng.uniform(
                -spread, spread
            )
            for _ in range(rng.choice([1, 1, 25])):
                lat, lon = (
                    coord + rng.choice([0, rng.gauss(0, spread / 25)])
                    for coord in centre
                )
                points.append((min(lat, 90.0), (lon + 180) % 360 - 180))
    return points


def make_points_df(spark, points):
    df = create_local_df(
        spark,
        [(n, *coords) for n, coords in enumerate(points)],
        "id int, lat double, lon double",
    )
    return df.selectExpr("id", f"{point('lat', 'lon')} AS point")


def test_connected_components_of_shuffled_path_star_and_cycle(spark):
    nodes = Random(3).sample(range(1000), 260)
    edges = [
        *pairwise(nodes[:200]),
        *((nodes[200], leaf) for leaf in nodes[200:250]),
        *pairwise(nodes[250:] * 2),
    ]
    expected = [
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    ]
    assert collect_sorted_rows(
        connected_components(create_local_df(spark, edges, "a int, b int"))
    ) == sorted(expected)


def test_long_path_converges_to_one_component(spark):
    edges_df = spark.range(20_000).selectExpr("id", "id + 1")
    assert collect_sorted_rows(
        connected_components(edges_df).groupBy("root").count()
    ) == [(0, 20_000)]


def test_chains_are_classified_as_resolved_broken_or_circular(spark):
    long_chain = [(1, n, n - 1, 2.0) for n in range(1, 41)]
    invalid_chains = [
        (2, node, next_node, 2.0)
        for node, next_node in ((2, 1), (3, 2), (5, 5), (6, 7), (7, 8), (8, 6), (9, 6))
    ]
    edges_df = create_local_df(
        spark, long_chain + invalid_chains, "day int, node int, next int, factor double"
    )
    assert collect_sorted_rows(resolve_chains(edges_df, ["day"], "next = 0")) == [
        *((1, n, "resolved", n, 2.0**n) for n in range(1, 41)),
        *((2, n, "broken", None, None) for n in (2, 3)),
        *((2, n, "circular", None, None) for n in range(5, 10)),
    ]


@pytest.mark.parametrize("sparse", [2, 64], ids=["refined", "direct"])
def test_cluster_within_radius_matches_brute_force(spark, sparse):
    points = make_clustered_points(seed=sparse, spread=0.025)
    nearby_pairs = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if distance_km(points[a], points[b]) <= 1
    ]
    expected = reference_connected_components(range(len(points)), nearby_pairs)
    min_id_by_cluster = {}
    actual = collect_sorted_rows(
        cluster_within_radius(make_points_df(spark, points), 1, sparse), "id", "cluster"
    )
    assert {
        point_id: min_id_by_cluster.setdefault(cluster, point_id)
        for point_id, cluster in actual
    } == expected
    assert 3 < len(min_id_by_cluster) < 42


@pytest.mark.parametrize("sparse", [2, 64], ids=["refined", "direct"])
def test_find_nearest_within_radius_matches_brute_force(spark, sparse):
    points = [(-60.0, 0.0), *make_clustered_points(seed=sparse, spread=1.2)]
    expected = {}
    for query_id in range(0, len(points), 3):
        candidates = [
            (distance_km(points[query_id], points[n]), n)
            for n in range(query_id % 2, len(points), 2)
            if n % 3
        ]
        if min(candidates)[0] <= 50:
            expected[query_id] = min(candidates)
    points_df = make_points_df(spark, points).selectExpr("*", "id % 2 AS day")
    queries = points_df.filter("id % 3 = 0")
    candidates = points_df.filter("id % 3 > 0").withColumnRenamed("id", "offer")
    actual = queries.join(
        find_nearest_within_radius(queries, candidates, ["day"], 50, sparse),
        ["day", "point"],
    ).collect()
    assert {
        row.id: (pytest.approx(row.distance_km, abs=1e-9), row.offer) for row in actual
    } == expected
    assert 0 < len(expected) < queries.count()
