"""Compare spatial search, clustering and medians with brute force on dense and edge-case points."""

import math

import numpy as np
import pytest

from fieldfix.operators.components import connected_components
from fieldfix.operators.medians import compute_geometric_medians
from fieldfix.operators.nearest import with_nearest
from fieldfix.operators.radius_search import (
    find_nearest_within_radius,
    with_nearest_within,
)
from fieldfix.operators.sites import cluster_points
from fieldfix.plans.proximity import locality_median_points
from tests.builders import make_history_row
from tests.helpers import make_df, haversine_km, collect_dicts, collect_sorted_tuples

KM_PER_DEGREE = 6371 * math.pi / 180


def make_edge_case_points(seed, cluster_size):
    """Generate a dense cluster, duplicates, points near a pole and across the antimeridian, and outliers."""
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [
            rng.normal((-60, -33), 0.004, (cluster_size, 2)),
            rng.normal((-60, -33), 0.00001, (cluster_size // 2, 2)),
            np.tile((-60.001, -33.001), (cluster_size // 4, 1)),
            np.column_stack([rng.uniform(-180, 180, 20), rng.uniform(89.995, 90, 20)]),
            np.column_stack(
                [rng.choice([-179.999, 179.999], 20), rng.normal(0, 0.003, 20)]
            ),
            rng.uniform((-180, -90), (180, 90), (20, 2)),
        ]
    )


def points(spark, coords):
    return make_df(
        spark,
        "id bigint, lon double, lat double",
        [(i, *point) for i, point in enumerate(coords)],
    )


def assert_nearest(rows, distances):
    for row in rows:
        assert row["nearest_id"] == distances[row["id"]].argmin()
        assert row["distance_km"] == pytest.approx(
            distances[row["id"]].min(), rel=1e-9, abs=0
        )


def reference_connected_components(num_nodes, edges):
    """Return the smallest node ID in each node's component, using label propagation."""
    labels, (src, dst) = np.arange(num_nodes), np.array(edges).T
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return labels


@pytest.mark.parametrize("points_per_cell", [8, 10_000])
def test_radius_search(spark, points_per_cell):
    queries = make_edge_case_points(1, 200)
    targets = make_edge_case_points(2, 600)
    distances = haversine_km(queries, targets)
    matches = collect_dicts(
        find_nearest_within_radius(
            points(spark, queries),
            points(spark, targets),
            ["id"],
            0.5,
            [],
            points_per_cell,
        )
    )
    expected_counts = {
        query_id: count
        for query_id, count in enumerate((distances <= 0.5).sum(axis=1))
        if count
    }
    assert {row["id"]: row["candidates"] for row in matches} == expected_counts
    assert_nearest(matches, distances)


def test_radius_search_preserves_unmatched_queries(spark):
    queries_df = points(spark, [(-60, -33), (-60, -33), (10, 10)])
    result_df = with_nearest_within(
        queries_df, points(spark, [(-60, -33)] * 2), 0.5
    ).drop("lon", "lat")
    assert collect_sorted_tuples(result_df) == [
        (0, 2, 0, 0.0),
        (1, 2, 0, 0.0),
        (2, 0, None, None),
    ]


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_nearest_at_any_distance(spark, max_broadcast):
    queries = make_edge_case_points(3, 400)
    targets = make_edge_case_points(4, 120)
    matches = collect_dicts(
        with_nearest(points(spark, queries), points(spark, targets), max_broadcast)
    )
    assert sorted(row["id"] for row in matches) == list(range(len(queries)))
    assert_nearest(matches, haversine_km(queries, targets))


def test_connected_components_of_permuted_path_and_star_graphs(spark):
    rng = np.random.default_rng(5)
    nodes = rng.permutation(900)
    edges = [(nodes[i], nodes[i + 1]) for i in range(599) if i % 300 != 299]
    edges += [(nodes[600], leaf) for leaf in nodes[601:]]
    rows = [(int(src), int(dst), int(rng.integers(1000))) for src, dst in edges]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint, tile bigint", rows)
    )
    labels = reference_connected_components(900, edges)
    assert collect_sorted_tuples(components_df) == [
        (node, label) for node, label in enumerate(labels) if node != label
    ]


def assert_clusters_match_reference(spark, coords):
    labels = reference_connected_components(
        len(coords), np.argwhere(haversine_km(coords, coords) <= 0.1)
    )
    cluster_sizes = np.bincount(labels)
    expected = [
        (point_id, label, cluster_sizes[label]) for point_id, label in enumerate(labels)
    ]
    assert collect_sorted_tuples(cluster_points(points(spark, coords), 0.1)) == expected


def test_clusters_scattered_points_and_long_chain(spark):
    lat_offsets = (
        np.cumsum([0.1001 if i == 250 else 0.0999 for i in range(500)]) / KM_PER_DEGREE
    )
    chain = np.column_stack([np.full(500, -58.0), lat_offsets - 30])
    assert_clusters_match_reference(
        spark,
        np.random.default_rng(6).permutation([*make_edge_case_points(7, 400), *chain]),
    )


def test_merges_dense_clusters_connected_only_by_last_point(spark):
    def make_dense_cluster(lon, north_km):
        return [(lon, -33 + north_km / KM_PER_DEGREE + i * 1e-9) for i in range(150)]

    coords = []
    for lon in np.arange(-60, -59.9, 0.01):
        coords += [
            *make_dense_cluster(lon, 0),
            *make_dense_cluster(lon, 0.101),
            make_dense_cluster(lon, 0.002)[0],
        ]
    assert_clusters_match_reference(spark, np.array(coords))


def grid_search_min_distance_sum(coords):
    """Approximate the minimum sum of distances to the points with a coarse-to-fine grid search."""
    centre = coords.mean(axis=0)
    span = np.ptp(coords, axis=0).max()
    grid = np.stack(np.meshgrid(*[np.linspace(-1, 1, 11)] * 2), axis=-1).reshape(-1, 2)
    for _ in range(60):
        candidates = centre + grid * span
        distance_sums = np.linalg.norm(candidates[:, None] - coords, axis=2).sum(axis=1)
        centre = candidates[distance_sums.argmin()]
        span = span * 0.6
    return distance_sums.min()


def test_geometric_medians_are_within_one_percent_of_optimum(spark):
    rng = np.random.default_rng(8)
    cluster = rng.normal((-60, -33), 0.01, (300, 2))
    point_sets = [
        cluster,
        np.concatenate([cluster, rng.uniform(-90, 90, (40, 2))]),
        np.concatenate([cluster, cluster[:299] + 50]),
        np.concatenate([np.tile((-60.0, -33.0), (100, 1)), cluster[:110] + 1]),
        np.column_stack([np.arange(50.0) ** 2 / 100, np.zeros(50)]),
        np.array([(0.0, 0.0), (1.0, 0.0), (0.0, 1.0)]),
        np.array([(-60.0, -33.0), (-60.0, math.nextafter(-33, 0))]),
        *(rng.standard_cauchy((size, 2)) for size in range(2, 30)),
    ]
    rows = [(group, x, y) for group, coords in enumerate(point_sets) for x, y in coords]
    medians = collect_sorted_tuples(
        compute_geometric_medians(
            make_df(spark, "g int, x double, y double", rows), ["g"]
        )
    )
    for (_, count, *median, distance_sum), coords in zip(
        medians, point_sets, strict=True
    ):
        assert count == len(coords)
        assert distance_sum == pytest.approx(
            np.linalg.norm(coords - median, axis=1).sum(), rel=1e-9, abs=0
        )
        assert distance_sum <= 1.01 * grid_search_min_distance_sum(coords)


def test_locality_medians_use_only_precise_points(spark, build):
    history = [make_history_row(trial_id, -60.1, -33.3) for trial_id in range(3)]
    history += [
        make_history_row(3, -10.0, -10.0, fuente_de_coordenadas="localidad"),
        make_history_row(4, math.nan, -33.0),
        make_history_row(5, -600.0, -33.0),
        make_history_row(6, localidad=None),
        make_history_row(7, -61.0, -34.0, localidad=""),
    ]
    medians_df = locality_median_points(spark, build(ensayo_historico=history))
    assert [row[3:] for row in collect_sorted_tuples(medians_df)] == [
        ("", 1, -61.0, -34.0, 0.0),
        ("Localidad 1", 3, -60.1, -33.3, 0.0),
    ]
