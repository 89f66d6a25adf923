"""Cluster points into zones with k-means, treating degrees as planar coordinates.

Lloyd's algorithm runs on all points in Spark. With poor initial centroids it converges slowly and
can reach a bad local optimum, so they come from the best of many runs on a bounded-size grid summary.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

Centroid = tuple[float, float]

_MAX_SUMMARY_CELLS = 4096
_MIN_CELL_SIZE = 1e-12
_KMEANS_RUNS = 12
_ITERATIONS_PER_RUN = 50

# Convergence tolerances for the distance from a centroid to its zone's mean, in degrees and zone radii.
_TOLERANCE_DEGREES = 0.05
_TOLERANCE_RADII = 0.05


def assign_zones(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the nearest centroid's 1-based ``zone_id``, ``centre_x``, ``centre_y`` and ``distance``."""
    centroids = centroids or [(0.0, 0.0)]
    distances = ", ".join(
        f"sqrt((x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D))"
        for x, y in centroids
    )
    xs, ys = (
        ", ".join(f"{value!r}D" for value in axis)
        for axis in zip(*centroids, strict=True)
    )
    return points.selectExpr("*", f"array({distances}) AS _distances").selectExpr(
        *points.columns,
        "array_min(_distances) AS distance",
        "int(array_position(_distances, array_min(_distances))) AS zone_id",
        f"element_at(array({xs}), zone_id) AS centre_x",
        f"element_at(array({ys}), zone_id) AS centre_y",
    )


def fit_zones(points: DataFrame, num_zones: int, seed: int = 0) -> list[Centroid]:
    """Return sorted centroids for ``num_zones`` non-empty zones, capped at one zone per point.

    ``points`` must hold distinct, valid ``x`` and ``y`` coordinates. It is scanned several times.
    """
    summary = _summarise_grid(points)
    if not len(summary):
        return []
    num_zones = min(num_zones, int(summary[:, 2].sum()))
    centroids = _choose_initial_centroids(
        summary, min(num_zones, len(summary)), np.random.default_rng(seed)
    )
    while True:
        zone_stats = _compute_zone_stats(points, centroids)
        # Reseed empty zones at the points farthest from their centroids.
        widest_zones = sorted(
            (zone for zone in zone_stats if zone.reach > 0),
            key=lambda zone: -zone.reach,
        )
        reseeded = [
            (zone.far_x, zone.far_y)
            for zone in widest_zones[: num_zones - len(zone_stats)]
        ]
        new_centroids = sorted(
            [*((zone.mean_x, zone.mean_y) for zone in zone_stats), *reseeded]
        )
        if (
            all(map(_has_converged, zone_stats)) and not reseeded
        ) or new_centroids == centroids:
            return centroids
        centroids = new_centroids


def _compute_zone_stats(points: DataFrame, centroids: list[Centroid]) -> list[Row]:
    """Collect the mean, RMS radius and farthest point of each non-empty zone."""
    return (
        assign_zones(points, centroids)
        .groupBy("centre_x", "centre_y")
        .agg(
            *(expr(f"avg({axis}) AS mean_{axis}") for axis in "xy"),
            *(expr(f"max_by({axis}, distance) AS far_{axis}") for axis in "xy"),
            expr("sqrt(avg(distance * distance)) AS radius"),
            expr("max(distance) AS reach"),
        )
        .collect()
    )


def _has_converged(zone: Row) -> bool:
    shift = math.dist((zone.centre_x, zone.centre_y), (zone.mean_x, zone.mean_y))
    return shift <= min(_TOLERANCE_DEGREES, _TOLERANCE_RADII * zone.radius)


def _summarise_grid(points: DataFrame) -> np.ndarray:
    """Return the mean x, mean y and point count of each non-empty grid cell.

    Each refinement factor is chosen so that the cell count cannot exceed ``_MAX_SUMMARY_CELLS``.
    """
    cell_size, cells = 361.0, None
    while (
        factor := math.isqrt(_MAX_SUMMARY_CELLS // (len(cells) if cells else 1))
    ) > 1:
        cell_size /= factor
        cells = (
            points.groupBy(
                *(expr(f"floor(({axis} + 180) / {cell_size!r}D)") for axis in "xy")
            )
            .agg(expr("avg(x) AS x"), expr("avg(y) AS y"), expr("count(*) AS points"))
            .select("x", "y", "points")
            .collect()
        )
        if cell_size < _MIN_CELL_SIZE or all(cell.points == 1 for cell in cells):
            break
    return np.array(sorted(cells), dtype=float)


def _choose_initial_centroids(
    summary: np.ndarray, num_zones: int, rng: np.random.Generator
) -> list[Centroid]:
    """Return the lowest-cost centroids from several weighted k-means++ runs on the summary.

    Points are represented as complex numbers.
    """
    cells = summary[:, 0] + 1j * summary[:, 1]
    weights = summary[:, 2]

    def run_kmeans() -> tuple[float, list[Centroid]]:
        centroids = rng.choice(cells, 1, p=weights / weights.sum())
        while len(centroids) < num_zones:
            costs = weights * np.abs(cells[:, None] - centroids).min(axis=1) ** 2
            centroids = np.append(centroids, rng.choice(cells, p=costs / costs.sum()))
        labels = None
        for _ in range(_ITERATIONS_PER_RUN):
            previous_labels, labels = labels, np.abs(cells[:, None] - centroids).argmin(
                axis=1
            )
            if np.array_equal(previous_labels, labels):
                break
            zone_weights = np.bincount(labels, weights, num_zones)
            x, y = (
                np.bincount(labels, weights * axis, num_zones)
                for axis in summary[:, :2].T
            )
            centroids = np.divide(
                x + 1j * y, zone_weights, out=centroids, where=zone_weights > 0
            )
        cost = weights @ np.abs(cells - centroids[labels]) ** 2
        return cost, sorted(
            (float(centroid.real), float(centroid.imag)) for centroid in centroids
        )

    return min(run_kmeans() for _ in range(_KMEANS_RUNS))[1]
