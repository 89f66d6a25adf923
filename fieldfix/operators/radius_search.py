"""Exact radius search: count the targets within a distance of each query and find the nearest.

Queries and targets have ``lon`` and ``lat`` columns, and targets also have an ``id``.

Targets are aggregated by location and indexed on a grid, and each query is joined to the cells its
radius overlaps. That alone would be quadratic in dense areas, so dense cells are recursively
subdivided. A query prunes the bounding boxes outside its radius, counts those fully inside it in
bulk, and descends only into those that cross the boundary or may contain its nearest target.
Cells that are skewed on the query side are salted instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, sequence

from fieldfix.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    TOLERANCE_KM,
    bounding_box,
    to_cartesian,
    chord_km,
    great_circle_km,
    vector_length,
)
from fieldfix.operators.joins import (
    SizedDataFrame,
    join_group_columns,
    checkpoint_with_size,
)
from fieldfix.workspace import checkpoint

POINTS_PER_CELL = 128

_CELL_SIDE_IN_RADII = 6
_SPLITS_PER_AXIS = 4


def with_nearest_within(
    queries: DataFrame,
    targets: DataFrame,
    radius_km: float,
    window: tuple[str, int] | None = None,
) -> DataFrame:
    """Add the ``candidates`` count, ``nearest_id`` and ``distance_km`` to each query.

    These are 0, null and null if no target is within the radius. Duplicate queries are searched
    once. ``window`` gives an integer column present in both tables, such as a day, and the maximum
    difference allowed between a query and a target in that column.
    """
    window_cols = [window[0]] if window else []
    query_keys = ["lon", "lat", *window_cols]
    query_counts = queries.groupBy(*query_keys).agg(expr("count(*) AS _queries"))
    probes = query_counts.drop("_queries")
    if window:
        column, max_diff = window
        window_values = explode(
            sequence(col(column) - max_diff, col(column) + max_diff)
        )
        probes = probes.withColumn("_window", window_values)
        targets = targets.withColumnRenamed(column, "_window")
    matches = find_nearest_within_radius(
        probes, targets, query_keys, radius_km, ["_window"] if window else []
    )
    results = query_counts.join(matches, query_keys, "left").fillna({"candidates": 0})
    return join_group_columns(queries, results, query_keys, "_queries").select(
        *queries.columns, "candidates", "nearest_id", "distance_km"
    )


def find_nearest_within_radius(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    radius_km: float = math.inf,
    by: Sequence[str] = (),
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return ``keys``, ``candidates``, ``nearest_id`` and ``distance_km`` for each matched query.

    Ties in distance are broken by the smallest id. Targets must match the query on the ``by``
    columns. Candidates are combined across query rows with the same ``keys`` but different ``by``
    values.
    """
    chord_radius = chord_km(radius_km)
    points = (
        targets.groupBy(*by, "lon", "lat")
        .agg(expr("min(id) AS _id"), expr("count(*) AS _weight"))
        .withColumns(to_cartesian("lon", "lat"))
    )
    points = _assign_grid_cells(points, by, chord_radius, margin=0).selectExpr(
        "_cell",
        "_id",
        "_weight",
        *(f"{name} AS _{name}" for name in ("lon", "lat", *AXES)),
    )
    probes = _assign_grid_cells(
        queries.withColumns(to_cartesian("lon", "lat")),
        by,
        chord_radius,
        chord_radius + TOLERANCE_KM,
    )
    probes = probes.selectExpr(*dict.fromkeys(["_cell", *keys, "lon", "lat", *AXES]))

    partial_results = []
    current_points = checkpoint_with_size(points)
    while (
        dense_cells := checkpoint_with_size(
            _find_dense_cells(current_points.rows, points_per_cell)
        )
    ).count:
        sparse_points = replace(
            current_points,
            rows=current_points.rows.join(dense_cells.join_side, "_cell", "left_anti"),
        )
        partial_results.append(
            _find_points_within_radius(probes, sparse_points, keys, radius_km)
        )
        current_points = checkpoint_with_size(
            _split_dense_cells(current_points.rows, dense_cells.join_side)
        )
        boxes = checkpoint(
            _find_candidate_boxes(probes, current_points.rows, keys, chord_radius)
        )
        partial_results.append(
            boxes.filter("NOT _enter").selectExpr(*keys, "_weight", "NULL AS _match")
        )
        probes = boxes.filter("_enter").selectExpr(*probes.columns)
    partial_results.append(
        _find_points_within_radius(probes, current_points, keys, radius_km)
    )

    return (
        reduce(DataFrame.union, partial_results)
        .groupBy(*keys)
        .agg(expr("sum(_weight) AS candidates"), expr("min(_match) AS _match"))
        .selectExpr(*keys, "candidates", "_match.nearest_id", "_match.distance_km")
    )


def _assign_grid_cells(
    df: DataFrame, by: Sequence[str], chord_radius: float, margin: float
) -> DataFrame:
    """Emit each row once per grid ``_cell`` within ``margin`` of it.

    Cell size is capped at an octant of the globe, so ``_cell`` is a usable join key at any radius.
    """
    max_coord = EARTH_RADIUS_KM + 1
    cell_size = min(
        _CELL_SIDE_IN_RADII * max(chord_radius, TOLERANCE_KM), max_coord + 1
    )
    index_cols = [f"_index_{axis}" for axis in AXES]
    for axis, name in zip(AXES, index_cols, strict=True):
        first = f"floor(greatest({axis} - {margin}D, -{max_coord}) / {cell_size}D)"
        last = f"floor(least({axis} + {margin}D, {max_coord}) / {cell_size}D)"
        index_expr = f"explode(sequence({first}, {last}))" if margin else first
        df = df.selectExpr("*", f"{index_expr} AS {name}")
    return df.selectExpr("*", f"xxhash64({', '.join([*by, *index_cols])}) AS _cell")


def _find_dense_cells(points: DataFrame, points_per_cell: int) -> DataFrame:
    """Return cells exceeding ``points_per_cell``, with their bounding cube's corner and side length."""
    extent = f"greatest({', '.join(f'max_{axis} - min_{axis}' for axis in AXES)})"
    return (
        points.groupBy("_cell")
        .agg(expr("count(*) AS _points"), *bounding_box("_"))
        .filter(f"_points > {points_per_cell} AND {extent} > {TOLERANCE_KM}")
        .selectExpr("_cell", *(f"min_{axis}" for axis in AXES), f"{extent} AS _extent")
    )


def _split_dense_cells(points: DataFrame, dense_cells: DataFrame) -> DataFrame:
    """Subdivide each dense cell's bounding cube and reassign its points to the child cells."""
    fractions = (f"(_{axis} - min_{axis}) / _extent" for axis in AXES)
    index_exprs = (
        f"least(floor({frac} * {_SPLITS_PER_AXIS}), {_SPLITS_PER_AXIS - 1})"
        for frac in fractions
    )
    return points.join(dense_cells, "_cell").selectExpr(
        "_cell AS _parent",
        f"xxhash64(_cell, {', '.join(index_exprs)}) AS _cell",
        *(name for name in points.columns if name not in ("_parent", "_cell")),
    )


def _find_candidate_boxes(
    probes: DataFrame, points: DataFrame, keys: Sequence[str], chord_radius: float
) -> DataFrame:
    """Join each probe to its cell's child boxes in range; ``_enter`` flags those to descend into."""
    boxes = points.groupBy("_parent", "_cell").agg(
        expr("sum(_weight) AS _weight"),
        *bounding_box("_"),
        *(expr(f"min_by(_{axis}, _id) AS one_{axis}") for axis in AXES),
    )
    min_distance = vector_length(
        "greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)"
    )
    max_distance = vector_length("greatest({axis} - min_{axis}, max_{axis} - {axis})")
    representative_distance = vector_length("{axis} - one_{axis}")
    nearest_upper_bound = (
        f"min({representative_distance}) OVER (PARTITION BY {', '.join(keys)})"
    )
    crosses_boundary = f"{max_distance} >= {chord_radius - TOLERANCE_KM}D"
    may_contain_nearest = f"{min_distance} <= {nearest_upper_bound} + {TOLERANCE_KM}"
    return (
        checkpoint_with_size(boxes)
        .matched_with(probes.withColumnRenamed("_cell", "_parent"), ["_parent"])
        .filter(f"{min_distance} <= {chord_radius + TOLERANCE_KM}D")
        .selectExpr(
            *probes.columns,
            "_weight",
            f"{crosses_boundary} OR {may_contain_nearest} AS _enter",
        )
    )


def _find_points_within_radius(
    probes: DataFrame, points: SizedDataFrame, keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Join each probe to the points in its cell and keep those within ``radius_km``."""
    chord_radius = chord_km(radius_km)
    chord = vector_length("{axis} - _{axis}")
    distance = great_circle_km("lon", "lat", "_lon", "_lat")
    within_radius = expr(f"{chord} <= {chord_radius + TOLERANCE_KM}D") & (
        expr(f"{chord} <= {chord_radius - TOLERANCE_KM}D") | (distance <= radius_km)
    )
    return (
        points.matched_with(probes, ["_cell"])
        .filter(within_radius)
        .withColumn("distance_km", distance)
        .selectExpr(
            *keys, "_weight", "struct(distance_km, _id AS nearest_id) AS _match"
        )
    )
