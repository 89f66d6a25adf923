"""Group points into sites by single-linkage clustering with a distance threshold.

Points are first binned into cubic grid cells small enough that any two points in a cell are
linked. Pairs within a cell are never generated, and each cell has a bounded number of neighbours,
so the resulting graph stays sparse regardless of point density.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, when

from fieldfix.functions.sphere import (
    AXES,
    TOLERANCE_KM,
    bounding_box,
    to_cartesian,
    chord_km,
    great_circle_km,
    vector_length,
)
from fieldfix.operators.components import connected_components
from fieldfix.operators.joins import join_group_columns, checkpoint_with_size
from fieldfix.operators.radius_search import POINTS_PER_CELL, find_nearest_within_radius
from fieldfix.workspace import checkpoint, checkpoint_with_totals

_CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]
_OTHER_CUBE_COLUMNS = [f"other_{name}" for name in _CUBE_COLUMNS]
_EDGE_COLUMNS = ["a", "b", "tile"]

# An edge spans at most this many cells along an axis.
_NEIGHBOUR_SPAN = 2
# Side lengths, in cells, of the blocks used as join keys and of the tiles merged within one task.
_BLOCK_SIZE = 8
_TILE_SIZE = 256


def cluster_points(points: DataFrame, link_km: float) -> DataFrame:
    """Return each point's ``id``, ``site_id`` (its site's smallest id) and ``site_points`` count.

    ``points`` must have a unique ``id``, plus ``lon`` and ``lat``.
    """
    cell_size = (chord_km(link_km) - TOLERANCE_KM) / math.sqrt(3)
    binned_points = points.withColumns(to_cartesian("lon", "lat")).selectExpr(
        "*", *(f"floor({axis} / {cell_size}D) AS cube_{axis}" for axis in AXES)
    )
    cells = checkpoint(
        binned_points.groupBy(*_CUBE_COLUMNS).agg(
            expr("min(id) AS node"),
            expr("count(*) AS points"),
            expr("min_by(lon, id) AS lon"),
            expr("min_by(lat, id) AS lat"),
            *bounding_box(),
        )
    )
    labelled_cells = cells.join(
        _find_connected_components(cells, binned_points, link_km), "node", "left"
    ).selectExpr(*_CUBE_COLUMNS, "points", "coalesce(component, node) AS site_id")
    sites = labelled_cells.groupBy("site_id").agg(expr("sum(points) AS site_points"))
    members = join_group_columns(
        binned_points.select("id", *_CUBE_COLUMNS),
        labelled_cells,
        _CUBE_COLUMNS,
        "points",
    )
    with_site_size = join_group_columns(
        members.select("id", "site_id"), sites, ["site_id"], "site_points"
    )
    return with_site_size.select("id", "site_id", "site_points")


def _find_connected_components(
    cells: DataFrame, binned_points: DataFrame, link_km: float
) -> DataFrame:
    """Return the connected components of the cell graph.

    Most neighbouring cells are linked by their representative (smallest id) points; the rest need
    a search over all their points. That search is expensive for dense cells, which are usually
    connected through other edges anyway, so it only runs for those still in different components.
    """
    pairs, totals = checkpoint_with_totals(
        _find_candidate_pairs(cells, link_km),
        sparse=expr("count_if(status = 'sparse')"),
        crowded=expr("count_if(status = 'crowded')"),
    )
    edges = pairs.filter("status = 'linked'").select(*_EDGE_COLUMNS)
    if totals["sparse"]:
        edges = edges.union(
            _find_linked_pairs(
                pairs.filter("status = 'sparse'"), binned_points, link_km
            )
        )
    components = connected_components(edges)
    if not totals["crowded"]:
        return components

    disconnected_pairs = checkpoint_with_size(
        pairs.filter("status = 'crowded'")
        .join(components.toDF("a", "site_a"), "a", "left")
        .join(components.toDF("b", "site_b"), "b", "left")
        .filter("coalesce(site_a, a) <> coalesce(site_b, b)")
    )
    if not disconnected_pairs.count:
        return components
    return connected_components(
        edges.union(_find_linked_pairs(disconnected_pairs.rows, binned_points, link_km))
    )


def _find_candidate_pairs(cells: DataFrame, link_km: float) -> DataFrame:
    """Return the pairs of cells whose bounding boxes are within ``link_km`` of each other.

    ``status`` is ``linked`` if their representative points are also within that distance, and
    otherwise ``crowded`` or ``sparse``, depending on their point counts.
    """
    block_cols = [f"block_{axis}" for axis in AXES]
    other_cells = cells.selectExpr(
        *(f"{name} AS other_{name}" for name in cells.columns),
        *(f"floor(cube_{axis} / {_BLOCK_SIZE}) AS block_{axis}" for axis in AXES),
    )
    for axis in AXES:
        first, last = (
            f"floor((cube_{axis} {sign} {_NEIGHBOUR_SPAN}) / {_BLOCK_SIZE})"
            for sign in "-+"
        )
        cells = cells.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS block_{axis}"
        )
    box_distance = vector_length(
        "greatest(other_min_{axis} - max_{axis}, min_{axis} - other_max_{axis}, 0)"
    )
    tile = f"xxhash64({', '.join(f'floor({name} / {_TILE_SIZE})' for name in _CUBE_COLUMNS)})"
    status = (
        when(
            great_circle_km("lon", "lat", "other_lon", "other_lat") <= link_km, "linked"
        )
        .when(greatest("points", "other_points") > POINTS_PER_CELL, "crowded")
        .otherwise("sparse")
    )
    return (
        cells.join(other_cells, block_cols)
        .filter(
            f"node > other_node AND {box_distance} <= {chord_km(link_km) + TOLERANCE_KM}D"
        )
        .withColumn("status", status)
        .selectExpr(
            "node AS a",
            "other_node AS b",
            f"{tile} AS tile",
            "status",
            *_CUBE_COLUMNS,
            *_OTHER_CUBE_COLUMNS,
        )
    )


def _find_linked_pairs(
    pairs: DataFrame, binned_points: DataFrame, link_km: float
) -> DataFrame:
    """Return the pairs of cells that have any points within ``link_km`` of each other."""
    points = binned_points.groupBy(*_CUBE_COLUMNS, "lon", "lat").agg(
        expr("min(id) AS id")
    )
    targets = points.withColumnsRenamed(
        dict(zip(_CUBE_COLUMNS, _OTHER_CUBE_COLUMNS, strict=True))
    )
    matches = find_nearest_within_radius(
        points.join(pairs, _CUBE_COLUMNS),
        targets.join(pairs, _OTHER_CUBE_COLUMNS, "left_semi"),
        keys=[*_EDGE_COLUMNS, "id"],
        radius_km=link_km,
        by=_OTHER_CUBE_COLUMNS,
    )
    return matches.select(*_EDGE_COLUMNS).distinct()
