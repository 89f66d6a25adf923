"""Nearest-neighbour search on the sphere, with no distance limit.

Queries and targets have ``lon`` and ``lat`` columns, and targets also have an ``id``. Ties in
distance are broken by the smallest id.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from fieldfix.functions.sphere import EARTH_RADIUS_KM
from fieldfix.operators.joins import checkpoint_with_size
from fieldfix.operators.radius_search import with_nearest_within
from fieldfix.workspace import checkpoint

MAX_BROADCAST_TARGETS = 50_000
_NEAR_RADIUS_KM = 10

# Queries are processed in chunks of at most this many rows from the same grid cell.
_CHUNK_ROWS = 256
_CELLS_PER_EARTH_RADIUS = 8


def with_nearest(
    queries: DataFrame, targets: DataFrame, max_broadcast: int = MAX_BROADCAST_TARGETS
) -> DataFrame:
    """Add ``nearest_id`` and ``distance_km`` to each query. Return no rows if there are no targets.

    Up to ``max_broadcast`` distinct target points are broadcast, which avoids shuffling the
    queries. Larger target sets use a join-based search.
    """
    points = checkpoint_with_size(
        targets.groupBy("lon", "lat").agg(expr("min(id) AS id"))
    )
    if not 0 < points.count <= max_broadcast:
        return _find_nearest_by_join(queries, points.rows)
    search_udf = _make_broadcast_search_udf(points.rows)
    matched = queries.withColumn("_match", search_udf("lon", "lat"))
    return matched.selectExpr(*queries.columns, "_match.*")


def _find_nearest_by_join(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Search within a small radius first, then fall back to a global search for unmatched queries."""
    nearby_results = checkpoint(with_nearest_within(queries, points, _NEAR_RADIUS_KM))
    unmatched = nearby_results.filter("candidates = 0").select(*queries.columns)
    results = nearby_results.union(with_nearest_within(unmatched, points, math.inf))
    return results.filter("candidates > 0").drop("candidates")


def _make_broadcast_search_udf(points: DataFrame) -> Callable[[str, str], Column]:
    """Build a vectorised UDF that finds the nearest neighbour in a small, broadcast set of points.

    The helpers are nested so that they are serialised with it; executors need only NumPy and Arrow.
    """
    table = points.toArrow()
    broadcast_targets = points.sparkSession.sparkContext.broadcast(
        [table[name].to_numpy() for name in ("id", "lon", "lat")]
    )

    def to_unit_vectors(lon, lat):
        lon, lat = np.radians(lon), np.radians(lat)
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    def haversine_km(lon, lat, other_lon, other_lat):
        sin_half_dlat = np.sin(np.radians(other_lat - lat) / 2)
        sin_half_dlon = np.sin(np.radians(other_lon - lon) / 2)
        haversine = (
            sin_half_dlat**2
            + np.cos(np.radians(lat)) * np.cos(np.radians(other_lat)) * sin_half_dlon**2
        )
        return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))

    def split_into_chunks(vectors):
        """Split the indexes of ``vectors`` into small chunks of nearby points."""
        cell_ids = np.floor(vectors * _CELLS_PER_EARTH_RADIUS) @ [1, 1e3, 1e6]
        order = np.lexsort((vectors[:, 2], cell_ids))
        cell_starts = np.flatnonzero(np.diff(cell_ids[order])) + 1
        return np.split(
            order, np.union1d(cell_starts, np.arange(0, len(vectors), _CHUNK_ROWS))[1:]
        )

    def find_candidates(query_vectors, target_vectors):
        """Return index pairs of each query and its nearest targets, up to rounding error."""
        pairs = []
        for chunk in split_into_chunks(query_vectors):
            # By the triangle inequality, only targets this close to the centre can be nearest.
            centre = query_vectors[chunk].mean(axis=0)
            chunk_radius = np.linalg.norm(query_vectors[chunk] - centre, axis=1).max()
            centre_distances = np.sqrt(
                np.maximum(1 + centre @ centre - 2 * target_vectors @ centre, 0)
            )
            candidate_idx = np.flatnonzero(
                centre_distances <= centre_distances.min() + 2 * chunk_radius + 1e-6
            )
            cosines = query_vectors[chunk] @ target_vectors[candidate_idx].T
            rows, columns = np.nonzero(
                cosines >= cosines.max(axis=1, keepdims=True) - 1e-14
            )
            pairs.append([chunk[rows], candidate_idx[columns]])
        return np.concatenate(pairs, axis=1)

    @arrow_udf("nearest_id bigint, distance_km double")
    def search(lons: pa.Array, lats: pa.Array) -> pa.Array:
        ids, target_lon, target_lat = broadcast_targets.value
        lon, lat = lons.to_numpy(), lats.to_numpy()
        query_idx, target_idx = find_candidates(
            to_unit_vectors(lon, lat), to_unit_vectors(target_lon, target_lat)
        )
        distances_km = haversine_km(
            lon[query_idx],
            lat[query_idx],
            target_lon[target_idx],
            target_lat[target_idx],
        )
        order = np.lexsort((ids[target_idx], distances_km, query_idx))
        nearest_idx = order[np.unique(query_idx[order], return_index=True)[1]]
        fields = [ids[target_idx[nearest_idx]], distances_km[nearest_idx]]
        return pa.StructArray.from_arrays(fields, ["nearest_id", "distance_km"])

    # Otherwise a join on the result would copy the UDF into its null filter and evaluate it twice.
    return search.asNondeterministic()
