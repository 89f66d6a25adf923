"""Approximate geometric medians for groups of any size in a fixed number of passes.

The coordinate-wise median has a total distance within a factor of sqrt(2) of the optimum. Points
are binned on a log-polar grid around it, where cell width is a fixed fraction of the radius. This
changes the total distance to any point by at most that fraction of the optimum, and bounds the
number of cells regardless of row count. The weighted median of the cells is then solved in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from fieldfix.operators.joins import join_group_columns

# Together these keep the total distance within 1% of the optimum.
_CELL_WIDTH = 0.008
_SOLVER_TOLERANCE = 0.001


def compute_geometric_medians(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``points`` count, ``median_x``, ``median_y`` and ``total_distance``.

    The input must have planar coordinates ``x`` and ``y`` and non-null ``keys``.
    """
    group_cols = [*keys, "points", "origin_x", "origin_y"]
    origins = points.groupBy(*keys).agg(
        expr("count(*) AS points"),
        *(
            expr(f"percentile_approx({axis}, 0.5, 1000) AS origin_{axis}")
            for axis in "xy"
        ),
    )
    cells = (
        join_group_columns(points, origins, keys, "points")
        .selectExpr(*group_cols, "x - origin_x AS dx", "y - origin_y AS dy")
        .groupBy(
            *group_cols,
            expr(f"floor(ln(hypot(dx, dy)) / {_CELL_WIDTH}D)"),
            expr(f"floor(atan2(dy, dx) / {_CELL_WIDTH}D)"),
        )
        .agg(expr("struct(avg(dx) AS dx, avg(dy) AS dy, count(*) AS weight) AS cell"))
    )
    medians = (
        cells.groupBy(*group_cols)
        .agg(expr("collect_list(cell) AS cells"))
        .withColumn("shift", _make_weighted_median_udf()("cells"))
        .selectExpr(
            *keys,
            "points",
            "origin_x + shift.dx AS median_x",
            "origin_y + shift.dy AS median_y",
        )
    )
    return (
        join_group_columns(points, medians, keys, "points")
        .groupBy(*medians.columns)
        .agg(expr("sum(hypot(x - median_x, y - median_y)) AS total_distance"))
    )


def _make_weighted_median_udf() -> Callable[[str], Column]:
    """Build a UDF that runs Weiszfeld's algorithm on a whole Arrow batch of groups at once.

    Points are represented as complex numbers, normalised by the group's mean distance from its
    origin. A group converges when its total distance is within tolerance of a lower bound on the
    optimum. The helpers are nested so that they are serialised with the UDF.
    """
    smoothing = _SOLVER_TOLERANCE / 10

    def sum_by_group(values, sizes):
        return np.add.reduceat(values, np.cumsum(sizes) - sizes)

    def compute_step(offsets, weights, sizes):
        """Return each group's next update and a mask of the unconverged groups."""
        distances = np.abs(offsets)
        inv_dist_weights = weights / np.hypot(distances, smoothing)
        neg_gradient = sum_by_group(inv_dist_weights * offsets, sizes)
        # The per-point directions, centred and scaled into the unit ball, are dual feasible.
        correction = (neg_gradient.conj() * sum_by_group(weights * offsets, sizes)).real
        lower_bound = (
            sum_by_group(inv_dist_weights * distances**2, sizes) - correction
        ) / (1 + np.abs(neg_gradient))
        unconverged = sum_by_group(weights * distances, sizes) > lower_bound * (
            1 + _SOLVER_TOLERANCE
        )
        return neg_gradient / sum_by_group(inv_dist_weights, sizes), unconverged

    def solve(points, weights, sizes):
        medians = np.zeros(len(sizes), complex)
        active = np.arange(len(sizes))
        while len(active):
            updates, unconverged = compute_step(
                points - np.repeat(medians[active], sizes), weights, sizes
            )
            medians[active[unconverged]] += updates[unconverged]
            point_mask = np.repeat(unconverged, sizes)
            points = points[point_mask]
            weights = weights[point_mask]
            active = active[unconverged]
            sizes = sizes[unconverged]
        return medians

    @arrow_udf("dx double, dy double")
    def weighted_median(groups: pa.Array) -> pa.Array:
        sizes = groups.value_lengths().to_numpy()
        dx, dy, weights = (field.to_numpy() for field in groups.flatten().flatten())
        weights = weights / np.repeat(sum_by_group(weights, sizes), sizes)
        scales = sum_by_group(weights * np.hypot(dx, dy), sizes)
        point_scales = np.repeat(np.where(scales > 0, scales, 1), sizes)
        medians = solve(dx / point_scales + 1j * (dy / point_scales), weights, sizes)
        shifts = [medians.real * scales, medians.imag * scales]
        return pa.StructArray.from_arrays(shifts, ["dx", "dy"])

    return weighted_median
