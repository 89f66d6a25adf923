"""Distance calculations on a spherical Earth model.

Spatial searches use Earth-centered Cartesian coordinates in km. A 3D grid over these coordinates
needs no special handling at the poles or the antimeridian, and chord length increases
monotonically with great-circle distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")
# Allows for floating-point error in Euclidean bounds; haversine distance resolves borderline cases.
TOLERANCE_KM = 1e-8


def great_circle_km(lon: str, lat: str, other_lon: str, other_lat: str) -> Column:
    """Compute the haversine distance between two points. Identical points give exactly 0."""
    lat_term = f"sin(radians({other_lat} - {lat}) / 2)"
    lon_term = f"sin(radians({other_lon} - {lon}) / 2)"
    haversine = f"{lat_term} * {lat_term} + cos(radians({lat})) * cos(radians({other_lat})) * ({lon_term} * {lon_term})"
    clamped = f"if({haversine} > 1, 1, {haversine})"
    return expr(f"{2 * EARTH_RADIUS_KM} * asin(sqrt({clamped}))")


def to_cartesian(lon: str, lat: str) -> dict[str, Column]:
    """Convert a longitude and latitude to Cartesian ``x``, ``y`` and ``z``."""
    xy_radius = f"{EARTH_RADIUS_KM} * cos(radians({lat}))"
    return {
        "x": expr(f"{xy_radius} * cos(radians({lon}))"),
        "y": expr(f"{xy_radius} * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_KM} * sin(radians({lat}))"),
    }


def chord_km(arc_km: float) -> float:
    """Convert the great-circle distance ``arc_km`` to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def vector_length(component_template: str) -> str:
    """Build SQL for a Euclidean norm from a component template with an ``{axis}`` placeholder."""
    components = (component_template.format(axis=axis) for axis in AXES)
    return f"sqrt({' + '.join(f'({value}) * ({value})' for value in components)})"


def bounding_box(prefix: str = "") -> list[Column]:
    """Build the ``min_x`` to ``max_z`` aggregates over the Cartesian columns with ``prefix``."""
    return [
        expr(f"{agg}({prefix}{axis}) AS {agg}_{axis}")
        for axis in AXES
        for agg in ("min", "max")
    ]
