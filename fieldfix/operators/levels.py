"""Compare a trial's published point with its other coordinate levels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldfix.functions.coordinates import (
    is_present,
    is_in_range,
    repair_pair,
    is_valid_after_repair,
)
from fieldfix.functions.rows import build_stack_sql
from fieldfix.functions.sphere import great_circle_km
from fieldfix.rules import LEVEL_COORDINATE_COLUMNS

_SOUTH_WEST_SIGNS = (-1, -1)


def unpivot_levels(df: DataFrame) -> DataFrame:
    """Unpivot each row into one per ``coordinate_level``, with ``level_lon`` and ``level_lat``."""
    level_exprs = (
        f"'{level}' AS coordinate_level, {lon} AS level_lon, {lat} AS level_lat"
        for level, (lon, lat) in LEVEL_COORDINATE_COLUMNS.items()
    )
    return df.selectExpr("*", build_stack_sql(level_exprs))


def compute_level_offsets(history: DataFrame) -> DataFrame:
    """Return one row per trial and valid unused level, with ``distance_km`` to the published point.

    Coordinates are repaired first, so the distance is the error of falling back to that level.
    """
    lon, lat = repair_pair(
        "level_lon", "level_lat", "pais", elsewhere=_SOUTH_WEST_SIGNS
    )
    return (
        unpivot_levels(history.filter(is_in_range("longitud", "latitud")))
        .filter("coordinate_level <> fuente_de_coordenadas")
        .filter(is_present("level_lon") & is_present("level_lat"))
        .filter(is_valid_after_repair("level_lon", "level_lat"))
        .withColumns({"level_lon": lon, "level_lat": lat})
        .withColumn(
            "distance_km",
            great_circle_km("longitud", "latitud", "level_lon", "level_lat"),
        )
    )
