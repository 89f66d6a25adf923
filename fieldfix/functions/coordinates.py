"""Validation and repair of longitude/latitude pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fieldfix.rules import (
    COUNTRY_BOUNDING_BOXES,
    COUNTRY_SIGNS,
    LEVEL_COORDINATE_COLUMNS,
)


def is_present(coordinate: str) -> Column:
    """Check that a coordinate is populated. The source also uses NaN and zero to mean missing."""
    return expr(f"coalesce({coordinate} <> 0 AND NOT isnan({coordinate}), false)")


def is_in_range(lon: str, lat: str, max_latitude: int = 90) -> Column:
    """Check that a coordinate pair is within range (inclusive). NaN is out of range."""
    limit = max_latitude
    return expr(f"{lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -{limit} AND {limit}")


def is_usable(lon: str, lat: str) -> Column:
    """Check that a coordinate pair is usable as stored: populated and within range."""
    return is_in_range(lon, lat) & expr(f"{lon} <> 0 AND {lat} <> 0")


def select_most_precise_pair() -> Column:
    """Return the name and coordinates of the most precise level that has both values.

    Values from different levels are never mixed. Returns null if no level has a complete pair.
    """
    when_clauses = " ".join(
        f"""WHEN {lon} IS NOT NULL AND {lat} IS NOT NULL THEN
            struct('{level}' AS fuente_de_coordenadas,
                   {lon} AS typed_longitud, {lat} AS typed_latitud)"""
        for level, (lon, lat) in LEVEL_COORDINATE_COLUMNS.items()
    )
    return expr(f"CASE {when_clauses} END")


def fix_swapped_pair(lon: str, lat: str) -> tuple[str, str]:
    """Build SQL to order a complete pair as (lon, lat). In the supported countries, lon < lat."""
    return f"least({lon}, {lat})", f"greatest({lon}, {lat})"


def is_valid_after_repair(lon: str, lat: str) -> Column:
    """Check that a complete pair is in range after repair. Signs don't affect the result."""
    return is_in_range(*fix_swapped_pair(lon, lat))


def repair_pair(
    lon: str, lat: str, country: str, elsewhere: tuple[int, int] | None = None
) -> tuple[Column, Column]:
    """Apply the standard repair to a complete pair: fix swapped axes, then set the country's signs.

    Countries without a sign rule use the signs in ``elsewhere``, or keep the input signs if it is
    None. Use this on raw values only: it is not idempotent and can swap a repaired pair again.
    """

    def apply_sign(value: str, axis: int) -> Column:
        when_clauses = (
            f"WHEN '{name}' THEN {signs[axis]}" for name, signs in COUNTRY_SIGNS.items()
        )
        default_sign = elsewhere[axis] if elsewhere else f"signum({value})"
        return expr(
            f"abs({value}) * CASE {country} {' '.join(when_clauses)} ELSE {default_sign} END"
        )

    x, y = fix_swapped_pair(lon, lat)
    return apply_sign(x, 0), apply_sign(y, 1)


def repair_pair_by_country_bounds(lon: str, lat: str, country: str) -> Column:
    """Return the first candidate pair inside the country's bounding box, or null if there is none.

    Candidates are tried in order: as entered, latitude negated, axes swapped, and axes swapped with
    latitude negated. Longitudes are always west. The struct holds the candidate number and values.
    """
    candidates = [
        (f"-abs({x})", f"{sign}{y}")
        for x, y in ((lon, lat), (lat, lon))
        for sign in ("", "-")
    ]
    boxes = ", ".join(
        f"'{name}', array{box}" for name, box in COUNTRY_BOUNDING_BOXES.items()
    )
    west, east, south, north = (f"map({boxes})[{country}][{side}]" for side in range(4))
    when_clauses = " ".join(
        f"WHEN {x} BETWEEN {west} AND {east} AND {y} BETWEEN {south} AND {north}"
        f" THEN struct({number} AS candidate, {x} AS longitud, {y} AS latitud)"
        for number, (x, y) in enumerate(candidates, start=1)
    )
    return expr(f"CASE {when_clauses} END")
