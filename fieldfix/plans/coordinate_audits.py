"""Coordinate audits covering repairs, coverage by level and stored points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fieldfix.functions.coordinates import repair_pair_by_country_bounds
from fieldfix.functions.geometry import decode_point
from fieldfix.functions.rows import unpack_struct
from fieldfix.operators.counters import HAS_PAIR, IS_RESIGNED, IS_SWAPPED
from fieldfix.operators.levels import unpivot_levels, compute_level_offsets
from fieldfix.plans.trials import read_assessed_trials, trial_preprocess
from fieldfix.rules import COUNTRY_BOUNDING_BOXES, SRID
from fieldfix.schemas import HISTORY, UNIFIED
from fieldfix.sources.tables import read_table

__all__ = [
    "coordinate_repair_trace",
    "coordinate_repair_counts",
    "coordinate_level_coverage",
    "coordinate_repair_by_bounds",
    "history_outside_country",
    "geometry_decode_audit",
    "level_disagreement",
]


def coordinate_repair_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Return each row's coordinate source level, raw pair, applied repairs and outcome.

    Includes every row with a selected pair, even those later rejected as ``out_of_range``.
    """
    return (
        read_assessed_trials(spark, tables)
        .filter(HAS_PAIR)
        .selectExpr(
            "id_ensayo",
            "pais",
            "fuente_de_coordenadas",
            "typed_longitud",
            "typed_latitud",
            f"{IS_SWAPPED} AS swapped",
            f"{IS_RESIGNED} AS sign_fixed",
            "longitud",
            "latitud",
            "outcome",
        )
    )


def coordinate_repair_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the selected pairs that are swapped, sign-corrected or rejected, per country and level.

    A row can count under several repairs; ``untouched`` counts those that need none. High repair
    rates indicate poor data entry.
    """
    repair_conditions = {
        "swapped": IS_SWAPPED,
        "sign_fixed": IS_RESIGNED,
        "out_of_range": "outcome = 'out_of_range'",
    }
    is_untouched = f"NOT ({' OR '.join(repair_conditions.values())})"
    count_conditions = {
        "trial_rows": "true",
        **repair_conditions,
        "untouched": is_untouched,
    }
    return (
        read_assessed_trials(spark, tables)
        .filter(HAS_PAIR)
        .groupBy("pais", "fuente_de_coordenadas")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )


def coordinate_level_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows with complete, partial or missing coordinates per country, season and level.

    Zero, NaN and unparseable text count as missing. Signs and ranges aren't validated.
    """
    non_null_count = "int(level_lon IS NOT NULL) + int(level_lat IS NOT NULL)"
    buckets = {"complete_rows": 2, "half_rows": 1, "empty_rows": 0}
    return (
        unpivot_levels(trial_preprocess(spark, tables))
        .groupBy("pais", "id_anio", "coordinate_level")
        .agg(
            *(
                expr(f"count_if({non_null_count} = {n}) AS {name}")
                for name, n in buckets.items()
            )
        )
    )


def coordinate_repair_by_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Repair each selected pair using its country's bounding box instead of its signs.

    The standard repair transposes unsigned pairs and mirrors northern Brazil into the south. Here
    the longitude is made negative, and ``candidate`` identifies the first variant inside the box: 1
    as entered, 2 with the latitude negated, 3 swapped, 4 swapped with the latitude negated. It is
    null if no variant is inside.
    """
    raw_columns = ("typed_longitud", "typed_latitud")
    return (
        read_assessed_trials(spark, tables)
        .filter("id_ensayo IS NOT NULL AND fuente_de_coordenadas IS NOT NULL")
        .select("id_ensayo", "pais", *raw_columns)
        .distinct()
        .select("*", unpack_struct(repair_pair_by_country_bounds(*raw_columns, "pais")))
    )


def history_outside_country(spark: SparkSession, tables: str) -> DataFrame:
    """Return published points outside their country's bounding box, with any in-bounds correction.

    Most are unsigned pairs that the standard repair transposed; a resync using the bounding-box
    repair corrects those.
    """
    return (
        read_table(spark, tables, HISTORY)
        .filter(f"pais IN {tuple(COUNTRY_BOUNDING_BOXES)}")
        .selectExpr(
            "id_ensayo",
            "pais",
            "longitud AS stored_longitud",
            "latitud AS stored_latitud",
        )
        .select(
            "*",
            unpack_struct(
                repair_pair_by_country_bounds(
                    "stored_longitud", "stored_latitud", "pais"
                )
            ),
        )
        .filter("NOT (longitud <=> stored_longitud AND latitud <=> stored_latitud)")
        .drop("candidate")
    )


def geometry_decode_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Decode each unified row's geometry and validate it against the coordinate columns.

    The ``status`` is the first that applies: ``missing``, ``unreadable`` (not a little-endian
    point), ``empty`` (NaN), ``wrong_srid`` (not WGS-84), ``no_columns`` (null ``lon`` or ``lat``),
    ``ok``, ``flipped`` (x and y swapped) or ``moved``.
    """
    is_empty = "isnan(x) OR isnan(y)"
    return (
        read_table(spark, tables, UNIFIED)
        .select("*", unpack_struct(decode_point("geometry_hex")))
        .selectExpr(
            "id_ensay",
            "fuente",
            "srid",
            f"if({is_empty}, NULL, x) AS x",
            f"if({is_empty}, NULL, y) AS y",
            f"""CASE WHEN geometry_hex IS NULL THEN 'missing'
                     WHEN x IS NULL THEN 'unreadable'
                     WHEN {is_empty} THEN 'empty'
                     WHEN srid IS DISTINCT FROM {SRID} THEN 'wrong_srid'
                     WHEN lon IS NULL OR lat IS NULL THEN 'no_columns'
                     WHEN x = lon AND y = lat THEN 'ok'
                     WHEN x = lat AND y = lon THEN 'flipped'
                     ELSE 'moved' END AS status""",
        )
    )


def level_disagreement(
    spark: SparkSession, tables: str, threshold_km: float = 50
) -> DataFrame:
    """Compute each published point's distance to the trial's other levels and flag outliers.

    Returns one row for each other level with a usable pair, which is repaired first. A trial that
    is far from its own lot, farm and locality probably has incorrect coordinates.
    """
    return compute_level_offsets(read_table(spark, tables, HISTORY)).selectExpr(
        "id_ensayo",
        "coordinate_level",
        "pais",
        "distance_km",
        f"distance_km > {threshold_km} AS suspect",
    )
