"""Approximate aggregates that scan once and shuffle only fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fieldfix.functions.rows import build_stack_sql
from fieldfix.plans.coordinate_audits import level_disagreement
from fieldfix.schemas import ATTRIBUTES, UNIFIED
from fieldfix.sources.tables import read_table

__all__ = [
    "approx_distinct_locations",
    "approx_offset_quantiles",
    "approx_frequent_values",
]

# 2**15 registers give a standard error of 0.6%.
_HLL_PRECISION = 15
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Enough counters to keep each value's count error below 0.1% of its attribute's rows.
_MAX_TRACKED_VALUES = 3000
_FREQUENCY_THRESHOLD = 0.0075


def approx_distinct_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each feed's distinct location count, per season and across all seasons.

    ``trials`` is exact. A point used in several seasons counts once in the ``all_seasons`` row.
    """
    grouping_exprs = [
        "false AS all_seasons, id_anio",
        "true AS all_seasons, int(NULL) AS id_anio",
    ]
    return (
        read_table(spark, tables, UNIFIED)
        .na.drop(subset=["lon", "lat"])
        .groupBy("fuente", "id_anio")
        .agg(
            expr("count(*) AS trials"),
            expr(f"hll_sketch_agg(xxhash64(lon, lat), {_HLL_PRECISION}) AS sketch"),
        )
        .selectExpr("fuente", "trials", "sketch", build_stack_sql(grouping_exprs))
        .groupBy("fuente", "all_seasons", "id_anio")
        .agg(
            expr("sum(trials) AS trials"),
            expr(
                "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(trials)) AS locations"
            ),
        )
    )


def approx_offset_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the error of falling back to each level, as its distance from the published point.

    Returns the median and the 90th and 99th percentiles in km, per country and level.
    """
    quantiles_expr = (
        f"percentile_approx(distance_km, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        level_disagreement(spark, tables)
        .groupBy("pais", "coordinate_level")
        .agg(expr("count(*) AS trials"), expr(f"{quantiles_expr} AS km"))
        .selectExpr("*", "km[0] AS p50_km", "km[1] AS p90_km", "km[2] AS p99_km")
        .drop("km")
    )


def approx_frequent_values(spark: SparkSession, tables: str) -> DataFrame:
    """Find each attribute's frequent values: all with at least 1% of its rows, none under 0.5%.

    These are typically placeholders, copied coordinates and overused farms. ``attribute_rows`` is
    the exact count of the attribute's active values.
    """
    top_k = int(2 / _FREQUENCY_THRESHOLD)
    return (
        read_table(spark, tables, ATTRIBUTES)
        .filter(
            "activo = 1 AND id_dato_complementario IS NOT NULL AND valor IS NOT NULL"
        )
        .groupBy("id_dato_complementario")
        .agg(
            expr("count(*) AS attribute_rows"),
            expr(f"approx_top_k(valor, {top_k}, {_MAX_TRACKED_VALUES}) AS frequent"),
        )
        .selectExpr("*", "inline(frequent) AS (valor, estimated_rows)")
        .filter(f"estimated_rows >= attribute_rows * {_FREQUENCY_THRESHOLD}")
        .select("id_dato_complementario", "valor", "attribute_rows", "estimated_rows")
    )
