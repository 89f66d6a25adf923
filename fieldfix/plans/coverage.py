"""Geographic and seasonal coverage of published trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, isnull

from fieldfix.functions.times import sowing_date_or_null
from fieldfix.schemas import HISTORY
from fieldfix.sources.tables import read_table

__all__ = ["region_rollup", "sowing_windows", "location_turnover"]


def region_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up trial, location and completeness counts by country, macro-region and sub-region.

    ``region_depth`` ranges from 0 for the grand total to 3. ``own_point_trials`` have trial-level
    coordinates, and ``undated_trials`` have only the placeholder sowing date. A location shared by
    two regions counts once in their parent.
    """
    region_columns = ["pais", "macro_region", "micro_region"]
    sum_columns = ["trials", "own_point_trials", "undated_trials"]
    per_location = (
        read_table(spark, tables, HISTORY)
        .groupBy(*region_columns, "longitud", "latitud")
        .agg(
            expr("count(*) AS trials"),
            expr("count_if(fuente_de_coordenadas = 'ensayo') AS own_point_trials"),
            count_if(isnull(sowing_date_or_null("fecha_de_siembra"))).alias(
                "undated_trials"
            ),
        )
    )
    # A rollup over empty input has no grand total, so add a row with zero counts.
    zero_row = spark.sql("SELECT NULL, NULL, NULL, NULL, NULL, 0L, 0L, 0L")
    return (
        per_location.union(zero_row)
        .rollup(*region_columns)
        .agg(
            expr(f"{len(region_columns)} - bit_count(grouping_id()) AS region_depth"),
            expr("count(DISTINCT longitud, latitud) AS locations"),
            *(expr(f"sum({name}) AS {name}") for name in sum_columns),
        )
        .filter("trials > 0 OR region_depth = 0")
        .selectExpr(
            "region_depth", *region_columns, "trials", "locations", *sum_columns[1:]
        )
    )


def sowing_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 10th, 50th and 90th percentile sowing dates per region, season and crop.

    Percentiles are actual sowing dates, excluding the placeholder date. The window runs over daily
    counts rather than individual trials, so large groups don't skew its partitions.
    """
    group_columns = ["pais", "macro_region", "id_anio", "tipo_semilla"]
    deciles = {"early_date": 1, "middle_date": 5, "late_date": 9}
    partition_clause = f"PARTITION BY {', '.join(group_columns)}"
    return (
        read_table(spark, tables, HISTORY)
        .withColumn("sown_on", sowing_date_or_null("fecha_de_siembra"))
        .filter("id_anio IS NOT NULL AND sown_on IS NOT NULL")
        .groupBy(*group_columns, "sown_on")
        .agg(expr("count(*) AS sown"))
        .selectExpr(
            "*",
            f"sum(sown) OVER ({partition_clause} ORDER BY sown_on) AS so_far",
            f"sum(sown) OVER ({partition_clause}) AS trials",
        )
        .groupBy(*group_columns, "trials")
        .agg(
            *(
                expr(
                    f"min(sown_on) FILTER (WHERE so_far * 10 >= trials * {decile}) AS {name}"
                )
                for name, decile in deciles.items()
            )
        )
    )


def location_turnover(spark: SparkSession, tables: str) -> DataFrame:
    """Count new, retained and returning locations per country and season.

    A location is a distinct point. It is retained if it was also used in the previous season, and
    returning if it was last used before that. The window has one row per location and season,
    regardless of the number of trials.
    """
    last_used_season = (
        "lag(id_anio) OVER (PARTITION BY pais, longitud, latitud ORDER BY id_anio)"
    )
    return (
        read_table(spark, tables, HISTORY)
        .filter("id_anio IS NOT NULL")
        .select("pais", "longitud", "latitud", "id_anio")
        .distinct()
        .selectExpr(
            "pais", "id_anio", f"bigint(id_anio) - {last_used_season} AS seasons_since"
        )
        .groupBy("pais", "id_anio")
        .agg(
            expr("count(*) AS locations"),
            expr("count_if(seasons_since IS NULL) AS new_locations"),
            expr("count_if(seasons_since = 1) AS kept_locations"),
            expr("count_if(seasons_since > 1) AS returned_locations"),
        )
    )
