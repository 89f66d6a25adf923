"""Map datasets for the trials: markers, tile counts and GeoJSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, row_number, xxhash64

from fieldfix.functions.coordinates import is_in_range
from fieldfix.operators.running import with_row_number
from fieldfix.operators.summaries import markers
from fieldfix.plans.trials import trial_clean
from fieldfix.schemas import HISTORY
from fieldfix.sinks.geojson import export_features, read_features
from fieldfix.sources.tables import read_table
from fieldfix.workspace import create_work_folder

__all__ = ["map_markers", "map_marker_sample", "map_tile_counts", "map_geojson_export"]

_WEB_MERCATOR_MAX_LATITUDE = 85


def read_mappable_trials(spark: SparkSession, tables: str) -> DataFrame:
    """Read the history rows whose coordinates are within the valid range."""
    return read_table(spark, tables, HISTORY).filter(is_in_range("longitud", "latitud"))


def map_markers(spark: SparkSession, tables: str) -> DataFrame:
    """Return one marker per distinct location of the cleaned trials, with geometry and popup label.

    The label puts latitude first, e.g. ``Location: (-33.25, -60.0)<br>``.
    """
    return markers(trial_clean(spark, tables))


def map_marker_sample(
    spark: SparkSession, tables: str, per_country: int = 500
) -> DataFrame:
    """Return a uniform, deterministic sample of each country's locations, with its total count.

    The locations with the smallest hashes are selected. For a small sample, Spark's window group
    limit keeps only each task's top rows before shuffling by country. A larger sample is ranked
    using range partitioning.
    """
    locations = (
        read_mappable_trials(spark, tables)
        .select("pais", "longitud", "latitud")
        .distinct()
    )
    totals = locations.groupBy("pais").agg(expr("count(*) AS country_locations"))
    sort_keys = [xxhash64("longitud", "latitud"), "longitud", "latitud"]
    if per_country <= int(
        spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        sample_rank = row_number().over(Window.partitionBy("pais").orderBy(*sort_keys))
        ranked = locations.withColumn("draw", sample_rank)
    else:
        ranked = with_row_number(locations, "draw", sort_keys, ["pais"])
    return ranked.filter(f"draw <= {per_country}").drop("draw").join(totals, "pais")


def map_tile_counts(spark: SparkSession, tables: str, max_zoom: int = 12) -> DataFrame:
    """Count trials and distinct locations per map tile, rolling up lower zooms from ``max_zoom``.

    Tiles use Web Mercator numbering, with the origin in the north-west. Points beyond 85 degrees of
    latitude are excluded. A map can show these counts when there are too many markers to render.
    """
    tiles_per_axis = 2**max_zoom
    lat_radians = "radians(latitud)"
    tile_x = (
        f"least(floor({tiles_per_axis} * (longitud + 180) / 360), {tiles_per_axis - 1})"
    )
    tile_y = f"floor({tiles_per_axis} * (1 - ln(tan({lat_radians}) + 1 / cos({lat_radians})) / pi()) / 2)"
    return (
        read_table(spark, tables, HISTORY)
        .filter(is_in_range("longitud", "latitud", _WEB_MERCATOR_MAX_LATITUDE))
        .groupBy("longitud", "latitud")
        .agg(expr("count(*) AS trials"))
        .groupBy(expr(f"int({tile_x}) AS x"), expr(f"int({tile_y}) AS y"))
        .agg(expr("sum(trials) AS trials"), expr("count(*) AS locations"))
        .selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            *(
                expr(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}")
                for axis in "xy"
            ),
        )
        .agg(expr("sum(trials) AS trials"), expr("sum(locations) AS locations"))
    )


def map_geojson_export(
    spark: SparkSession, tables: str, path: str | None = None
) -> DataFrame:
    """Export the published trials as GeoJSON features by country, then read them back.

    ``feature`` holds one raw line of the export, and the other columns are parsed from it. Trials
    with out-of-range coordinates aren't exported.
    """
    path = path or create_work_folder(spark, "geojson") / "export"
    export_features(read_table(spark, tables, HISTORY), path)
    return read_features(spark, path)
