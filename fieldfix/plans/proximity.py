"""Spatial proximity queries over trials, lots and localities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from fieldfix.functions.coordinates import is_usable
from fieldfix.functions.times import sowing_date_or_null
from fieldfix.operators.medians import compute_geometric_medians
from fieldfix.operators.nearest import with_nearest
from fieldfix.operators.radius_search import with_nearest_within
from fieldfix.operators.sites import cluster_points
from fieldfix.plans.maps import read_mappable_trials
from fieldfix.rules import FEED
from fieldfix.schemas import HISTORY, LOCALITIES, LOTS, UNIFIED, Table
from fieldfix.sources.tables import read_lookup, read_table

__all__ = [
    "nearest_locality",
    "nearest_lot",
    "cross_source_matches",
    "lot_site_clusters",
    "locality_median_points",
]


def _read_usable_points(spark: SparkSession, tables: str, table: Table) -> DataFrame:
    df = read_table(spark, tables, table).filter(is_usable("longitud", "latitud"))
    return df.withColumnsRenamed({"longitud": "lon", "latitud": "lat"})


def nearest_locality(spark: SparkSession, tables: str) -> DataFrame:
    """Find each published trial's nearest active locality and compare it with the recorded one.

    Uses great-circle distance with no radius limit, breaking ties by smallest id. Where
    ``same_name`` is false, either the coordinates or the recorded locality may be wrong.
    """
    trials = _read_usable_points(spark, tables, HISTORY).select(
        "id_ensayo", "localidad", "lon", "lat"
    )
    localities = _read_usable_points(spark, tables, LOCALITIES).filter("activo = 1")
    locality_names = read_lookup(spark, tables, LOCALITIES).selectExpr(
        "id AS nearest_id", "nombre"
    )
    return (
        with_nearest(trials, localities)
        .join(locality_names, "nearest_id")
        .selectExpr(
            "id_ensayo",
            "nearest_id AS id_localidad",
            "distance_km",
            "coalesce(nombre = localidad, false) AS same_name",
        )
    )


def nearest_lot(spark: SparkSession, tables: str, radius_km: float = 0.5) -> DataFrame:
    """Suggest a nearby lot for each trial that has its own coordinates but no lot.

    ``candidates`` counts the lots within ``radius_km``, and ``id_lote`` is the nearest, with ties
    broken by smallest id. Trials with no candidates are still returned.
    """
    trials = (
        _read_usable_points(spark, tables, HISTORY)
        .filter("lote IS NULL AND fuente_de_coordenadas = 'ensayo'")
        .select("id_ensayo", "lon", "lat")
    )
    matches = with_nearest_within(
        trials, _read_usable_points(spark, tables, LOTS), radius_km
    )
    return matches.selectExpr(
        "id_ensayo", "candidates", "nearest_id AS id_lote", "distance_km"
    )


def cross_source_matches(
    spark: SparkSession, tables: str, radius_km: float = 0.2, days: int = 3
) -> DataFrame:
    """Match rows from other feeds to this feed's trials by distance and sowing date.

    Matches are probably duplicate records of the same plot. ``candidates`` counts this feed's
    trials within ``radius_km`` and ``days``, and ``matched_id`` is the nearest. Rows with a null or
    placeholder sowing date are excluded.
    """
    eligible_rows = (
        read_table(spark, tables, UNIFIED)
        .filter(is_usable("lon", "lat"))
        .withColumn("sown", unix_date(sowing_date_or_null("fch_d_smb")))
        .filter("sown IS NOT NULL")
    )
    feed_rows = eligible_rows.filter(f"fuente = '{FEED}'").selectExpr(
        "id_ensay AS id", "lon", "lat", "sown"
    )
    other_feed_rows = eligible_rows.filter(f"fuente <> '{FEED}'").select(
        *UNIFIED.key, "lon", "lat", "sown"
    )
    return (
        with_nearest_within(
            other_feed_rows, feed_rows, radius_km, window=("sown", days)
        )
        .filter("candidates > 0")
        .selectExpr(
            *UNIFIED.key, "candidates", "nearest_id AS matched_id", "distance_km"
        )
    )


def lot_site_clusters(
    spark: SparkSession, tables: str, link_km: float = 0.1
) -> DataFrame:
    """Cluster lots into physical sites, grouping those re-registered at or near the same location.

    Lots within ``link_km`` of each other are linked, and each connected component is a site,
    identified by its smallest lot id. Lots without usable coordinates are excluded.
    """
    sites = cluster_points(
        _read_usable_points(spark, tables, LOTS).select("id", "lon", "lat"), link_km
    )
    return sites.toDF("id_lote", "site_id", "site_lots")


def locality_median_points(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate an outlier-resistant position for each locality from its precisely located trials.

    The position is the geometric median, treating degrees as planar coordinates, of the trials
    whose coordinates don't come from the locality itself. Their ``total_distance`` from it is
    within 1% of the minimum.
    """
    locality_keys = ["pais", "macro_region", "micro_region", "localidad"]
    trials = (
        read_mappable_trials(spark, tables)
        .filter("localidad IS NOT NULL AND fuente_de_coordenadas <> 'localidad'")
        .selectExpr(*locality_keys, "id_ensayo", "longitud AS x", "latitud AS y")
    )
    medians = compute_geometric_medians(trials, locality_keys)
    return medians.toDF(
        *locality_keys, "trials", "longitud", "latitud", "total_distance"
    )
