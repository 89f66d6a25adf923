"""Export published trials as newline-delimited GeoJSON, partitioned by country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from fieldfix.files import HadoopDirectory, OwnedDirectory
from fieldfix.functions.coordinates import is_in_range
from fieldfix.functions.rows import unpack_struct
from fieldfix.functions.times import sowing_date_or_null

_PROPERTIES = {
    "id_ensayo": "bigint",
    "pais": "string",
    "localidad": "string",
    "fuente_de_coordenadas": "string",
    "sown_on": "date",
}
_FEATURE_SCHEMA = (
    "geometry struct<coordinates: array<double>>, properties struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in _PROPERTIES.items())
    + ">"
)


def export_features(history_df: DataFrame, path: str) -> str:
    """Replace the export at ``path`` with these trials, partitioned by country; return the path.

    Every task writes its own file per country, so a large country needs no shuffle. The export is
    written under ``<path>.archive`` and moved into place when it is complete. Any previous export
    is moved to that archive, so nothing is deleted, and other files in ``path`` are left untouched.
    """
    feature_sql = f"""to_json(struct(
        'Feature' AS type,
        struct('Point' AS type, array(longitud, latitud) AS coordinates) AS geometry,
        struct({", ".join(_PROPERTIES)}) AS properties))"""
    features_df = (
        history_df.filter(is_in_range("longitud", "latitud"))
        .withColumn("sown_on", sowing_date_or_null("fecha_de_siembra"))
        .selectExpr("url_encode(pais) AS country", f"{feature_sql} AS feature")
    )
    spark = history_df.sparkSession
    export_dir = HadoopDirectory(spark, HadoopDirectory(spark, path).qualified())
    archive_dir = OwnedDirectory(spark, f"{export_dir.path}.archive", "export")
    features_df.write.partitionBy("country").text(archive_dir / "new")
    export_dir.make(".")
    for partition in _list_country_partitions(export_dir):
        export_dir.move(partition, archive_dir / f"replaced/{partition}")
    for partition in archive_dir.names("new"):
        archive_dir.move(f"new/{partition}", export_dir / partition)
    return path


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read each feature's properties, coordinates and raw JSON from the export at ``path``."""
    export_dir = HadoopDirectory(spark, path)
    if not export_dir.has("."):
        raise FileNotFoundError(f"nothing has been exported to {path}")
    partition_paths = [
        export_dir / partition for partition in _list_country_partitions(export_dir)
    ]
    return (
        spark.read.text(partition_paths, recursiveFileLookup=True)
        .select(
            "value",
            unpack_struct(from_json("value", _FEATURE_SCHEMA, {"mode": "FAILFAST"})),
        )
        .selectExpr(
            "properties.*",
            "geometry.coordinates[0] AS longitud",
            "geometry.coordinates[1] AS latitud",
            "value AS feature",
        )
    )


def _list_country_partitions(export_dir: HadoopDirectory) -> list[str]:
    return [name for name in export_dir.names(".") if name.startswith("country=")]
