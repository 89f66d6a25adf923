"""Read declared tables from Parquet or from a catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, broadcast, coalesce, col, expr

from fieldfix import schemas
from fieldfix.files import HadoopDirectory
from fieldfix.footers import validate_scan_columns
from fieldfix.functions.text import is_bad_number, parse_id, parse_number
from fieldfix.functions.times import PARTITION_DAY, ZONED_PREFIX, to_utc_timestamp_ntz
from fieldfix.operators.joins import fits_broadcast, checkpoint_with_size
from fieldfix.schemas import Table
from fieldfix.sinks.table import ParquetTable

# Config key for the trial table's change-date partition column, if it has one.
CHANGE_DAY_SETTING = "spark.fieldfix.changeDayColumn"

# Assumed ratio of in-memory size to on-disk size for Parquet files.
_PARQUET_EXPANSION_FACTOR = 20

# Flags a farm, lot or locality with a string coordinate that cannot be parsed as a number.
BAD_SITE = "bad_site"


def read_table(
    spark: SparkSession, folder: str, table: Table, *extra_exprs: str
) -> DataFrame:
    """Read a Parquet table with its declared schema. Drop extra columns and raise on missing ones.

    ``extra_exprs`` are additional SQL expressions to select from the table's partition columns.

    If the ingest publishes to ``folder``, sink tables are read at their current version.
    """
    if table in (schemas.HISTORY, schemas.UNIFIED):
        sink = ParquetTable(spark, folder, table)
        if (version := sink.versions.current()).number:
            return sink.read(version)
    df = spark.read.schema(table.ddl).parquet(table.path_in(folder))
    validate_scan_columns(df, table)
    return df.selectExpr(*table.columns, *extra_exprs)


def read_lookup(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a lookup table, adding a broadcast hint if its files are small enough.

    Shuffling the trials on a low-cardinality lookup key would leave most of the cluster idle.
    """
    df = read_table(spark, folder, table)
    return (
        broadcast(df)
        if fits_broadcast(spark, _estimate_memory_bytes(spark, folder, table))
        else df
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns in schema order and cast them to their declared types.

    Name matching ignores case and underscores, so ``IdAnio`` matches ``id_anio``. Unparseable
    strings in numeric columns become null. Timezone-aware timestamps are converted to UTC,
    regardless of the session time zone.
    """
    df = _with_declared_names(df, table)
    return df.select(*_cast_declared_columns(df, table))


def read_catalog_table(spark: SparkSession, namespace: str, table: Table) -> DataFrame:
    """Read a catalog table and convert it as in :func:`conform_to_schema`.

    The table's catalog name may omit underscores. Extra columns preserve what casting would lose:
    the original timezone-aware timestamps and partition date, for predicate pushdown, and
    :data:`BAD_SITE` when coordinates are stored as strings.
    """
    has_underscores = spark.catalog.tableExists(f"{namespace}.{table.name}")
    name = table.name if has_underscores else _normalise_name(table.name)
    df = _with_declared_names(spark.table(f"{namespace}.{name}"), table)
    stored_types = _get_stored_types(df, table).items()
    extra_cols = [
        col(c).alias(ZONED_PREFIX + c)
        for c, dtype in stored_types
        if dtype == "timestamp"
    ]
    extra_cols += map(expr, _partition_day_expressions(spark, table))
    if string_coords := [
        c for c in ("latitud", "longitud") if (c, "string") in stored_types
    ]:
        extra_cols.append(
            array_max(array(*map(is_bad_number, string_coords))).alias(BAD_SITE)
        )
    return df.select(*_cast_declared_columns(df, table), *extra_cols)


def _partition_day_expressions(spark: SparkSession, table: Table) -> list[str]:
    partition_col = table is schemas.TRIALS and spark.conf.get(CHANGE_DAY_SETTING, None)
    return (
        [f"CAST({partition_col} AS date) AS {PARTITION_DAY}"] if partition_col else []
    )


def _with_declared_names(df: DataFrame, table: Table) -> DataFrame:
    declared_names = {_normalise_name(column): column for column in table.columns}
    df = df.toDF(
        *(declared_names.get(_normalise_name(name), name) for name in df.columns)
    )
    table.require(df.columns)
    return df


def _get_stored_types(df: DataFrame, table: Table) -> dict[str, str]:
    types = dict(df.dtypes)
    return {column: types[column] for column in table.columns}


def _cast_declared_columns(df: DataFrame, table: Table) -> list[Column]:
    def cast_column(column: str, stored_type: str) -> Column:
        target_type = table.types[column]
        if (stored_type, target_type) == ("timestamp", "timestamp_ntz"):
            return to_utc_timestamp_ntz(column)
        if (stored_type, target_type) == ("string", "double"):
            return parse_number(column)
        if stored_type == "string" and target_type in ("int", "bigint"):
            return coalesce(
                parse_id(column).try_cast(target_type),
                parse_number(column).try_cast(target_type),
            )
        value_sql = (
            f"nullif({column}, '')"
            if stored_type == "string" != target_type
            else column
        )
        return expr(f"CAST({value_sql} AS {target_type})")

    return [
        cast_column(c, dtype).alias(c)
        for c, dtype in _get_stored_types(df, table).items()
    ]


def _estimate_memory_bytes(spark: SparkSession, folder: str, table: Table) -> int:
    return (
        HadoopDirectory(spark, table.path_in(folder)).size_bytes()
        * _PARQUET_EXPANSION_FACTOR
    )


def _normalise_name(name: str) -> str:
    return name.replace("_", "").lower()


SOURCE_TABLES = {
    "trials": schemas.TRIALS,
    "attributes": schemas.ATTRIBUTES,
    "milestones": schemas.MILESTONES,
    "farms": schemas.FARMS,
    "lots": schemas.LOTS,
    "stages": schemas.STAGES,
    "localities": schemas.LOCALITIES,
    "sub_regions": schemas.SUB_REGIONS,
    "macro_regions": schemas.MACRO_REGIONS,
    "countries": schemas.COUNTRIES,
}


@dataclass(frozen=True)
class TrialSource:
    """The ten raw tables that describe the trials, and whether farms and lots can be broadcast."""

    trials: DataFrame
    attributes: DataFrame
    milestones: DataFrame
    farms: DataFrame
    lots: DataFrame
    stages: DataFrame
    localities: DataFrame
    sub_regions: DataFrame
    macro_regions: DataFrame
    countries: DataFrame
    has_few_sites: bool = False

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> TrialSource:
        """Load the source from the Parquet tables in ``folder``."""

        def read(table: Table) -> DataFrame:
            if table in schemas.LOOKUPS:
                return read_lookup(spark, folder, table)
            return read_table(
                spark, folder, table, *_partition_day_expressions(spark, table)
            )

        tables = {field: read(table) for field, table in SOURCE_TABLES.items()}
        site_bytes = sum(
            _estimate_memory_bytes(spark, folder, site_table)
            for site_table in (schemas.FARMS, schemas.LOTS)
        )
        return cls(**tables, has_few_sites=fits_broadcast(spark, site_bytes))

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> TrialSource:
        """Load the source from a catalog namespace. JDBC catalogs are supported.

        Catalogs may lack table size statistics, so lookup sizes are measured directly.
        """

        def read(table: Table) -> DataFrame:
            df = read_catalog_table(spark, namespace, table)
            return (
                checkpoint_with_size(df).join_side if table in schemas.LOOKUPS else df
            )

        return cls(**{field: read(table) for field, table in SOURCE_TABLES.items()})
