"""JDBC sinks that write the ingest output to an external database.

Executors load the staging table in parallel. The high-water mark query and both upserts run in the
database, so existing rows are never transferred to Spark. In a spatial database the sinks'
``geometry_hex`` can be a geometry column, since such columns accept hex EWKB as input.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldfix import schemas
from fieldfix.errors import DuplicateKeyError
from fieldfix.operators.upsert import (
    UpdateCondition,
    UpsertCounts,
    build_unified_expressions,
)
from fieldfix.schemas import Table
from fieldfix.sources.tables import conform_to_schema
from fieldfix.workspace import spooled

SETTINGS_PREFIX = "spark.fieldfix.database."

_MAX_LOAD_ATTEMPTS = 3
_JDBC_BATCH_SIZE = "10000"


@dataclass(frozen=True)
class DatabaseSettings:
    """Connection and table settings. ``options`` are JDBC options like ``user`` and ``password``.

    If an existing table names a column differently, ``staging_columns``, ``history_columns`` or
    ``unified_columns`` maps the declared name to its SQL identifier, including any required quotes.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    staging: str = schemas.STAGING.name
    history: str = schemas.HISTORY.name
    unified: str = schemas.UNIFIED.name
    staging_columns: Mapping[str, str] = field(default_factory=dict)
    history_columns: Mapping[str, str] = field(default_factory=dict)
    unified_columns: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    @property
    def is_postgres(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")

    def column(self, table_name: str, declared_name: str) -> str:
        """Map a declared column name to its name in the given database table."""
        column_mappings = {
            self.staging: self.staging_columns,
            self.history: self.history_columns,
            self.unified: self.unified_columns,
        }
        return column_mappings.get(table_name, {}).get(declared_name, declared_name)

    @classmethod
    def from_session(cls, spark: SparkSession) -> DatabaseSettings:
        """Read the ``spark.fieldfix.database.*`` settings; unknown keys become JDBC options."""
        conf = _pop_prefixed(spark.conf.getAll, SETTINGS_PREFIX)
        if "url" not in conf:
            raise ValueError(f"set {SETTINGS_PREFIX}url to the JDBC URL of the sinks")
        parsers = {
            "url": str,
            "staging": str,
            "history": str,
            "unified": str,
            "connections": int,
        }
        kwargs = {
            name: parse(conf.pop(name))
            for name, parse in parsers.items()
            if name in conf
        }
        for name in ("staging_columns", "history_columns", "unified_columns"):
            kwargs[name] = _pop_prefixed(conf, f"{name}.")
        return cls(options=conf, **kwargs)


def _pop_prefixed(settings: dict[str, str], prefix: str) -> dict[str, str]:
    """Remove the entries whose keys start with ``prefix`` and return them without the prefix."""
    names = [name for name in settings if name.startswith(prefix)]
    return {name.removeprefix(prefix): settings.pop(name) for name in names}


def create_table_sql(
    table_name: str, table: Table, text_type: str, geometry_type: str | None = None
) -> str:
    """Build the ``CREATE TABLE`` statement for a staging or sink table."""
    sql_types = {
        "string": text_type,
        "double": "DOUBLE PRECISION",
        "timestamp_ntz": "TIMESTAMP",
    }
    # `fuente` is part of a primary key, which can't include a large text type.
    types = {
        **table.types,
        "fuente": "VARCHAR(255)",
        "geometry_hex": geometry_type or text_type,
    }
    definitions = [
        f"{column} {sql_types.get(dtype, dtype)}" for column, dtype in types.items()
    ]
    definitions += [f"PRIMARY KEY ({', '.join(table.key)})"] if table.key else []
    return f"CREATE TABLE {table_name} ({', '.join(definitions)})"


def on_conflict_statement(
    target: str,
    staging: str,
    values: Mapping[str, str],
    key: Sequence[str],
    guard: UpdateCondition,
) -> str:
    """Build a conditional PostgreSQL upsert. ``values`` are expressions over staging row ``s``."""
    assignments = ", ".join(
        f"{name} = excluded.{name}" for name in values if name not in key
    )
    return (
        f"INSERT INTO {target} AS t ({', '.join(values)})"
        f" SELECT {', '.join(values.values())} FROM {staging} AS s"
        f" ON CONFLICT ({', '.join(key)}) DO UPDATE SET {assignments}"
        f" WHERE {guard.sql(f't.{guard.version}', f'excluded.{guard.version}')}"
    )


def merge_statement(
    target: str,
    staging: str,
    values: Mapping[str, str],
    key: Sequence[str],
    guard: UpdateCondition,
) -> str:
    """Build the standard ``MERGE`` equivalent of :func:`on_conflict_statement`."""
    assignments = ", ".join(
        f"{name} = {values[name]}" for name in values if name not in key
    )
    return (
        f"MERGE INTO {target} t USING {staging} s ON {_key_match_sql(values, key)}"
        f" WHEN MATCHED AND ({guard.sql(f't.{guard.version}', values[guard.version])})"
        f" THEN UPDATE SET {assignments}"
        f" WHEN NOT MATCHED THEN INSERT ({', '.join(values)}) VALUES ({', '.join(values.values())})"
    )


def _key_match_sql(values: Mapping[str, str], key: Sequence[str]) -> str:
    return " AND ".join(f"t.{name} = {values[name]}" for name in key)


class DatabaseSinks:
    """The staging, history and unified tables of one database."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings | None = None):
        self.spark = spark
        self.settings = settings or DatabaseSettings.from_session(spark)
        self._options = {"url": self.settings.url, **self.settings.options}

    def create_tables(self, geometry_type: str | None = None) -> None:
        """Create the three tables. The sinks store points as ``geometry_type``, or else as text."""
        text_type = "TEXT" if self.settings.is_postgres else "CLOB"
        # Staging stores geometry as plain text, and key uniqueness is checked after the load.
        staging = replace(schemas.STAGING, key=())
        self.execute(create_table_sql(self.settings.staging, staging, text_type))
        for table_name, table in (
            (self.settings.history, schemas.HISTORY),
            (self.settings.unified, schemas.UNIFIED),
        ):
            self.execute(create_table_sql(table_name, table, text_type, geometry_type))

    def recover(self) -> None:
        """Do nothing: streams never write to a database, so there is no batch to recover."""

    def latest_edit(self) -> datetime | None:
        column = self.settings.column(self.settings.history, "updated_at")
        return self._first(
            f"SELECT MAX({column}) AS latest FROM {self.settings.history}"
        )[0]

    def stage(self, df: DataFrame) -> int:
        with spooled(self.spark, df) as batch_df:
            row_count = batch_df.count()
            if row_count:
                self.fill(self.settings.staging, batch_df, row_count)
        return row_count

    def check_staging(self) -> None:
        key = self.settings.column(self.settings.staging, *schemas.STAGING.key)
        duplicate_count = self._first(
            f"SELECT COUNT(*) - COUNT(DISTINCT {key}) AS surplus FROM {self.settings.staging}"
        )[0]
        if duplicate_count:
            raise DuplicateKeyError(f"{duplicate_count} staged rows repeat a key")

    def publish_unified(self, guard: UpdateCondition) -> UpsertCounts:
        values = build_unified_expressions(self._staged)
        return self._upsert(self.settings.unified, values, schemas.UNIFIED.key, guard)

    def publish_history(self, guard: UpdateCondition) -> UpsertCounts:
        values = {name: self._staged(name) for name in schemas.HISTORY.columns}
        return self._upsert(self.settings.history, values, schemas.HISTORY.key, guard)

    def fill(self, table_name: str, df: DataFrame, expected_count: int) -> None:
        """Truncate a table and load ``df`` into it, preserving the table definition.

        A task that fails just after committing inserts duplicates when it is retried. The row count
        then differs from ``expected_count``, and the table is reloaded.
        """
        # Spark quotes the column names itself.
        df = df.toDF(
            *(self.settings.column(table_name, c).strip('"`[]') for c in df.columns)
        )
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self.execute(f"TRUNCATE TABLE {table_name}")
            df.write.format("jdbc").mode("append").options(
                **{"batchsize": _JDBC_BATCH_SIZE, **self._options},
                dbtable=table_name,
                numPartitions=self.settings.connections,
            ).save()
            if (
                self._first(f"SELECT COUNT(*) AS stored FROM {table_name}")[0]
                == expected_count
            ):
                return
        raise DuplicateKeyError(
            f"{table_name} keeps holding other rows than were written to it"
        )

    def read(self, table_name: str, table: Table) -> DataFrame:
        """Read a whole table in parallel, range-partitioned on its first key column."""
        id_col = self.settings.column(table_name, table.key[0])
        low, high = self._first(
            f"SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table_name}"
        )
        columns = ", ".join(
            f"{self.settings.column(table_name, c)} AS {c}" for c in table.columns
        )
        df = self._load(
            dbtable=f"(SELECT {columns} FROM {table_name}) stored",
            partitionColumn=table.key[0],
            lowerBound=low or 0,
            upperBound=high or 0,
            numPartitions=self.settings.connections,
        )
        return conform_to_schema(df, table)

    def execute(self, statement: str) -> int:
        """Execute a statement in its own transaction and return the number of affected rows."""
        with self._connection() as connection:
            return connection.createStatement().executeLargeUpdate(statement)

    def _staged(self, column: str) -> str:
        return f"s.{self.settings.column(self.settings.staging, column)}"

    def _upsert(
        self,
        target: str,
        values: Mapping[str, str],
        key: Sequence[str],
        guard: UpdateCondition,
    ) -> UpsertCounts:
        staging = self.settings.staging
        to_target_column = partial(self.settings.column, target)
        values = {to_target_column(name): value for name, value in values.items()}
        key = [to_target_column(name) for name in key]
        guard = replace(guard, version=to_target_column(guard.version))
        inserted_count = self._first(
            f"SELECT COUNT(*) AS absent FROM {staging} s"
            f" WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {_key_match_sql(values, key)})"
        )[0]
        build_statement = (
            on_conflict_statement if self.settings.is_postgres else merge_statement
        )
        written_count = self.execute(
            build_statement(target, staging, values, key, guard)
        )
        return UpsertCounts(inserted_count, written_count - inserted_count)

    def _load(self, **options: object) -> DataFrame:
        defaults = {"fetchsize": _JDBC_BATCH_SIZE, "preferTimestampNTZ": True}
        return self.spark.read.format("jdbc").load(
            **{**defaults, **self._options, **options}
        )

    def _first(self, query: str) -> tuple:
        return self._load(query=query).first()

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.settings.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.settings.url, properties)
        try:
            yield connection
        finally:
            connection.close()
