"""Helpers for building small test tables and comparing results."""

import math
import struct
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fieldfix.schemas import HISTORY, UNIFIED
from fieldfix.sources.tables import SOURCE_TABLES

TABLES = [*SOURCE_TABLES.values(), HISTORY, UNIFIED]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
# Compared with a tolerance because trigonometric functions round differently across math libraries.
_APPROXIMATE_COLUMNS = {"distance_km", "spread_km"}


def make_arrow_table(column_types, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    rows = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(rows, schema)


def make_df(spark, ddl, rows):
    column_types = dict(field.split() for field in ddl.split(","))
    return spark.createDataFrame(make_arrow_table(column_types, rows), ddl)


def write_tables(folder, rows_by_table):
    """Write all tables to a folder as Parquet. Tables missing from ``rows_by_table`` are empty."""
    folder.mkdir(exist_ok=True)
    for table in TABLES:
        arrow_table = make_arrow_table(table.types, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, table.path_in(folder))
    return str(folder)


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{table.path_in(folder)}'"
            )
        return pa.table(connection.sql(statement))


def collect_sorted_tuples(data):
    """Collect a DataFrame or Arrow table as sorted tuples, with NaN as a string so it compares equal."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = (
        ["NaN" if v != v else v for v in column.to_pylist()] for column in table.columns
    )
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: [(v is None, v == "NaN", v) for v in row],
    )


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts, in no particular order."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    approx_mask = [name in _APPROXIMATE_COLUMNS for name in actual.column_names]
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected), strict=True
    ):
        values_match = (
            a == b
            or (is_approx and None not in (a, b) and math.isclose(a, b, rel_tol=1e-9))
            for a, b, is_approx in zip(
                actual_row, expected_row, approx_mask, strict=True
            )
        )
        assert all(values_match), f"{actual_row} != {expected_row}"


def haversine_km(origins, destinations):
    """Return the pairwise haversine distance matrix, in km, for two arrays of (lon, lat)."""
    (lon, lat), (other_lon, other_lat) = (
        origins.T[:, :, None],
        destinations.T[:, None, :],
    )
    sin_half_dlat = np.sin(np.radians(other_lat - lat) / 2)
    sin_half_dlon = np.sin(np.radians(other_lon - lon) / 2)
    haversine = (
        sin_half_dlat**2
        + np.cos(np.radians(lat)) * np.cos(np.radians(other_lat)) * sin_half_dlon**2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def point_hex(lon, lat, srid=4326):
    header = (
        struct.pack("<BI", 1, 1)
        if srid is None
        else struct.pack("<BII", 1, 0x20000001, srid)
    )
    return (header + struct.pack("<dd", lon, lat)).hex().upper()


def count_rows_per_partition(df):
    """Return the row count of each non-empty output partition of a DataFrame."""
    partition_ids = df.selectExpr("*", "spark_partition_id() AS _task").toArrow()[
        "_task"
    ]
    return list(Counter(partition_ids.to_pylist()).values())


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def with_read_counter(df):
    """Return an instrumented DataFrame and a function reporting how many times it has been scanned."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    total_rows = df.count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / total_rows
