"""Validate that every Parquet file of a table contains the declared columns.

Spark reads a missing column as nulls, so filtering on it would silently drop that file's rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from fieldfix.errors import MissingColumnsError
from fieldfix.schemas import Table

_FILES_PER_TASK = 64


def validate_scan_columns(scan_df: DataFrame, table: Table) -> None:
    """Raise if any scanned Parquet file lacks a declared column, reporting the file and columns."""
    validate_file_columns(scan_df.sparkSession, scan_df.inputFiles(), table)


def validate_file_columns(
    spark: SparkSession, files: Sequence[str], table: Table
) -> None:
    """Raise if any Parquet file at the given URIs lacks a declared column.

    Footers are read on the executors. The driver reads a footer only if there is a single file, or
    if an executor found missing columns or could not open the file without Hadoop.
    """
    for file in _find_suspect_files(spark, files, table) if len(files) > 1 else files:
        try:
            table.require(_column_names(spark, file))
        except MissingColumnsError as error:
            raise MissingColumnsError(f"{error} (in {file})") from None


def _find_suspect_files(
    spark: SparkSession, files: Sequence[str], table: Table
) -> list[str]:
    required_columns = set(table.columns)

    def has_required_columns(file: str) -> bool:
        try:
            filesystem, path = FileSystem.from_uri(file)
            column_names = pq.read_schema(path, filesystem=filesystem).names
        except (OSError, pa.ArrowException):
            return False
        return required_columns <= set(map(str.lower, column_names))

    def filter_suspect_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                [not has_required_columns(file) for file in batch["file"].to_pylist()]
            )

    num_partitions = 1 + len(files) // _FILES_PER_TASK
    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        num_partitions
    )
    suspect_df = files_df.mapInArrow(filter_suspect_files, files_df.schema)
    return sorted(suspect_df.toArrow()["file"].to_pylist())


def _column_names(spark: SparkSession, file: str) -> list[str]:
    uri = getattr(spark._jvm, "java.net.URI")(file)
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        spark._jsparkSession.sessionState().newHadoopConf(), path
    )
    try:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]
    finally:
        reader.close()
