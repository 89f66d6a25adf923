"""Helpers for adding results to document DataFrames with arbitrary columns and ids."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    md5,
    shiftleft,
    xxhash64,
)

from fieldfix.operators.joins import checkpoint_with_size

_MAX_ID = 2**63 - 1


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting any with the same names."""
    temp_column = make_unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def document_key(id_column: str, text_column: str) -> tuple[Column, Column]:
    """Return a non-null composite key (``doc``, ``variant``) that identifies and orders documents.

    Rows with the same id and text share a key. Different texts with the same id are ordered by
    hash, and null ids sort last.
    """
    doc_id = col(id_column).cast("bigint")
    text = col(text_column).cast("string")
    return (
        coalesce(doc_id, lit(_MAX_ID)).alias("doc"),
        (shiftleft(xxhash64(text), 1) + doc_id.isNull().cast("int")).alias("variant"),
    )


def document_id() -> Column:
    """Recover the original id from the :func:`document_key` columns."""
    return expr("if(variant & 1 = 0, doc, NULL)")


def join_by_key(
    df: DataFrame, join_keys: Sequence[Column], other: DataFrame, how: str
) -> DataFrame:
    """Equi-join ``join_keys``, evaluated on ``df``, with the leading columns of ``other``."""
    key_names = [make_unique_column_name(df, f"key{i}") for i in range(len(join_keys))]
    other = other.toDF(*key_names, *other.columns[len(join_keys) :])
    return (
        df.withColumns(dict(zip(key_names, join_keys, strict=True)))
        .join(other, key_names, how)
        .drop(*key_names)
    )


def with_index_matches(
    df: DataFrame,
    result_column: str,
    text: Column,
    searches: Sequence[Callable[[Column], Column]],
) -> DataFrame:
    """Add an array of each text's matches from several searches, each with its own index.

    No task holds more than one index. The first search runs inline. Each additional search scans
    the texts separately, and only its hits are shuffled and joined back.
    """
    first_search, *other_searches = searches
    if not other_searches:
        return df.withColumn(result_column, first_search(text))
    digest = md5(text)
    extra_hits_column = make_unique_column_name(df, "more")
    scans = (
        df.select(digest.alias("digest"), search(text).alias("hits"))
        for search in other_searches
    )
    hits_df = (
        reduce(DataFrame.union, scans)
        .select("digest", explode("hits").alias("hit"))
        .groupBy("digest")
        .agg(collect_set("hit").alias(extra_hits_column))
    )
    return (
        join_by_key(df, [digest], checkpoint_with_size(hits_df).join_side, "left")
        .withColumn(
            result_column,
            concat(first_search(text), coalesce(extra_hits_column, array())),
        )
        .drop(extra_hits_column)
    )
