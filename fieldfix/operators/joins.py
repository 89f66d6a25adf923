"""Skew-resistant joins that only broadcast data of measured or bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from fieldfix.workspace import checkpoint, checkpoint_with_totals

BROADCAST_BYTES_CONF_KEY = "spark.fieldfix.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Salted joins size their buckets at about 1 / _MAX_SALT_BUCKETS of the total row count.
_MAX_SALT_BUCKETS = 4096
_MIN_SALT_BUCKET_SIZE = 64
# Memory used by one 64-bit bitmap word in a broadcast hash table.
_BYTES_PER_WORD = 48


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast limit."""
    return size_bytes <= _get_broadcast_limit(spark)


def prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose ``key`` is in ``keys_df``, and drop most others during the scan.

    As in a Bloom filter, the keys are hashed into a bitmap. It always fits the broadcast limit;
    more keys only raise the false positive rate. This can therefore precede an exact join, but not
    replace it. Unlike a regular semi join, it never shuffles ``df`` and is unaffected by key skew.
    """
    num_words = max(1, _get_broadcast_limit(df.sparkSession) // _BYTES_PER_WORD)
    # Consecutive ids share a word, which keeps the bitmap small for a nightly batch of new trials.
    is_integral = isinstance(df.schema[key].dataType, IntegralType)
    numeric_key = f"bigint({key})" if is_integral else f"xxhash64({key})"
    word_index = f"pmod(xxhash64(shiftright({numeric_key}, 6)), {num_words})"
    bit_mask = f"shiftleft(1L, int({numeric_key} & 63))"
    bitmap = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    is_bit_set = expr(f"_word = {word_index} AND (_bits & {bit_mask}) <> 0")
    return df.join(broadcast(bitmap), is_bit_set, "left_semi")


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialised DataFrame with its row count and estimated in-memory size."""

    rows: DataFrame
    count: int
    size_bytes: int

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.rows.sparkSession, self.size_bytes)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it fits the broadcast limit."""
        return broadcast(self.rows) if self.is_small else self.rows

    def added_to(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Left join materialised ``df`` to this table: broadcast if small, else :func:`lookup_join`."""
        if self.is_small:
            return df.join(self.join_side, list(keys), "left")
        return lookup_join(df, self.rows, keys)

    def matched_with(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Inner join a possibly skewed ``df`` to this table, which must have few rows per key."""
        if self.is_small:
            return df.join(self.join_side, list(keys))
        return _salted_join(checkpoint(df), self.rows, list(keys), "inner")


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size, sizing nested values conservatively by string length."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif "<" in dtype:
            size_exprs.append(f"8L * coalesce(octet_length(string({name})), 0)")
    return expr(" + ".join(size_exprs))


def checkpoint_with_size(df: DataFrame) -> SizedDataFrame:
    """Checkpoint ``df``, collecting its row count and estimated size in the same pass."""
    checkpointed, totals = checkpoint_with_totals(
        df, count=expr("count(*)"), size=F.sum(estimate_row_bytes(df))
    )
    return SizedDataFrame(checkpointed, totals["count"], totals["size"] or 0)


def lookup_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join materialised ``df`` to a large ``lookup_df`` that is unique on ``keys``.

    Skewed keys are salted, and rows with a null key bypass the shuffle.
    """
    keys = list(keys)
    has_key = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    joined = _salted_join(df.filter(has_key), lookup_df, keys, "left")
    return joined.unionByName(df.filter(f"NOT ({has_key})"), allowMissingColumns=True)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join materialised ``df`` to ``lookup_df``, salting skewed keys and replicating their matches.

    Fewer than ``_MAX_SALT_BUCKETS`` keys can be skewed, so their list is always safe to broadcast.
    """
    bucket_size = max(_MIN_SALT_BUCKET_SIZE, math.ceil(df.count() / _MAX_SALT_BUCKETS))
    bucket_counts = df.groupBy(*keys).agg(
        expr(f"ceil(count(*) / {bucket_size}) AS _slices")
    )
    skewed_keys = checkpoint_with_size(bucket_counts.filter("_slices > 1"))
    if not skewed_keys.count:
        return df.join(lookup_df, keys, how)

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        side = side.join(broadcast(skewed_keys.rows), keys, "left")
        return side.withColumn("_salt", expr(salt_expr)).drop("_slices")

    # A materialised row's position distinguishes exact duplicates and is stable across task retries.
    indexed = df.withColumn("_salt", monotonically_increasing_id())
    joined = add_salt(indexed, "pmod(xxhash64(_salt), coalesce(_slices, 1))").join(
        add_salt(lookup_df, "explode(sequence(0L, coalesce(_slices, 1) - 1))"),
        [*keys, "_salt"],
        how,
    )
    return joined.drop("_salt")


def join_group_columns(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Join group-level columns onto each row of ``df``, handling skewed groups.

    ``groups`` has one row per value of the non-null ``keys``, with the group's row count in
    ``count_col``. If ``groups`` is small, it is broadcast. Otherwise skewed groups are salted; fewer
    than ``_MAX_SALT_BUCKETS`` groups can be skewed, so their keys are always safe to broadcast.
    """
    keys = list(keys)
    sized_groups = checkpoint_with_size(groups)
    if sized_groups.is_small:
        return df.join(sized_groups.join_side, keys)

    total_rows = sized_groups.rows.agg(F.sum(count_col)).first()[0] or 1
    groups_with_buckets = sized_groups.rows.withColumn(
        "_slices",
        expr(
            f"least({count_col}, ceil({count_col} / {total_rows} * {_MAX_SALT_BUCKETS}))"
        ),
    )
    skewed_keys = broadcast(
        groups_with_buckets.filter("_slices > 1").select(*keys, "_slices")
    )
    salt = pmod(xxhash64(*df.columns), expr("coalesce(_slices, 1)"))
    salted = (
        df.join(skewed_keys, keys, "left").withColumn("_salt", salt).drop("_slices")
    )
    replicated_groups = groups_with_buckets.withColumn(
        "_salt", expr("explode(sequence(0L, _slices - 1))")
    )
    return salted.join(replicated_groups.drop("_slices"), [*keys, "_salt"]).drop(
        "_salt"
    )
