"""Skew-tolerant multi-way left join on a single key.

The *details* are a long-format table whose ``part`` column identifies the join each row belongs to.
The result repeats every *anchor* row once per combination of its key's details, one from each part.
Each part becomes a struct column, which is null if the key has no details for that part.

:func:`combine` collects a key's details into one row, which works for non-skewed keys. Spark can't
split such a row, nor the right side of a left join, so :func:`combine_large` handles skewed keys.
It hashes the anchor rows and each part into slices along the axes of a grid. Each grid cell gets
one slice per axis, so every combination is produced in exactly one cell and cells stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, floor, lit, monotonically_increasing_id

from fieldfix.operators.joins import (
    join_group_columns,
    checkpoint_with_size,
    estimate_row_bytes,
)
from fieldfix.workspace import checkpoint

CELL_SIZE_CONF_KEY = "spark.fieldfix.combinationsPerCell"
DEFAULT_COMBINATIONS_PER_CELL = 50_000

_ANCHOR = "anchor"
# When sizing cells, a detail row counts as one extra row per this many bytes.
_BYTES_PER_DETAIL = 1024


def count_parts(df: DataFrame, key: str, parts: Iterable[str]) -> DataFrame:
    """Count the rows of each part per key, in columns named ``<part>_rows``."""
    return df.groupBy(key).agg(
        *(expr(f"count_if(part = '{part}') AS {part}_rows") for part in parts)
    )


def find_skewed_keys(
    anchors: DataFrame, details: DataFrame, key: str, parts: Sequence[str]
) -> DataFrame:
    """Return the keys with too many combinations, or too many bytes of details, for :func:`combine`."""
    axes = [_ANCHOR, *parts]
    cell_limit = _get_cell_limit(anchors.sparkSession)
    axis_weights = _compute_axis_weights(anchors, details, key, axes)
    return axis_weights.filter(
        f"{_log_combination_count_sql(axes)} > {math.log(cell_limit)}"
    ).select(key)


def combine(
    anchors: DataFrame,
    details: DataFrame,
    key: str,
    parts: Sequence[str],
    distinct: bool = False,
) -> DataFrame:
    """Join anchors to every combination of their details, for keys not in :func:`find_skewed_keys`.

    With ``distinct``, the anchors and each part are deduplicated before the join fans out, which
    is equivalent to deduplicating the result.
    """
    if distinct:
        anchors = anchors.repartition(key).distinct()
    return explode_parts(
        anchors.join(_collect_parts(details, [key], parts, distinct), key, "left"),
        parts,
    )


def combine_large(
    anchors: DataFrame,
    details: DataFrame,
    key: str,
    parts: Sequence[str],
    distinct: bool = False,
) -> DataFrame:
    """Like :func:`combine`, but handle keys of any size at the cost of checkpointing their rows."""

    def checkpoint_with_row_ids(df: DataFrame) -> DataFrame:
        # Row ids distinguish duplicates; the checkpoint keeps them stable across task retries.
        df = df.distinct() if distinct else df
        return checkpoint(df.withColumn("_serial", monotonically_increasing_id()))

    axes = [_ANCHOR, *parts]
    left = checkpoint_with_row_ids(anchors.withColumn("part", lit(_ANCHOR)))
    right = checkpoint_with_row_ids(details)
    grids = _compute_grid_sizes(
        _compute_axis_weights(left, right, key, axes), [key], axes
    )

    # A cell is only a few rows until it is exploded, so Spark must not coalesce partitions by size.
    num_partitions = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell_keys = [key, "_cell"]
    left = _replicate_to_cells(left, grids, key, axes).repartition(
        num_partitions, *cell_keys
    )
    right = _replicate_to_cells(right, grids, key, axes).selectExpr(
        *details.columns, "_cell"
    )
    collected = _collect_parts(
        right.repartition(num_partitions, *cell_keys), cell_keys, parts, distinct=False
    )

    # Skip cells with an empty slice, which would be mistaken for a key with no rows in that part.
    is_complete = " AND ".join(
        f"({part}_slices = 1 OR size({part}_values) > 0)" for part in parts
    )
    cells = left.join(collected, cell_keys, "left").filter(is_complete)
    return explode_parts(cells, parts).selectExpr(*anchors.columns, *parts)


def skew_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join two materialised, deduplicated tables, salting skewed keys across grid cells.

    Adaptive query execution misses this skew: it sees a key's small input, not its large output.
    """
    sides = {"left": left, "right": right}
    left_keys, right_keys = (
        df.select(*keys, lit(side).alias("_side")) for side, df in sides.items()
    )
    row_counts = (expr(f"count_if(_side = '{side}') AS {side}_rows") for side in sides)
    grids = checkpoint_with_size(
        _compute_grid_sizes(
            left_keys.union(right_keys).groupBy(*keys).agg(*row_counts),
            keys,
            list(sides),
        )
        .filter("left_slices * right_slices > 1")
        .drop("_rows")
    )
    if not grids.count:
        return left.join(right, keys)

    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell_keys = [*keys, "_left", "_right"]

    def salt_side(side: str, other_side: str) -> DataFrame:
        columns = sides[side].columns
        return (
            sides[side]
            .join(grids.join_side, keys, "left")
            .selectExpr(
                *columns,
                f"pmod(xxhash64({', '.join(columns)}), coalesce({side}_slices, 1)) AS _{side}",
                f"explode(sequence(0L, coalesce({other_side}_slices, 1) - 1)) AS _{other_side}",
            )
            .repartition(num_partitions, *cell_keys)
        )

    return (
        salt_side("left", "right")
        .join(salt_side("right", "left"), cell_keys)
        .drop("_left", "_right")
    )


def explode_parts(df: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Explode each ``<part>_values`` array to produce one row per combination of parts."""
    for part in parts:
        df = df.selectExpr("*", f"explode_outer({part}_values) AS {part}")
    return df.drop(*(f"{part}_values" for part in parts))


def _collect_parts(
    details: DataFrame, keys: list[str], parts: Sequence[str], distinct: bool
) -> DataFrame:
    fields = ", ".join(column for column in details.columns if column not in keys)
    collect_fn = "collect_set" if distinct else "collect_list"
    return (
        details.groupBy(*keys)
        .agg(expr(f"{collect_fn}(struct({fields})) AS _all"))
        .selectExpr(
            *keys, *(f"filter(_all, v -> v.part = '{p}') AS {p}_values" for p in parts)
        )
    )


def _compute_axis_weights(
    anchors: DataFrame, details: DataFrame, key: str, axes: Iterable[str]
) -> DataFrame:
    """Like :func:`count_parts`, but weight each detail row by its estimated size in bytes."""

    def sum_weights(axis: str) -> Column:
        return expr(f"sum(if(part = '{axis}', _weight, 0)) AS {axis}_rows")

    weighted_details = details.select(
        key, "part", 1 + floor(estimate_row_bytes(details) / _BYTES_PER_DETAIL)
    )
    weighted_rows = anchors.selectExpr(
        key, f"'{_ANCHOR}' AS part", "1L AS _weight"
    ).union(weighted_details)
    return weighted_rows.groupBy(key).agg(*map(sum_weights, axes))


def _get_cell_limit(spark: SparkSession) -> int:
    return max(
        2, int(spark.conf.get(CELL_SIZE_CONF_KEY, str(DEFAULT_COMBINATIONS_PER_CELL)))
    )


def _log_combination_count_sql(axes: Iterable[str]) -> str:
    return " + ".join(f"ln(greatest({axis}_rows, 1))" for axis in axes)


def _compute_grid_sizes(
    sizes: DataFrame, keys: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Compute each key's slice count per axis, so that slice sizes multiply to about the cell limit."""
    log_limit = math.log(_get_cell_limit(sizes.sparkSession))
    exponent = (
        f"1 - {log_limit} / greatest({_log_combination_count_sql(axes)}, {log_limit})"
    )
    return sizes.selectExpr(
        *keys,
        f"{' + '.join(f'{axis}_rows' for axis in axes)} AS _rows",
        *(
            f"bigint(rint(power(greatest({a}_rows, 1), {exponent}))) AS {a}_slices"
            for a in axes
        ),
    )


def _replicate_to_cells(
    df: DataFrame, grids: DataFrame, key: str, axes: Sequence[str]
) -> DataFrame:
    """Replicate each row to every grid cell in its slice.

    ``_cell`` is a mixed-radix number with one digit per axis. A row's hash sets the digit for its
    own axis, and ``_others`` enumerates all values of the remaining digits.
    """

    def cell_count_sql(selected_axes: Sequence[str]) -> str:
        return " * ".join(["1L", *(f"{axis}_slices" for axis in selected_axes)])

    radix = " ".join(f"WHEN '{axis}' THEN {axis}_slices" for axis in axes)
    stride = " ".join(
        f"WHEN '{axis}' THEN {cell_count_sql(axes[:i])}" for i, axis in enumerate(axes)
    )
    digit = "pmod(xxhash64(_serial), _radix)"
    cell_id = (
        f"pmod(_others, _stride) + _stride * ({digit} + _radix * (_others DIV _stride))"
    )
    return (
        join_group_columns(df, grids, [key], "_rows")
        .selectExpr(
            "*",
            f"CASE part {radix} END AS _radix",
            f"CASE part {stride} END AS _stride",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0L, {cell_count_sql(axes)} DIV _radix - 1)) AS _others",
        )
        .selectExpr("*", f"{cell_id} AS _cell")
    )
