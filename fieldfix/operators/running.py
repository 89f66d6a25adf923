"""Running aggregates and row numbers for groups too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, spark_partition_id

from fieldfix.workspace import checkpoint

# SQL templates for merging two partial aggregates, either of which may be null.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: str,
    value_expr: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the ``sum``, ``min`` or ``max`` of ``value_expr`` over preceding rows per ``by`` group.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned, and
    each partition's running aggregate is merged with the aggregate of the preceding partitions.
    ``order_by`` must have no ties, and ``by`` no nulls. The first row of each group gets null.
    """
    # Range boundaries are sampled, so checkpoint to ensure both passes see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    range_keys = [*by, "_range"]

    def aggregate_preceding(
        column: str, partition_cols: Sequence[str], order_cols: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return expr(f"{agg_func}({column})").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # This window is small: each group has at most one row per shuffle partition.
    prefix_totals = (
        partitioned.groupBy(*range_keys)
        .agg(expr(f"{agg_func}({value_expr}) AS _total"))
        .select(
            *range_keys, aggregate_preceding("_total", by, ["_range"]).alias("_carried")
        )
    )
    return (
        partitioned.withColumn(
            "_local", aggregate_preceding(value_expr, range_keys, order_by)
        )
        .join(prefix_totals, range_keys)
        .selectExpr(
            *df.columns,
            f"{_MERGE_TEMPLATES[agg_func].format('_carried', '_local')} AS {output_col}",
        )
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group."""
    with_counts = with_preceding_aggregate(df, output_col, "sum", "1L", order_by, by)
    return with_counts.withColumn(output_col, expr(f"coalesce({output_col}, 0) + 1"))
