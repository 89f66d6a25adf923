"""Row-level expressions for ranking record versions and expanding structs into rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, inline_outer

from fieldfix.functions.times import CHANGE_TIME


def build_precedence_key(columns: Sequence[str], latest_first: bool = True) -> str:
    """Build SQL for a struct sort key that orders the preferred version of a row first.

    With ``latest_first``, rows sort by change time descending, nulls last. Ties are broken by
    ``columns`` ascending, nulls last. The struct includes ``columns`` under their original names,
    so a plain ``min`` selects the preferred row and benefits from map-side aggregation.
    """
    fields = [f"{column} IS NULL AS _no_{column}, {column}" for column in columns]
    if latest_first:
        age = f"TIMESTAMP_NTZ '1970-01-01' - {CHANGE_TIME}"
        fields.insert(0, f"{CHANGE_TIME} IS NULL AS _undated, {age} AS _age")
    return f"struct({', '.join(fields)})"


def precedence_rank(partition_cols: Sequence[str], columns: Sequence[str]) -> Column:
    """Number the rows of each window partition from 1, in :func:`build_precedence_key` order."""
    tiebreakers = ", ".join(f"{column} NULLS LAST" for column in columns)
    order_by = f"{CHANGE_TIME} DESC NULLS LAST, {tiebreakers}"
    return expr(
        f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by})"
    )


def unpack_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns, which are all null if the struct is null.

    Unlike ``struct.*``, this evaluates the struct once: Spark doesn't inline a generator's
    expression into downstream filters and projections.
    """
    return inline_outer(array(struct))


def build_stack_sql(field_lists: Iterable[str]) -> str:
    """Build SQL that generates one row per list of named fields."""
    return f"inline(array({', '.join(f'struct({fields})' for fields in field_lists)}))"
