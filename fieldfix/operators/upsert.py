"""Compute the merge actions for upserting a batch of staged rows into a keyed table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfix.errors import DuplicateKeyError
from fieldfix.rules import RESPONSIBLE
from fieldfix.schemas import UNIFIED


@dataclass(frozen=True)
class UpdateCondition:
    """Condition under which a staged row replaces the stored row with the same key.

    ``condition`` is standard SQL, so both Spark and a database can run it. The ``{stored}`` and
    ``{staged}`` placeholders refer to each row's ``version`` column. If the condition evaluates to
    null, the stored row is unchanged.
    """

    condition: str
    version: str = "updated_at"

    def sql(self, stored: str, staged: str) -> str:
        return self.condition.format(stored=stored, staged=staged)


# Used by the daily job. An older edit overwrites a newer one; a never-edited row is never updated.
CHANGED = UpdateCondition("{stored} <> {staged}")
# Only later edits replace a row, including one that was never edited.
NEWER = UpdateCondition(
    "{staged} > {stored} OR ({stored} IS NULL AND {staged} IS NOT NULL)"
)
# Any version difference replaces a row; null is distinct from every timestamp.
NULL_SAFE = UpdateCondition(
    "{stored} <> {staged} OR ({stored} IS NULL AND {staged} IS NOT NULL)"
    " OR ({stored} IS NOT NULL AND {staged} IS NULL)"
)
UPDATE_CONDITIONS = {"changed": CHANGED, "newer": NEWER, "null_safe": NULL_SAFE}

# Maps each renamed column of the unified table to its source column in the history table.
UNIFIED_COLUMN_MAPPING = {
    "id_ensay": "id_ensayo",
    "fch_d_smb": "fecha_de_siembra",
    "nmbr_ens": "nombre_ensayo",
    "lcldd_nm": "localidad",
    "sb_rgn_nm": "micro_region",
    "mcr_rgn_n": "macro_region",
    "pas_nmbr": "pais",
    "lat": "latitud",
    "lon": "longitud",
}
UNIFIED_CONSTANTS = {"altitud": "0", "nmbr_rsp": f"'{RESPONSIBLE}'"}


@dataclass(frozen=True)
class UpsertCounts:
    """Number of rows inserted and replaced by an upsert."""

    inserted: int = 0
    replaced: int = 0


def build_unified_expressions(
    column_to_sql: Callable[[str], str] = str,
) -> dict[str, str]:
    """Build the SQL for each unified column. ``column_to_sql`` renders a history column as SQL."""
    return {
        column: UNIFIED_CONSTANTS.get(column)
        or column_to_sql(UNIFIED_COLUMN_MAPPING.get(column, column))
        for column in UNIFIED.columns
    }


def to_unified(df: DataFrame) -> DataFrame:
    """Project staged or history rows onto the unified schema shared with other feeds."""
    return df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in build_unified_expressions().items())
    )


def require_unique_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` with an example key if any key is duplicated."""
    duplicate = df.groupBy(*key).count().filter("count > 1").orderBy(*key).first()
    if duplicate:
        raise DuplicateKeyError(f"a key is staged more than once: {duplicate.asDict()}")


def with_stored_version(
    staged: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    version_column: str = "updated_at",
) -> DataFrame:
    """Add ``is_stored`` (true or null) and ``stored_version``. No other stored column is read."""
    versions = stored.selectExpr(
        *key, "true AS is_stored", f"{version_column} AS stored_version"
    )
    return staged.join(versions, list(key), "left")


def compute_upsert_changes(
    staged: DataFrame, stored: DataFrame, key: Sequence[str], condition: UpdateCondition
) -> DataFrame:
    """Return the staged rows to upsert, with ``merge_action`` set to ``insert`` or ``replace``."""
    return (
        with_stored_version(staged, stored, key, condition.version)
        .filter(
            f"is_stored IS NULL OR ({condition.sql('stored_version', condition.version)})"
        )
        .selectExpr(
            *staged.columns, "if(is_stored, 'replace', 'insert') AS merge_action"
        )
    )


def compute_resync_actions(
    source: DataFrame, stored: DataFrame, key: str, audit_column: str
) -> DataFrame:
    """Return the ``merge_action`` and resulting row per key to sync ``stored`` with ``source``.

    Rows are compared on all columns except ``audit_column``, which keeps its stored value for
    unchanged rows. Deleted rows have only their key populated.
    """
    content_expr = f"struct({', '.join(c for c in source.columns if c not in (key, audit_column))})"
    existing = stored.selectExpr(
        key, f"{content_expr} AS _content", f"{audit_column} AS _stamp"
    )
    action_expr = f"""CASE WHEN _content IS NULL THEN 'insert'
                      WHEN _is_fresh IS NULL THEN 'delete'
                      WHEN _content <=> {content_expr} THEN 'unchanged'
                      ELSE 'update' END"""
    return (
        source.selectExpr("*", "true AS _is_fresh")
        .join(existing, key, "full")
        .withColumn("merge_action", F.expr(action_expr))
        .withColumn(
            audit_column,
            F.expr(f"if(merge_action = 'unchanged', _stamp, {audit_column})"),
        )
        .selectExpr(*source.columns, "merge_action")
    )
