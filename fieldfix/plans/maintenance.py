"""Sink maintenance jobs, needed because the daily run never deletes and only sees changed trials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldfix.operators.joins import checkpoint_with_size
from fieldfix.operators.upsert import (
    NULL_SAFE,
    UpsertCounts,
    compute_resync_actions,
    to_unified,
)
from fieldfix.rules import FEED
from fieldfix.sinks.parquet import ParquetSinks, upsert
from fieldfix.sinks.table import ParquetTable


def resync_history(history: ParquetTable, full_load: DataFrame) -> DataFrame:
    """Rewrite the history table to match ``full_load`` and return each trial's merge action.

    Unchanged rows keep their batch id.
    """
    version = history.versions.current()
    stored = history.read(version)
    actions = compute_resync_actions(
        full_load, stored, "id_ensayo", "id_download_batch"
    )
    history.replace(actions.filter("merge_action <> 'delete'"), since=version)

    written = history.last_update("merge_action string").select(
        "id_ensayo", "merge_action", "id_download_batch"
    )
    deleted = stored.join(written, "id_ensayo", "left_anti")
    return written.union(deleted.selectExpr("id_ensayo", "'delete'", "NULL"))


def resync_unified(sinks: ParquetSinks) -> None:
    """Overwrite this feed's unified rows from the history table, preserving other feeds' rows.

    A resync changes rows without changing ``updated_at``, so no update condition would propagate
    those changes.
    """
    version = sinks.unified.versions.current()
    other_feed_rows = sinks.unified.read(version).filter(f"fuente <> '{FEED}'")
    feed_rows = to_unified(sinks.history.read().filter(f"fuente = '{FEED}'"))
    sinks.unified.replace(other_feed_rows.unionByName(feed_rows), since=version)


def find_retired_trials(
    trials: DataFrame, history: DataFrame, unified: DataFrame
) -> DataFrame:
    """Return published trials deleted or deactivated in the source, and which sinks contain them."""
    tagged_ids = (
        trials.selectExpr(
            "id AS id_ensayo", "if(activo = 1, 'active', 'inactive') AS seen"
        )
        .union(history.selectExpr("id_ensayo", "'history'"))
        .union(unified.filter(f"fuente = '{FEED}'").selectExpr("id_ensay", "'unified'"))
    )
    tags = ("active", "inactive", "history", "unified")
    return (
        tagged_ids.groupBy("id_ensayo")
        .agg(*(expr(f"any(seen = '{tag}') AS in_{tag}") for tag in tags))
        .filter("(in_history OR in_unified) AND NOT in_active")
        .selectExpr(
            "id_ensayo",
            "if(in_inactive, 'inactive', 'deleted') AS reason",
            "in_history",
            "in_unified",
        )
    )


def purge_retired(sinks: ParquetSinks, trials: DataFrame) -> DataFrame:
    """Rewrite both sinks without the trials from :func:`find_retired_trials`; return those trials."""
    history_version = sinks.history.versions.current()
    unified_version = sinks.unified.versions.current()
    history = sinks.history.read(history_version)
    unified = sinks.unified.read(unified_version)
    retired = checkpoint_with_size(find_retired_trials(trials, history, unified))
    if retired.count:
        is_retired = expr(f"id_ensay = id_ensayo AND fuente = '{FEED}'")
        sinks.unified.replace(
            unified.join(retired.join_side, is_retired, "left_anti"), unified_version
        )
        sinks.history.replace(
            history.join(retired.join_side, "id_ensayo", "left_anti"), history_version
        )
    return retired.rows


def repair_unified(sinks: ParquetSinks) -> UpsertCounts:
    """Upsert history rows that are missing from the unified table or differ in ``updated_at``."""
    return upsert(sinks.unified, to_unified(sinks.history.read()), NULL_SAFE)
