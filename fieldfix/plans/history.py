"""Queries that reconcile the sinks with the source and each other, and preview repairs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from fieldfix.functions.coordinates import is_in_range
from fieldfix.functions.rows import build_stack_sql
from fieldfix.functions.sphere import great_circle_km
from fieldfix.functions.times import (
    CHANGE_TIME,
    changed_after,
    timestamp_ntz_literal,
    truncate_to_seconds,
)
from fieldfix.operators.extract import fetch
from fieldfix.operators.joins import join_group_columns
from fieldfix.operators.running import with_preceding_aggregate
from fieldfix.operators.staging import build_staged_trials
from fieldfix.operators.upsert import (
    CHANGED,
    NEWER,
    UNIFIED_CONSTANTS,
    to_unified,
    with_stored_version,
)
from fieldfix.plans import maintenance, timeline
from fieldfix.plans.ingest import get_high_water_mark
from fieldfix.plans.runs import working_sinks
from fieldfix.plans.trials import BATCH_ID, build_full_load, trial_clean
from fieldfix.rules import FEED, LEVEL_COORDINATE_COLUMNS
from fieldfix.schemas import HISTORY, TRIAL_VERSIONS, TRIALS, UNIFIED
from fieldfix.sinks.parquet import upsert
from fieldfix.sinks.table import ParquetTable
from fieldfix.sources.tables import TrialSource, read_table
from fieldfix.workspace import create_work_folder

__all__ = [
    "upsert_action_log",
    "upsert_newer_wins",
    "history_full_resync",
    "history_versions",
    "sinks_purge_retired",
    "unified_repair_from_history",
    "history_stale_rows",
    "history_lookback_yield",
    "history_column_drift",
    "history_moved_points",
    "sink_reconciliation",
    "batch_lineage",
]


def _create_working_history(spark: SparkSession, tables: str) -> ParquetTable:
    history = ParquetTable(spark, create_work_folder(spark, "history").path, HISTORY)
    history.start_from(tables)
    return history


def upsert_action_log(spark: SparkSession, tables: str) -> DataFrame:
    """Dry-run a full reload with the daily update condition and return each trial's merge action.

    ``insert``, ``replace_newer`` and ``keep_same`` are the intended cases. ``keep_frozen`` loses
    a trial's first update, ``replace_older`` overwrites a newer row with an older one, and
    ``keep_undated`` keeps a row whose source ``updated_at`` is now null.
    """
    history = read_table(spark, tables, HISTORY)
    return with_stored_version(
        build_full_load(spark, tables), history, HISTORY.key
    ).selectExpr(
        "id_ensayo",
        "updated_at AS staged_updated_at",
        "stored_version AS stored_updated_at",
        """CASE WHEN is_stored IS NULL THEN 'insert'
                WHEN updated_at <=> stored_version THEN 'keep_same'
                WHEN stored_version IS NULL THEN 'keep_frozen'
                WHEN updated_at IS NULL THEN 'keep_undated'
                WHEN updated_at > stored_version THEN 'replace_newer'
                ELSE 'replace_older' END AS merge_action""",
    )


def upsert_newer_wins(spark: SparkSession, tables: str) -> DataFrame:
    """Return the history table after a full reload in which only newer rows replace stored ones.

    Unlike with the daily update condition, a row with a null ``updated_at`` receives its first
    update, and ``updated_at`` never decreases.
    """
    history = _create_working_history(spark, tables)
    upsert(history, build_full_load(spark, tables), NEWER)
    return history.read()


def history_full_resync(spark: SparkSession, tables: str) -> DataFrame:
    """Resync a copy of the history table with the source through inserts, updates and deletes.

    Rows are compared on all columns, so this also picks up changes to lots, farms and attributes,
    which don't advance the high-water mark. Returns each trial's ``merge_action`` and resulting
    batch id.
    """
    return maintenance.resync_history(
        _create_working_history(spark, tables), build_full_load(spark, tables)
    )


def history_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Return every version of each trial with its validity period (SCD Type 2).

    The versions table is seeded from the history table, then all cleaned rows are merged in. A
    version is valid from its ``updated_at``, or ``created_at`` if null, until the next version.
    """
    versions = ParquetTable(
        spark, create_work_folder(spark, "versions").path, TRIAL_VERSIONS
    )
    timeline.initialise_versions(versions, read_table(spark, tables, HISTORY))
    timeline.merge_versions(versions, trial_clean(spark, tables))
    return versions.read()


def sinks_purge_retired(spark: SparkSession, tables: str) -> DataFrame:
    """Purge deleted and deactivated trials from copies of both sinks and return those trials.

    The ``reason`` is ``deleted`` if the source has no row for the trial, and ``inactive`` if it has
    no active one. Rows from other feeds are never removed.
    """
    trials = read_table(spark, tables, TRIALS)
    return maintenance.purge_retired(working_sinks(spark, tables), trials)


def unified_repair_from_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the unified table after backfilling missed batches from the history table.

    A history row is inserted if its key is new, and replaces the stored row if ``updated_at``
    differs in a null-safe comparison. It keeps its original batch id.
    """
    sinks = working_sinks(spark, tables)
    maintenance.repair_unified(sinks)
    return sinks.unified.read()


def history_stale_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return stored trials with a newer update in the source, and why it hasn't been applied.

    The update condition never replaces a ``frozen`` row (null ``updated_at``), the job never
    fetches a ``behind_mark`` update (at or before the high-water mark), and the next run fetches
    a ``pending`` one.
    """
    history = read_table(spark, tables, HISTORY)
    source_updates = (
        read_table(spark, tables, TRIALS)
        .filter("activo = 1 AND updated_at IS NOT NULL")
        .groupBy(expr("id AS id_ensayo"))
        .agg(expr("max(updated_at) AS source_updated_at"))
    )
    return (
        history.join(source_updates, "id_ensayo")
        .filter("updated_at IS NULL OR updated_at < source_updated_at")
        .withColumn("mark", timestamp_ntz_literal(get_high_water_mark(history)))
        .selectExpr(
            "id_ensayo",
            "updated_at AS stored_updated_at",
            "source_updated_at",
            """CASE WHEN updated_at IS NULL THEN 'frozen'
                    WHEN source_updated_at <= mark THEN 'behind_mark'
                    ELSE 'pending' END AS cause""",
            f"datediff(date(source_updated_at), date({CHANGE_TIME})) AS lag_days",
        )
    )


def history_lookback_yield(
    spark: SparkSession, tables: str, days: Sequence[int] = (0, 1, 7, 30, 90, 365)
) -> DataFrame:
    """Count the trials the next run would stage, insert and replace for each lookback window.

    A longer lookback stages more rows to catch late-arriving changes. Once the insert and
    replacement counts stop growing, a longer window is no longer worth its cost.
    """
    history = read_table(spark, tables, HISTORY)
    high_water_mark = get_high_water_mark(history)
    staged_flags = {
        f"staged_{n}": changed_after(
            high_water_mark and high_water_mark - timedelta(days=n)
        )
        for n in days
    }
    lookback_exprs = (
        f"""{n} AS lookback_days,
            count_if(staged_{n}) AS staged,
            count_if(staged_{n} AND is_stored IS NULL) AS inserted,
            count_if(staged_{n} AND ({CHANGED.sql("stored_version", "updated_at")})) AS replaced"""
        for n in days
    )
    earliest_cutoff = high_water_mark and high_water_mark - timedelta(days=max(days))
    fetched = fetch(
        TrialSource.from_parquet(spark, tables), earliest_cutoff, one_pass=True
    )
    return (
        with_stored_version(
            build_staged_trials(fetched, BATCH_ID), history, HISTORY.key
        )
        .withColumns(staged_flags)
        .selectExpr(build_stack_sql(lookback_exprs))
    )


def history_column_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Count, per column, the stored values that a full reload would keep, fill, clear or change.

    Only trials present in both the history table and the reload are compared. The result shows
    which columns are stale and whether a resync is needed.
    """
    columns = [
        name
        for name in HISTORY.columns
        if name not in ("id_ensayo", "id_download_batch")
    ]
    state_codes = {
        "same_rows": "s",
        "filled_rows": "f",
        "cleared_rows": "x",
        "changed_rows": "c",
    }
    state_exprs = (
        f"""CASE WHEN stored.{name} <=> fresh.{name} THEN 's' WHEN stored.{name} IS NULL THEN 'f'
                 WHEN fresh.{name} IS NULL THEN 'x' ELSE 'c' END"""
        for name in columns
    )
    # State patterns have low cardinality, so aggregate by pattern before unpivoting by column.
    pattern_counts = (
        read_table(spark, tables, HISTORY)
        .alias("stored")
        .join(build_full_load(spark, tables).alias("fresh"), "id_ensayo")
        .groupBy(expr(f"concat({', '.join(state_exprs)}) AS pattern"))
        .agg(expr("count(*) AS trials"))
    )
    zero_count_row = spark.sql("SELECT '' AS pattern, 0L AS trials")
    unpivot_sql = build_stack_sql(
        f"'{name}' AS column_name, substring(pattern, {position}, 1) AS state"
        for position, name in enumerate(columns, start=1)
    )
    count_exprs = (
        expr(f"sum(if(state = '{code}', trials, 0)) AS {name}")
        for name, code in state_codes.items()
    )
    unpivoted = pattern_counts.union(zero_count_row).selectExpr("trials", unpivot_sql)
    return unpivoted.groupBy("column_name").agg(*count_exprs)


def history_moved_points(spark: SparkSession, tables: str) -> DataFrame:
    """Return stored trials whose point a full reload would move, with the distance and cause.

    The ``cause`` is ``other_level`` if the point now comes from another level, ``edited_pair`` if
    that level's coordinates have changed, and ``other_repair`` if the same coordinates now resolve
    to a different point. ``distance_km`` is null where the stored coordinates are out of range.
    """

    def select_points(df: DataFrame, prefix: str) -> DataFrame:
        when_clauses = (
            f"WHEN '{level}' THEN array({x}, {y})"
            for level, (x, y) in LEVEL_COORDINATE_COLUMNS.items()
        )
        return df.selectExpr(
            "id_ensayo",
            f"fuente_de_coordenadas AS {prefix}_level",
            f"CASE fuente_de_coordenadas {' '.join(when_clauses)} END AS {prefix}_pair",
            f"longitud AS {prefix}_longitud",
            f"latitud AS {prefix}_latitud",
        )

    stored_columns = ("stored_longitud", "stored_latitud")
    fresh_columns = ("fresh_longitud", "fresh_latitud")
    cause = expr("""CASE WHEN stored_level <> fresh_level THEN 'other_level'
                WHEN stored_pair <> fresh_pair THEN 'edited_pair'
                ELSE 'other_repair' END""")
    distance = when(
        is_in_range(*stored_columns), great_circle_km(*stored_columns, *fresh_columns)
    )
    return (
        select_points(read_table(spark, tables, HISTORY), "stored")
        .join(select_points(build_full_load(spark, tables), "fresh"), "id_ensayo")
        .filter("stored_longitud <> fresh_longitud OR stored_latitud <> fresh_latitud")
        .withColumns({"cause": cause, "distance_km": distance})
        .drop("stored_pair", "fresh_pair")
    )


def sink_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the trials that are missing from one sink or differ between the two.

    ``status`` is ``only_history``, ``only_unified`` or ``differs``. For ``differs``,
    ``differing_columns`` lists the mismatched columns alphabetically, by their names in the unified
    table. Rows from other feeds are excluded.
    """
    compared_columns = sorted(
        set(UNIFIED.columns) - set(UNIFIED.key) - set(UNIFIED_CONSTANTS)
    )
    mismatch_sql = ", ".join(
        f"if(h.{c} <=> u.{c}, NULL, '{c}')" for c in compared_columns
    )
    history = to_unified(read_table(spark, tables, HISTORY)).alias("h")
    unified = read_table(spark, tables, UNIFIED).filter(f"fuente = '{FEED}'").alias("u")
    return (
        history.join(unified, expr("h.id_ensay = u.id_ensay"), "full")
        .selectExpr(
            "coalesce(h.id_ensay, u.id_ensay) AS id_ensayo",
            """CASE WHEN u.id_ensay IS NULL THEN 'only_history'
                    WHEN h.id_ensay IS NULL THEN 'only_unified'
                    ELSE 'differs' END AS status""",
            f"if(h.id_ensay = u.id_ensay, concat_ws(',', {mismatch_sql}), NULL) AS differing_columns",
        )
        .filter("differing_columns IS DISTINCT FROM ''")
    )


def batch_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each batch's history rows, prior high-water mark and gaps in the unified table.

    ``mark_before`` is the latest ``updated_at`` of earlier batches, truncated to seconds, and
    ``late_trials`` counts the batch's rows that changed at or before it. A batch with many rows
    ``missing_in_unified`` was probably interrupted between its two upserts.
    """
    batch_column = "id_download_batch"
    history = read_table(spark, tables, HISTORY)
    batch_stats = history.groupBy(batch_column).agg(
        expr("max(updated_at) AS last_edit"), expr("count(*) AS batch_rows")
    )
    high_water_marks = with_preceding_aggregate(
        batch_stats, "mark_before", "max", "last_edit", [batch_column]
    ).withColumn("mark_before", truncate_to_seconds("mark_before"))
    unified_keys = read_table(spark, tables, UNIFIED).selectExpr(
        "id_ensay AS id_ensayo", "fuente", "true AS is_shared"
    )
    changes = history.join(unified_keys, ["id_ensayo", "fuente"], "left").selectExpr(
        batch_column, "id_ensayo", f"{CHANGE_TIME} AS changed_at", "is_shared"
    )
    return (
        join_group_columns(changes, high_water_marks, [batch_column], "batch_rows")
        .groupBy(batch_column)
        .agg(
            expr("count(*) AS trials"),
            expr("min(changed_at) AS first_change"),
            expr("max(changed_at) AS last_change"),
            expr("max(mark_before) AS mark_before"),
            expr("count_if(changed_at <= mark_before) AS late_trials"),
            expr("count_if(is_shared IS NULL) AS missing_in_unified"),
        )
    )
