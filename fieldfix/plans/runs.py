"""Dry runs of the daily ingest job that do not modify the given sinks.

Each query runs the job against its own temporary sinks in the shared work folder and returns the
output, to preview a nightly run before it executes in production. Queries that return no counters
skip computing them.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from fieldfix.functions.sphere import great_circle_km
from fieldfix.functions.times import (
    CHANGE_TIME,
    change_time,
    changed_after,
    timestamp_ntz_literal,
)
from fieldfix.operators.cleaning import assess_rows
from fieldfix.operators.counters import REPORTED_COUNTERS, batch_counters, run_counters
from fieldfix.operators.extract import fetch, fetch_backlog, extract_preprocessed_trials
from fieldfix.operators.staging import get_rejected_rows
from fieldfix.operators.upsert import UpdateCondition, UpsertCounts
from fieldfix.plans.ingest import (
    IngestOptions,
    RunResult,
    run_ingest,
    to_high_water_mark,
)
from fieldfix.plans.trials import (
    BATCH_ID,
    read_assessed_trials,
    read_high_water_mark,
    trial_clean,
)
from fieldfix.rules import FEED
from fieldfix.schemas import QUARANTINE, RUN_LOG, TRIALS
from fieldfix.sinks.parquet import ParquetSinks
from fieldfix.sinks.table import ParquetTable
from fieldfix.sources.tables import TrialSource, read_table
from fieldfix.workspace import spooled, create_work_folder

__all__ = [
    "ingest_first_load",
    "ingest_load_by_bounds",
    "ingest_daily_increment",
    "ingest_unified_publish",
    "ingest_staging_refresh",
    "ingest_restart_after_stop",
    "ingest_consecutive_runs",
    "ingest_with_lookback",
    "ingest_logged_run",
    "ingest_run_report",
    "ingest_strict_gate",
    "ingest_quarantine",
    "ingest_mark_status",
    "ingest_duplicate_keys",
]

_BATCH_ID_TEXT = str(BATCH_ID)
_NO_REPORT_OPTIONS = IngestOptions(report=False)

# Exclusive change-time cutoff for each catch-up run; None means no upper bound.
CATCH_UP_CUTOFFS = (
    datetime(2025, 10, 1),
    datetime(2025, 11, 1),
    datetime(2025, 12, 1),
    None,
    None,
)


def working_sinks(spark: SparkSession, tables: str | None = None) -> ParquetSinks:
    """Create temporary sinks, seeded with the history and unified rows in ``tables`` if given."""
    sinks = ParquetSinks(spark, create_work_folder(spark, "sinks").path)
    if tables is not None:
        sinks.start_from(tables)
    return sinks


def ingest_first_load(
    spark: SparkSession, tables: str, batch_id: str = _BATCH_ID_TEXT
) -> DataFrame:
    """Return the history table after a full load into empty sinks, which have no high-water mark.

    Each trial that passes cleaning is deduplicated to its latest version, with ties broken by the
    smallest row. Invalid rows are dropped and never fail the run.
    """
    sinks = working_sinks(spark)
    run_ingest(
        TrialSource.from_parquet(spark, tables), sinks, batch_id, _NO_REPORT_OPTIONS
    )
    return sinks.history.read()


def ingest_load_by_bounds(
    spark: SparkSession, tables: str, batch_id: str = _BATCH_ID_TEXT
) -> DataFrame:
    """Return the history table after a full load that repairs coordinates by country bounding box.

    Unlike the standard repair, this preserves the axis order of unsigned pairs and keeps northern
    Brazil north of the equator. Pairs with no candidate in the box fall back to the standard repair.
    """
    sinks = working_sinks(spark)
    options = replace(_NO_REPORT_OPTIONS, by_bounds=True)
    run_ingest(TrialSource.from_parquet(spark, tables), sinks, batch_id, options)
    return sinks.history.read()


def ingest_daily_increment(
    spark: SparkSession, tables: str, batch_id: str = _BATCH_ID_TEXT
) -> DataFrame:
    """Return the history table after upserting the trials changed since the high-water mark.

    New trials are inserted. An existing trial is replaced only if the stored and staged
    ``updated_at`` are both non-null and differ; otherwise it keeps its row and batch id. Nothing is
    deleted, and the run is idempotent.
    """
    sinks = working_sinks(spark, tables)
    run_ingest(
        TrialSource.from_parquet(spark, tables), sinks, batch_id, _NO_REPORT_OPTIONS
    )
    return sinks.history.read()


def ingest_unified_publish(
    spark: SparkSession, tables: str, batch_id: str = _BATCH_ID_TEXT
) -> DataFrame:
    """Return the unified table after one run, leaving rows from other feeds unchanged.

    Staged rows are mapped to the table's short column names and upserted by trial and feed. The
    update condition uses the unified row's ``updated_at``, not the history table's.
    """
    sinks = working_sinks(spark, tables)
    run_ingest(
        TrialSource.from_parquet(spark, tables), sinks, batch_id, _NO_REPORT_OPTIONS
    )
    return sinks.unified.read()


def ingest_staging_refresh(
    spark: SparkSession, tables: str, batch_id: str = _BATCH_ID_TEXT
) -> DataFrame:
    """Return the staging table after a run overwrites the previous batch.

    It contains every staged trial, including those the upserts later ignore. A run with nothing to
    stage leaves the previous batch in place.
    """
    sinks = working_sinks(spark)
    sinks.history.start_from(tables)
    history_df = sinks.history.read()
    last_batch_id = history_df.selectExpr("max(id_download_batch)").scalar()
    sinks.staging.replace(history_df.filter(col("id_download_batch") == last_batch_id))
    run_ingest(
        TrialSource.from_parquet(spark, tables), sinks, batch_id, _NO_REPORT_OPTIONS
    )
    return sinks.staging.read()


class _SimulatedFailure(Exception):
    """Failure injected to test restart recovery."""


class _FailBetweenUpsertsSinks(ParquetSinks):
    def publish_history(self, guard: UpdateCondition) -> UpsertCounts:
        raise _SimulatedFailure


def ingest_restart_after_stop(
    spark: SparkSession, tables: str, batch_id: str = _BATCH_ID_TEXT
) -> DataFrame:
    """Return each trial's version in both sinks after a failure between upserts and a retry.

    This simulates crash recovery. The retry relies only on what the first attempt persisted, and
    both sinks must match an uninterrupted run. A sink's columns are null if it lacks the trial.
    """
    source = TrialSource.from_parquet(spark, tables)
    folder = working_sinks(spark, tables).folder
    with suppress(_SimulatedFailure):
        run_ingest(
            source,
            _FailBetweenUpsertsSinks(spark, folder),
            batch_id,
            _NO_REPORT_OPTIONS,
        )

    sinks = ParquetSinks(spark, folder)
    run_ingest(source, sinks, batch_id, _NO_REPORT_OPTIONS)
    history_df = sinks.history.read().selectExpr(
        "id_ensayo",
        "updated_at AS history_updated_at",
        "id_download_batch AS history_batch",
    )
    feed_df = sinks.unified.read().filter(f"fuente = '{FEED}'")
    unified_df = feed_df.selectExpr(
        "id_ensay AS id_ensayo",
        "updated_at AS unified_updated_at",
        "id_download_batch AS unified_batch",
    )
    return history_df.join(unified_df, "id_ensayo", "full")


def ingest_consecutive_runs(
    spark: SparkSession,
    tables: str,
    cutoffs: Sequence[datetime | None] = CATCH_UP_CUTOFFS,
    first_batch_id: int = BATCH_ID,
) -> DataFrame:
    """Run one catch-up batch per cutoff and return the run log.

    Each run resumes from the previous run's high-water mark and reads only trial rows changed
    before its cutoff, which splits a large backlog into normal-sized batches. Each log row reports
    how many trials were ``staged``, how many of those were ``inserted``, ``replaced`` and
    ``ignored`` in the history table, and that table's resulting row count.
    """
    source = TrialSource.from_parquet(spark, tables)
    sinks = working_sinks(spark, tables)
    # A stored updated_at is only replaced by one after the high-water mark, so no later mark can
    # precede the initial one.
    source = fetch_backlog(source, to_high_water_mark(sinks.latest_edit()))
    log_dfs = []
    for batch_id, cutoff in enumerate(cutoffs, start=first_batch_id):
        trials_df = (
            source.trials.filter(change_time() < timestamp_ntz_literal(cutoff))
            if cutoff
            else source.trials
        )
        run = run_ingest(
            replace(source, trials=trials_df), sinks, str(batch_id), _NO_REPORT_OPTIONS
        )
        inserted = run.history.inserted
        replaced = run.history.replaced
        log_dfs.append(
            sinks.history.read()
            .agg(
                expr("count(*) AS history_rows"),
                timestamp_ntz_literal(run.mark).alias("mark"),
            )
            .selectExpr(
                f"{batch_id}L AS id_download_batch",
                "mark",
                f"{run.staged}L AS staged",
                f"{inserted}L AS inserted",
                f"{replaced}L AS replaced",
                f"{run.staged - inserted - replaced}L AS ignored",
                "history_rows",
            )
        )
    return reduce(DataFrame.union, log_dfs)


def ingest_with_lookback(
    spark: SparkSession,
    tables: str,
    batch_id: str = _BATCH_ID_TEXT,
    lookback: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return the rows written by a run with a lookback window, flagging late arrivals.

    A change can reach the source after a newer one has advanced the high-water mark, so a regular
    run would never fetch it. ``is_late`` is true for rows fetched only because of the lookback.
    """
    sinks = working_sinks(spark, tables)
    source = TrialSource.from_parquet(spark, tables)
    run = run_ingest(
        source, sinks, batch_id, replace(_NO_REPORT_OPTIONS, lookback=lookback)
    )
    written_df = _get_history_writes(sinks, run)
    return written_df.withColumn("mark", timestamp_ntz_literal(run.mark)).selectExpr(
        "id_ensayo",
        "merge_action",
        f"coalesce({CHANGE_TIME} <= mark, false) AS is_late",
        f"{CHANGE_TIME} AS changed_at",
        "longitud",
        "latitud",
        "fuente_de_coordenadas",
    )


def ingest_with_merge_actions(
    source: TrialSource, sinks: ParquetSinks, batch_id: str = _BATCH_ID_TEXT
) -> DataFrame:
    """Run the job on any source and return each staged trial with its history merge action.

    The ``merge_action`` is ``insert``, ``replace`` or ``keep``.
    """
    run = run_ingest(source, sinks, batch_id, _NO_REPORT_OPTIONS)
    actions_df = _get_history_writes(sinks, run).select("id_ensayo", "merge_action")
    staged_df = sinks.staging.read().filter(lit(run.staged > 0))
    return staged_df.join(actions_df, "id_ensayo", "left").selectExpr(
        "id_ensayo",
        "coalesce(merge_action, 'keep') AS merge_action",
        "fecha_de_siembra",
        "created_at",
        "updated_at",
        "longitud",
        "latitud",
    )


def _get_history_writes(sinks: ParquetSinks, run: RunResult) -> DataFrame:
    if run.history == UpsertCounts():
        return (
            sinks.history.read().selectExpr("*", "'' AS merge_action").filter("false")
        )
    return sinks.history.last_update("merge_action string")


def ingest_logged_run(
    spark: SparkSession, tables: str, batch_id: str = _BATCH_ID_TEXT
) -> DataFrame:
    """Return the log of one run, computed from the same rows it publishes.

    The ``counter`` section has the counts from :func:`ingest_run_report`. The ``country``, ``level``
    and ``day`` sections count the batch's cleaned rows, and ``column`` counts their non-null values.
    A country has a ``warning`` if none of its fetched rows has a coordinate pair.
    """
    sinks = working_sinks(spark, tables)
    options = IngestOptions(summaries=sinks.folder)
    run_ingest(TrialSource.from_parquet(spark, tables), sinks, batch_id, options)
    return ParquetTable(spark, sinks.folder, RUN_LOG).read().orderBy("section", "item")


def ingest_run_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row with the next run's high-water mark and its row counts at each step.

    The counts reconcile: ``fetched`` is the sum of ``repeated``, the four cleaning rejection
    reasons, ``duplicate_key`` and ``staged``. ``bad_number`` and ``swapped`` count rows that may or
    may not be kept.
    """
    high_water_mark = read_high_water_mark(spark, tables)
    batch = fetch(TrialSource.from_parquet(spark, tables), high_water_mark)
    counters_df = run_counters(batch, assess_rows(extract_preprocessed_trials(batch)))
    return counters_df.withColumn(
        "mark", timestamp_ntz_literal(high_water_mark)
    ).selectExpr(
        "if(mark IS NULL, 'full', 'incremental') AS load_mode",
        "mark",
        *REPORTED_COUNTERS,
    )


def ingest_strict_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Return the strict-mode validation result for each day's changes.

    The ``verdict`` is the first that applies: ``bad_number`` (a coordinate cannot be parsed),
    ``no_values`` (no row has coordinates and all mandatory values), ``no_pair`` (a row has only
    incomplete pairs), ``nothing_to_ingest`` (the remaining rows are out of range), ``duplicate_key``
    (a trial has multiple valid rows) or ``publish``. Use it to see how often strict mode would fail
    before enabling it.
    """
    assessed_df = read_assessed_trials(spark, tables).selectExpr(
        "*", f"date({CHANGE_TIME}) AS change_day"
    )
    verdicts_df = batch_counters(assessed_df, "change_day")
    return verdicts_df.select("change_day", "batch_rows", "kept_rows", "verdict")


def ingest_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows a full load fetches but rejects, with reasons, to help fix the source data.

    The ``reason`` is ``no_coordinates``, ``missing_mandatory``, ``no_pair`` or ``out_of_range`` for
    rows dropped by cleaning, and ``duplicate_key`` for rows dropped when deduplicating by trial.
    Coordinates are returned unrepaired.
    """
    quarantine = ParquetTable(
        spark, create_work_folder(spark, "quarantine").path, QUARANTINE
    )
    with spooled(spark, read_assessed_trials(spark, tables)) as assessed_df:
        quarantine.replace(get_rejected_rows(assessed_df))
    coordinate_cols = [
        c for c in QUARANTINE.columns if c.endswith(("_latitud", "_longitud"))
    ]
    return quarantine.read().selectExpr(
        "id_ensayo",
        "reason",
        "pais",
        "micro_region",
        "macro_region",
        "tipo_semilla",
        *coordinate_cols,
        "created_at",
        "updated_at",
    )


def ingest_mark_status(spark: SparkSession, tables: str) -> DataFrame:
    """Return the high-water mark and pending backlog, as a lightweight check for freshness alerts.

    Only the trial table and the history's update timestamps are read, so ``waiting_trials`` includes
    trials that extraction or cleaning will filter out.
    """
    high_water_mark = read_high_water_mark(spark, tables)
    return (
        read_table(spark, tables, TRIALS)
        .filter("activo = 1")
        .filter(changed_after(high_water_mark))
        .agg(
            timestamp_ntz_literal(high_water_mark).alias("mark"),
            expr("count(DISTINCT id) AS waiting_trials"),
            expr(f"min({CHANGE_TIME}) AS oldest_change"),
            expr(f"max({CHANGE_TIME}) AS newest_change"),
        )
    )


def ingest_duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return trials with multiple rows after cleaning, and how much those rows differ.

    ``spread_km`` is the diagonal of the bounding box around each trial's points.
    """
    bbox_exprs = [
        f"{agg_func}({axis})"
        for agg_func in ("min", "max")
        for axis in ("longitud", "latitud")
    ]
    return (
        trial_clean(spark, tables)
        .groupBy("id_ensayo")
        .agg(
            expr("count(*) AS cleaned_rows"),
            expr("min(feat_date) < max(feat_date) AS versions_differ"),
            expr("min(fecha_de_siembra) < max(fecha_de_siembra) AS sowing_differs"),
            great_circle_km(*bbox_exprs).alias("spread_km"),
        )
        .filter("cleaned_rows > 1")
    )
