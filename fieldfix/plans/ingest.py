"""Daily incremental ingest: fetch changed trials, resolve their coordinates and publish them."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from fieldfix.errors import BatchIdError
from fieldfix.operators.cleaning import assess_rows, select_publishable_rows
from fieldfix.operators.counters import REPORTED_COUNTERS, enforce, run_counters
from fieldfix.operators.extract import TrialBatch, fetch, extract_preprocessed_trials
from fieldfix.operators.staging import (
    get_rejected_rows,
    build_staged_trials,
    deduplicate_for_staging,
)
from fieldfix.operators.summaries import RUN_SUMMARIES, run_log
from fieldfix.operators.upsert import CHANGED, UpdateCondition, UpsertCounts
from fieldfix.schemas import HISTORY, QUARANTINE, RUN_LOG
from fieldfix.sinks.database import DatabaseSettings, DatabaseSinks
from fieldfix.sinks.table import ParquetTable
from fieldfix.sources.tables import TrialSource
from fieldfix.workspace import spooled

logger = logging.getLogger(__name__)


class Sinks(Protocol):
    """Interface to a run's output tables, backed by Parquet or a database."""

    def recover(self) -> None:
        """Complete any publish left unfinished by an interrupted continuous ingest."""

    def latest_edit(self) -> datetime | None:
        """Return the maximum ``updated_at`` in the history table."""

    def stage(self, df: DataFrame) -> int:
        """Overwrite the staging table unless ``df`` is empty, and return the row count."""

    def check_staging(self) -> None:
        """Raise if the staging table contains duplicate keys."""

    def publish_unified(self, update_condition: UpdateCondition) -> UpsertCounts:
        """Upsert the staging table into the unified table, atomically."""

    def publish_history(self, update_condition: UpdateCondition) -> UpsertCounts:
        """Upsert the staging table into the history table, atomically."""


@dataclass(frozen=True)
class IngestOptions:
    """Options for an ingest run.

    ``lookback``
        Also fetch changes from this long before the high-water mark, to catch late-arriving rows.
    ``guard``
        The update condition under which a staged row replaces a stored one.
    ``by_bounds``
        Repair coordinates using their country's bounding box, which also restores missing signs.
    ``report``
        Count the rows fetched, dropped and swapped, and warn about countries without trials.
    ``strict``
        Raise on invalid rows, before any sink is written, instead of dropping them.
    ``quarantine``
        Output directory for the table of rows that this run fetches but doesn't stage.
    ``summaries``
        Output directory for the batch's column profile, counts, calendar and map markers.

    The last four need every extracted row. The rows are materialised once, and the published rows
    are selected from that same snapshot. If none of the four is set, the row to publish for each
    trial is selected directly.
    """

    lookback: timedelta = timedelta(0)
    guard: UpdateCondition = CHANGED
    by_bounds: bool = False
    report: bool = True
    strict: bool = False
    quarantine: str | None = None
    summaries: str | None = None

    def __post_init__(self) -> None:
        if self.lookback < timedelta(0):
            raise ValueError("a negative lookback would skip changes")


@dataclass(frozen=True)
class RunResult:
    """Outcome of an ingest run. ``counters`` is empty if the options disabled the audit pass."""

    batch_id: int
    mark: datetime | None
    staged: int = 0
    history: UpsertCounts = field(default_factory=UpsertCounts)
    unified: UpsertCounts = field(default_factory=UpsertCounts)
    counters: dict[str, object] = field(default_factory=dict)


def parse_batch_id(text: str) -> int:
    """Parse a scheduler-supplied batch id as a signed 64-bit integer."""
    digits = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", digits) or not -(2**63) <= int(digits) < 2**63:
        raise BatchIdError(f"the batch id must be a 64-bit integer, not {text!r}")
    return int(digits)


def to_high_water_mark(max_updated_at: datetime | None) -> datetime | None:
    """Return the high-water mark, truncated to seconds so updates in that second are refetched."""
    return max_updated_at and max_updated_at.replace(microsecond=0)


def get_high_water_mark(history: DataFrame) -> datetime | None:
    """Return the history table's high-water mark, or None if a full load is needed."""
    return to_high_water_mark(history.selectExpr("max(updated_at)").first()[0])


def run_ingest(
    source: TrialSource | TrialBatch,
    sinks: Sinks,
    batch_id: str,
    options: IngestOptions | None = None,
) -> RunResult:
    """Run the ingest job once. It is safe to retry after a failure at any point.

    The high-water mark comes from the history table, so that table is written last. Until then a
    retry fetches the same rows, and the update condition makes the upserts idempotent.

    Consecutive runs can share the result of :func:`extract.fetch_backlog` as their ``source``. It
    must cover all changes since each run's high-water mark, minus any lookback.
    """
    options = options or IngestOptions()
    parsed_batch_id = parse_batch_id(batch_id)
    sinks.recover()
    high_water_mark = to_high_water_mark(sinks.latest_edit())
    logger.info(
        "batch %s: %s",
        parsed_batch_id,
        f"changes after {high_water_mark}" if high_water_mark else "full load",
    )

    staged_count, counters = _stage_changes(
        source,
        high_water_mark and high_water_mark - options.lookback,
        sinks,
        parsed_batch_id,
        options,
    )
    if not staged_count:
        logger.info("batch %s: nothing to ingest", parsed_batch_id)
        return RunResult(parsed_batch_id, high_water_mark, counters=counters)

    sinks.check_staging()
    unified_counts = sinks.publish_unified(options.guard)
    history_counts = sinks.publish_history(options.guard)
    result = RunResult(
        parsed_batch_id,
        high_water_mark,
        staged_count,
        history_counts,
        unified_counts,
        counters,
    )
    logger.info("%s", result)
    return result


def ingest_database_publish(
    spark: SparkSession,
    tables: str,
    batch_id: str,
    settings: DatabaseSettings | None = None,
) -> DataFrame:
    """Run the job against a database (the session's by default) and return its history table."""
    sinks = DatabaseSinks(spark, settings)
    run_ingest(TrialSource.from_parquet(spark, tables), sinks, batch_id)
    return sinks.read(sinks.settings.history, HISTORY)


def _stage_changes(
    source: TrialSource | TrialBatch,
    since: datetime | None,
    sinks: Sinks,
    batch_id: int,
    options: IngestOptions,
) -> tuple[int, dict[str, object]]:
    """Fetch and stage the changes, returning the staged row count and the batch's counters."""
    if not (
        options.report or options.strict or options.quarantine or options.summaries
    ):
        fetched = fetch(source, since, one_pass=not options.by_bounds)
        return (
            sinks.stage(build_staged_trials(fetched, batch_id, options.by_bounds)),
            {},
        )
    fetched = fetch(source, since)
    df = assess_rows(extract_preprocessed_trials(fetched), options.by_bounds)
    with spooled(df.sparkSession, df) as assessed:
        counters = _audit_batch(fetched, assessed, batch_id, options)
        return (
            sinks.stage(
                deduplicate_for_staging(select_publishable_rows(assessed, batch_id))
            ),
            counters,
        )


def _audit_batch(
    fetched: TrialBatch, assessed: DataFrame, batch_id: int, options: IngestOptions
) -> dict[str, object]:
    """Compute the batch's counters, and validate, quarantine and summarise rows as configured."""
    spark = assessed.sparkSession
    counters = run_counters(fetched, assessed).first()
    logger.info(
        "batch %s: %s",
        batch_id,
        ", ".join(f"{counters[name]} {name}" for name in REPORTED_COUNTERS),
    )
    for country in counters.absent_countries:
        logger.warning("%s has no trials in this run", country)
    if options.strict:
        enforce(counters)
    if options.quarantine:
        ParquetTable(spark, options.quarantine, QUARANTINE).replace(
            get_rejected_rows(assessed)
        )
    if options.summaries:
        cleaned = select_publishable_rows(assessed, batch_id)
        ParquetTable(spark, options.summaries, RUN_LOG).replace(
            run_log(cleaned, counters)
        )
        for table, summarise in RUN_SUMMARIES:
            ParquetTable(spark, options.summaries, table).replace(summarise(cleaned))
    return counters.asDict()
