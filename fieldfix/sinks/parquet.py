"""Sinks that write the ingest output to Parquet tables in one folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from fieldfix import schemas
from fieldfix.operators.upsert import (
    UpdateCondition,
    UpsertCounts,
    compute_upsert_changes,
    require_unique_key,
    to_unified,
)
from fieldfix.sinks.table import ParquetTable


def upsert(
    target: ParquetTable,
    source_df: DataFrame,
    condition: UpdateCondition,
    is_written: bool = False,
) -> UpsertCounts:
    """Insert source rows with new keys and update matching rows that satisfy ``condition``.

    ``is_written`` means that ``source_df`` is materialized in storage and cheap to read twice. The
    target is then prefiltered by the source ids during the scan, which reduces the shuffle.
    """
    version = target.versions.current()
    target_df = target.read(version, wanted=source_df if is_written else None)
    insert_metrics = Observation()
    changes_df = compute_upsert_changes(
        source_df, target_df, target.table.key, condition
    ).observe(insert_metrics, expr("count_if(merge_action = 'insert') AS rows"))
    written_count = target.update(changes_df, version)
    return UpsertCounts(
        insert_metrics.get["rows"], written_count - insert_metrics.get["rows"]
    )


class ParquetSinks:
    """The staging, history and unified tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.staging, self.history, self.unified = (
            ParquetTable(spark, folder, table)
            for table in (schemas.STAGING, schemas.HISTORY, schemas.UNIFIED)
        )

    def start_from(self, source_dir: str) -> None:
        """Shallow-clone the history and unified tables in ``source_dir`` without modifying them."""
        for sink in (self.history, self.unified):
            sink.start_from(source_dir)

    def recover(self) -> None:
        """Update history with any interrupted micro-batch that reached only the unified table."""
        unified = self.unified.versions.current()
        history = self.history.versions.current()
        if unified.stream_batch > history.stream_batch:
            self.history.update(self.staging.read(), history, unified.stream_batch)

    def latest_edit(self) -> datetime | None:
        return self.history.latest("updated_at")

    def stage(self, df: DataFrame) -> int:
        return self.staging.replace(df, stream_batch=-1, unless_empty=True)

    def check_staging(self) -> None:
        require_unique_key(self.staging.read(), schemas.STAGING.key)

    def publish_unified(self, condition: UpdateCondition) -> UpsertCounts:
        return upsert(
            self.unified, to_unified(self.staging.read()), condition, is_written=True
        )

    def publish_history(self, condition: UpdateCondition) -> UpsertCounts:
        return upsert(self.history, self.staging.read(), condition, is_written=True)

    def publish_stream_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage a micro-batch and write it to both sinks, skipping steps already committed."""
        if self.staging.versions.current().stream_batch < batch_id:
            if not self.staging.replace(
                batch_df, stream_batch=batch_id, unless_empty=True
            ):
                return
        if self.unified.versions.current().stream_batch < batch_id:
            self.unified.update(to_unified(self.staging.read()), stream_batch=batch_id)
        self.recover()
