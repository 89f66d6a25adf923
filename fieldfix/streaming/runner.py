"""Write a stream to a keyed table with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from fieldfix.files import HadoopDirectory
from fieldfix.footers import validate_file_columns, validate_scan_columns
from fieldfix.schemas import Table
from fieldfix.sinks.table import ParquetTable
from fieldfix.workspace import setting

# These jobs have no watermark, so their state is unbounded and should be stored on disk.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, input_path: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files recursively from ``input_path`` with the table's declared schema.

    Existing files must have the declared columns; the job validates files that arrive later.
    """
    existing_df = spark.read.schema(table.ddl).parquet(
        input_path, recursiveFileLookup=True
    )
    validate_scan_columns(existing_df, table)
    return (
        spark.readStream.schema(table.ddl)
        .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        .parquet(input_path)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all copies of a row to one task, while an aggregation combines
    them before the shuffle. A row is new if it has been seen at only one batch timestamp. That
    timestamp is logged with the batch, so replays are deterministic.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def materialise_batch(
    table: ParquetTable, batch_df: DataFrame, batch_id: int
) -> DataFrame | None:
    """Write a batch idempotently to a helper table and read it back. Return None if it is empty."""
    if _skip_if_committed(table, batch_df, batch_id) or table.update(
        batch_df, stream_batch=batch_id
    ):
        return table.last_update()
    return None


def _skip_if_committed(table: ParquetTable, batch_df: DataFrame, batch_id: int) -> bool:
    """Return whether the batch was already committed to the table.

    A committed batch is still run through the no-op sink so that the streaming state is updated.
    """
    is_committed = batch_id <= table.versions.current().stream_batch
    if is_committed:
        batch_df.write.format("noop").mode("append").save()
    return is_committed


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies ``updates``, derived from ``source`` files, to ``table``.

    ``write`` receives a micro-batch and its ID, and must record that ID in the table. If it is
    omitted, updates are written directly as table rows. A file with a missing column fails the job
    before its batch has any effect; the job resumes from that batch once the file is fixed.
    """

    source: Table
    updates: DataFrame
    table: ParquetTable
    write: Callable[[DataFrame, int], object] | None = None

    def start(
        self, num_partitions: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start the job or resume from its checkpoint. ``trigger`` goes to ``writeStream.trigger``.

        ``num_partitions`` sets the state partition count, which is fixed on the first start and
        defaults to the session's shuffle partition count.
        """
        spark = self.table.spark
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_DEFAULTS.items()
        }
        if num_partitions:
            settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        writer = (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", self._progress.path)
            .foreachBatch(self._write_once)
        )
        # A streaming query copies the session config at startup.
        with ExitStack() as stack:
            for name, value in settings.items():
                stack.enter_context(setting(spark, name, value))
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, num_partitions: int | None = None) -> None:
        """Process all available input, then stop."""
        try:
            self.start(num_partitions, availableNow=True).awaitTermination()
        except StreamingQueryException:
            # Spark wraps batch exceptions. Revalidate to raise a missing-column error directly.
            if offset_files := self._progress.names("offsets"):
                self._check_files(max(map(int, offset_files)))
            raise

    @property
    def _progress(self) -> HadoopDirectory:
        return HadoopDirectory(self.table.spark, self.table.versions.root / "stream")

    def _check_files(self, batch_id: int) -> None:
        validate_file_columns(
            self.table.spark, _list_batch_files(self._progress, batch_id), self.source
        )

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        self._check_files(batch_id)
        if _skip_if_committed(self.table, batch_df, batch_id):
            return
        if self.write:
            self.write(batch_df, batch_id)
        else:
            self.table.update(batch_df, stream_batch=batch_id)


def _list_batch_files(checkpoint_dir: HadoopDirectory, batch_id: int) -> list[str]:
    """List a micro-batch's input files from the checkpoint logs; empty for non-file sources."""

    def read_log_entries(log_path: str) -> list[dict]:
        return [
            json.loads(line)
            for line in checkpoint_dir.read_text(log_path).splitlines()[1:]
        ]

    def get_log_offset(batch_number: int) -> int:
        offset = (
            read_log_entries(f"offsets/{batch_number}")[-1]
            if batch_number >= 0
            else None
        )
        return offset.get("logOffset", -1) if isinstance(offset, dict) else -1

    files = []
    for log_offset in range(
        get_log_offset(batch_id - 1) + 1, get_log_offset(batch_id) + 1
    ):
        log_path = f"sources/0/{log_offset}"
        file_entries = read_log_entries(
            log_path if checkpoint_dir.has(log_path) else f"{log_path}.compact"
        )
        files += [
            entry["path"] for entry in file_entries if entry["batchId"] == log_offset
        ]
    return files
