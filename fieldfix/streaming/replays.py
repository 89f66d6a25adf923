"""Replay a stored table through each streaming job.

The input rows are randomly split into deliveries. The job processes the first and stops. Once the
rest have arrived, a new instance resumes from the checkpoint, and its output table is returned.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldfix.operators.extract import materialize_required_details
from fieldfix.schemas import ATTRIBUTES, TRIALS, UNIFIED, Table
from fieldfix.sources.tables import TrialSource, read_table
from fieldfix.streaming import jobs
from fieldfix.streaming.runner import StreamJob, read_stream
from fieldfix.workspace import create_work_folder

__all__ = [
    "stream_ingest_upsert",
    "stream_trial_latest",
    "stream_change_calendar",
    "stream_coordinate_pairs",
    "stream_quality_counters",
    "stream_map_locations",
]


def replay(
    spark: SparkSession,
    tables: str,
    table: Table,
    job_factory: Callable[[DataFrame, str], StreamJob],
    deliveries: int = 3,
) -> DataFrame:
    """Stream all of ``table`` through a job, restarting it once, and return the job's output."""
    folder = create_work_folder(spark, "replay")
    split_df = read_table(spark, tables, table).selectExpr(
        "*", f"int(rand(0) * {deliveries}) AS part"
    )
    split_df.write.partitionBy("part").parquet(folder / "pending")
    pending_dirs = folder.names("pending")
    files_per_batch = max(
        (len(folder.names(f"pending/{name}")) for name in pending_dirs), default=1
    )
    # Spark never coalesces streaming state partitions, so use fewer for a small table.
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        max(files_per_batch, spark.sparkContext.defaultParallelism),
    )

    folder.make("inbox")
    for incoming_dirs in (pending_dirs[:1], pending_dirs[1:]):
        for name in incoming_dirs:
            folder.move(f"pending/{name}", f"inbox/{name.replace('=', '-')}")
        job = job_factory(
            read_stream(spark, folder / "inbox", table, files_per_batch), folder.path
        )
        job.catch_up(num_partitions)
    return job.table.read()


def stream_ingest_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Return the continuous ingest's history, which matches a full load except for batch IDs.

    ``id_download_batch`` is the ID of the micro-batch that last wrote the row. A late-arriving
    older version never overwrites a newer one.
    """
    source = materialize_required_details(TrialSource.from_parquet(spark, tables))
    job_factory = partial(jobs.continuous_ingest, read_source=lambda: source)
    return replay(spark, tables, TRIALS, job_factory)


def stream_trial_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest row per trial from a stream with duplicate and out-of-order versions.

    Rows are ranked by latest change time, and ties go to the row that sorts first. ``deliveries``
    counts all rows received for the trial, including duplicates.
    """
    return replay(spark, tables, TRIALS, jobs.latest_trials)


def stream_change_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Count distinct creations and edits per day from a stream of trial rows.

    A row with an ``updated_at`` counts as an edit on that day; any other row is a creation.
    Duplicate change events count once.
    """
    return replay(spark, tables, TRIALS, jobs.change_calendar)


def stream_coordinate_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Pair each trial's entered latitudes and longitudes, which arrive as separate rows.

    Each distinct latitude/longitude combination is emitted once per trial, however far apart the
    values arrive. Values aren't repaired; ``looks_swapped`` flags a longitude above its latitude.
    """
    return replay(spark, tables, ATTRIBUTES, jobs.coordinate_pairs)


def stream_quality_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Count streamed rows by country and cleaning outcome.

    ``outcome`` is ``kept`` or the reason the row was dropped. Duplicate extracted rows count once,
    even across micro-batches.
    """
    source = materialize_required_details(TrialSource.from_parquet(spark, tables))
    job_factory = partial(jobs.quality_counters, read_source=lambda: source)
    return replay(spark, tables, TRIALS, job_factory)


def stream_map_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Build the map layer of distinct locations incrementally from all feeds.

    Each usable point has a trial count, a distinct feed count, and its first and last creation
    timestamps.
    """
    return replay(spark, tables, UNIFIED, jobs.map_locations)
