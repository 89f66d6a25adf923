"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fieldfix.files import OwnedDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting the checkpoint directory if needed.

    Uses ``spark.checkpoint.dir``, falling back to the context's checkpoint directory. Only a
    local-mode session may leave both unset, in which case a temporary folder is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fieldfix-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def create_work_folder(spark: SparkSession, label: str) -> OwnedDirectory:
    """Create a shared folder that is deleted when the application exits."""
    folder = OwnedDirectory(spark, get_shared_folder(spark), f"fieldfix-{label}")
    folder.discard_on_exit()
    return folder


def materialise_tables(*dfs: DataFrame) -> list[DataFrame]:
    """Materialise DataFrames concurrently as Parquet, retained until the application exits.

    Unlike a checkpoint, the output is compressed and supports column pruning on later reads.
    """
    spark = dfs[0].sparkSession
    folder = create_work_folder(spark, "rows")

    def materialise(index: int, rows: DataFrame) -> DataFrame:
        rows.write.parquet(path := folder / str(index))
        return spark.read.schema(rows.schema).parquet(path)

    with ThreadPoolExecutor() as pool:
        # Each thread gets its own copy of the caller's job group and other properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(materialise), index, rows)
            for index, rows in enumerate(dfs)
        ]
    return [future.result() for future in futures]


@contextmanager
def spooled(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of ``rows``, read in ``spark`` and deleted on context exit."""
    folder = OwnedDirectory(spark, get_shared_folder(spark), "fieldfix-spool")
    try:
        rows.write.parquet(folder / "rows")
        yield spark.read.schema(rows.schema).parquet(folder / "rows")
    finally:
        folder.discard()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    original_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a query's shuffle files as soon as it finishes."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    # New attribute IDs stop Spark from treating a later join with the source as a self-join.
    return rows.toDF(*rows.columns).checkpoint()


def checkpoint_with_totals(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and evaluate aggregates over them in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(agg.alias(name) for name, agg in aggregates.items())
    )
    return checkpoint(observed_df), observation.get
