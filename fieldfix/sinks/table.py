"""A merge-on-read Parquet table with atomic overwrites and upserts.

An update writes only its own rows, to a folder that takes precedence over earlier ones, so the cost
of a nightly write scales with the batch rather than the table. Newer folders are periodically
compacted into one. A large folder is rewritten only once the later updates have grown large too.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from fieldfix.files import HadoopDirectory
from fieldfix.footers import validate_scan_columns
from fieldfix.functions.times import timestamp_ntz_literal
from fieldfix.operators.joins import prefilter
from fieldfix.schemas import Table
from fieldfix.sinks.versions import Version, VersionLog

MAX_UPDATE_FOLDERS = 16
# Compaction skips a folder that is over this many times the combined size of all newer ones.
_SPARED_RATIO = 10


class ParquetTable:
    """A versioned table stored at ``<folder>/<table.name>``; empty until the first write."""

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        self.spark = spark
        self.table = table
        self.versions = VersionLog(spark, f"{folder}/{table.name}")

    def start_from(self, folder: str) -> None:
        """Shallow-clone the same table from ``folder``, without copying or modifying its data."""
        source_log = VersionLog(self.spark, f"{folder}/{self.table.name}")
        paths = source_log.paths(source_log.current()) or [self.table.path_in(folder)]
        validate_scan_columns(self._scan(paths[0]), self.table)
        folders = tuple(HadoopDirectory(self.spark, path).qualified() for path in paths)
        version = Version(folders=folders)
        if self.table.clock:
            max_timestamp = self.read(version).agg(self._newest()).first()[0]
            version = replace(
                version, ceiling=max_timestamp, is_reached=bool(max_timestamp)
            )
        self.versions.publish(version)

    def read(
        self, version: Version | None = None, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot of a version, by default the current one. Later writes don't affect it.

        If ``wanted`` is given, most rows that don't match its keys are dropped before any shuffle.
        The filter uses the first key column, or the table's first column if it has no key.
        """
        paths = self.versions.paths(version or self.versions.current())
        if not paths:
            nulls = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.table.types.items()
            )
            return self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")

        key = list(self.table.key)
        columns = self.table.columns

        def apply_prefilter(rows: DataFrame) -> DataFrame:
            return (
                rows if wanted is None else prefilter(rows, wanted, (key or columns)[0])
            )

        if len(paths) == 1 or not key:
            return apply_prefilter(self._scan(*paths))
        base_df, *delta_dfs = map(self._scan, paths)
        ordered_dfs = (
            df.selectExpr("*", f"{n} AS _order") for n, df in enumerate(delta_dfs)
        )
        updates_df = apply_prefilter(reduce(DataFrame.union, ordered_dfs))
        unchanged_df = apply_prefilter(base_df).join(updates_df, key, "left_anti")
        if len(delta_dfs) > 1:
            rank = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY _order DESC)"
            updates_df = updates_df.selectExpr("*", f"{rank} AS _rank").filter(
                "_rank = 1"
            )
        return unchanged_df.selectExpr(*columns).union(updates_df.selectExpr(*columns))

    def last_update(self, *extra_columns: str) -> DataFrame:
        """Read the latest write; ``extra_columns`` are DDL for additional columns it contained."""
        path = self.versions.paths(self.versions.current())[-1]
        return self.spark.read.schema(
            ", ".join([self.table.ddl, *extra_columns])
        ).parquet(path)

    def latest(self, column: str) -> datetime | None:
        """Return the maximum value of a timestamp column.

        All rows of the latest write are current, so their maximum is a lower bound. For the table's
        ``clock`` column, version metadata usually shows that the bound is exact and no data is
        read. Otherwise that column is scanned in older folders, but few of their rows are shuffled.
        """
        version = self.versions.current()
        if column == self.table.clock and version.is_reached:
            return datetime.fromisoformat(version.ceiling)
        last_write_df = self.read(replace(version, folders=version.folders[-1:]))
        lower_bound = last_write_df.selectExpr(f"max({column})").first()[0]
        if len(version.folders) < 2:
            return lower_bound
        df = self.read(version)
        newer_df = (
            df.filter(col(column) > timestamp_ntz_literal(lower_bound))
            if lower_bound
            else df
        )
        return newer_df.selectExpr(f"max({column})").first()[0] or lower_bound

    def replace(
        self,
        rows: DataFrame,
        since: Version | None = None,
        stream_batch: int | None = None,
        unless_empty: bool = False,
    ) -> int:
        """Overwrite the table with ``rows`` and return the row count.

        If the rows were derived from version ``since``, the write fails unless that version is
        still current. ``stream_batch`` is recorded in the new version.
        """
        empty_version = replace(since or self.versions.current(), folders=())
        return self._add(
            empty_version, rows, stream_batch, publish_empty=not unless_empty
        )

    def update(
        self,
        rows: DataFrame,
        since: Version | None = None,
        stream_batch: int | None = None,
    ) -> int:
        """Upsert ``rows``, which must have unique keys.

        If the table has no key, the rows are appended. See :meth:`replace` for the other arguments
        and the return value.
        """
        return self._add(
            since or self.versions.current(), rows, stream_batch, publish_empty=False
        )

    def compact(self) -> None:
        """Rewrite the table as a single folder, so that reads need no join."""
        version = self.versions.current()
        if len(version.folders) > 1:
            self.replace(self.read(version), since=version)

    def _folded(self, version: Version) -> Version:
        """Compact the newer folders into one and return the resulting unpublished version."""
        sizes = [
            HadoopDirectory(self.spark, path).size_bytes()
            for path in self.versions.paths(version)
        ]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > _SPARED_RATIO * sum(
            sizes[start + 1 :]
        ):
            start += 1
        to_compact = replace(version, folders=version.folders[start:])
        draft = self.versions.draft()
        self.read(to_compact).write.mode("append").parquet(draft.path)
        return replace(version, folders=(*version.folders[:start], draft.name))

    def _add(
        self,
        version: Version,
        rows: DataFrame,
        stream_batch: int | None,
        publish_empty: bool,
    ) -> int:
        self.table.require(rows.columns)
        if stream_batch is not None:
            version = replace(version, stream_batch=stream_batch)
        draft = self.versions.draft()
        write_metrics = Observation()
        rows = rows.observe(write_metrics, expr("count(*) AS rows"), self._newest())
        rows.write.mode("append").parquet(draft.path)
        row_count = write_metrics.get["rows"]
        max_timestamp = write_metrics.get["newest"]
        if not row_count and not publish_empty:
            draft.discard()
            return 0
        if (upper_bound := version.ceiling if version.folders else "") is not None:
            upper_bound = max(upper_bound, max_timestamp)
            version = replace(
                version,
                ceiling=upper_bound,
                is_reached=max_timestamp == upper_bound != "",
            )
        if len(version.folders) > MAX_UPDATE_FOLDERS:
            version = self._folded(version)
        self.versions.publish(replace(version, folders=(*version.folders, draft.name)))
        return row_count

    def _newest(self) -> Column:
        """Build an aggregate for the maximum ``clock`` value, as a string that sorts by time."""
        return expr(
            f"coalesce(string(max({self.table.clock or 'NULL'})), '') AS newest"
        )

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.table.ddl).parquet(*paths)
