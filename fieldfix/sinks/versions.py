"""Publish output atomically by writing to a new folder and then committing a manifest.

A manifest is a small, numbered JSON file. Readers use the latest one, so they never see a partial
write, even if the writer fails. This module never overwrites or deletes published data, which
also lets a job read a table while writing its next version.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

from fieldfix.errors import ConcurrentWriteError
from fieldfix.files import HadoopDirectory, OwnedDirectory


def _manifest_path(version_number: int) -> str:
    return f"versions/{version_number:012d}.json"


@dataclass(frozen=True)
class Version:
    """A table version: its data folders, oldest first, and the last committed micro-batch ID.

    ``ceiling`` is the maximum timestamp across the folders, as a string: empty if they contain no
    timestamps, and None if unknown. ``is_reached`` is true if a row that has not been superseded
    is known to have that timestamp.
    """

    number: int = 0
    folders: tuple[str, ...] = ()
    stream_batch: int = -1
    ceiling: str | None = None
    is_reached: bool = False


class VersionLog:
    """Log of the versions published under a path. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = HadoopDirectory(spark, path)

    def current(self) -> Version:
        version_number = self._latest_number()
        if not version_number:
            return Version()
        manifest = json.loads(self.root.read_text(_manifest_path(version_number)))
        return Version(**manifest | {"folders": tuple(manifest["folders"])})

    def paths(self, version: Version) -> list[str]:
        return [self.root / folder for folder in version.folders]

    def draft(self) -> OwnedDirectory:
        """Return an empty staging folder that is invisible to readers until published."""
        return OwnedDirectory(self.root.spark, self.root.path, "data")

    def publish(self, version: Version) -> None:
        """Commit ``version``, a modified copy of the writer's base version, as the next version."""
        next_version = replace(version, number=version.number + 1)
        try:
            self.root.create_text(
                _manifest_path(next_version.number), json.dumps(asdict(next_version))
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.root.path} changed during this write"
            ) from exc

    def unused(self) -> list[str]:
        """List data folders not referenced by the current version, for retention cleanup."""
        in_use = self.current().folders
        names = (name for name in self.root.names(".") if name.startswith("data-"))
        return [self.root / name for name in names if name not in in_use]

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; manifest numbers have no gaps."""
        latest, step = 0, 1
        while step:
            if self.root.has(_manifest_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
