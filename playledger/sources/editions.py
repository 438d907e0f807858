"""Replace an output atomically, without deleting existing data.

An output directory contains numbered versions. A writer populates a new version and commits it by
writing its manifest last; readers use the latest committed version. An interrupted write therefore
has no visible effect, and readers of an earlier version are never affected.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

from playledger.sources.files import FileSystemClient

_VERSION_DIR_PATTERN = re.compile(r"edition-(\d+)")
_MANIFEST_FILE = "_MANIFEST.json"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a version after this writer opened the output."""


def _format_version_dir(version: int) -> str:
    return f"edition-{version:08d}"


class VersionedOutput:
    """The versions of an output as of the time it was opened. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.files = FileSystemClient(spark, root)
        matches = filter(None, map(_VERSION_DIR_PATTERN.fullmatch, self.files.list()))
        versions_desc = sorted((int(match[1]) for match in matches), reverse=True)
        self._sealed = next(filter(self._is_sealed, versions_desc), 0)

    def _is_sealed(self, version: int) -> bool:
        return self.files.exists(f"{_format_version_dir(version)}/{_MANIFEST_FILE}")

    def _first_free_number(self) -> int:
        version = self._sealed + 1
        while self.files.exists(_format_version_dir(version)):
            if self._is_sealed(version):
                raise ConcurrentWriteError(
                    f"{self.files.root} has changed; open it again"
                )
            version += 1
        return version

    def current(self) -> str | None:
        """Return the location of the latest committed version, or None if there is none."""
        return (
            self.files.location(_format_version_dir(self._sealed))
            if self._sealed
            else None
        )

    def manifest(self) -> dict:
        if not self._sealed:
            return {}
        return json.loads(
            self.files.read_text(
                f"{_format_version_dir(self._sealed)}/{_MANIFEST_FILE}"
            )
        )

    def begin(self) -> str:
        """Create the directory for a new version and return its name."""
        version_dir = _format_version_dir(self._first_free_number())
        self.files.make_folder(version_dir)
        return version_dir

    def seal(self, version_dir: str, manifest: dict) -> None:
        """Commit a version by writing its manifest, making it the current version."""
        self._first_free_number()
        self.files.write_text(
            f"{version_dir}/{_MANIFEST_FILE}", json.dumps(manifest, indent=1)
        )
        self._sealed = int(_VERSION_DIR_PATTERN.fullmatch(version_dir)[1])
