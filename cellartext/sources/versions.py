"""Atomic, versioned writes on any Hadoop file system.

Each write goes to a new numbered subdirectory and is committed only once its marker file exists.
Nothing is renamed, overwritten or deleted, so an interrupted job cannot corrupt earlier results and
a job can read the table it is about to replace. Assumes a single writer per directory.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cellartext.sources.files import StoragePath

COMMIT_MARKER = "_FINISHED"
_PROVENANCE_FILE = "_ORIGIN"
_VERSION_NAME_REGEX = re.compile(r"v(\d+)(?:-([\w.-]+))?")

# The inputs and settings used to produce a stored result.
Provenance = Mapping[str, str | int]


@dataclass(frozen=True)
class Version:
    """A full snapshot (``v000001``) or a labeled delta (``v000002-label``)."""

    number: int
    label: str | None
    path: str


class VersionedFolder:
    """A directory of numbered versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark

    def publish(
        self,
        write_fn: Callable[[str], None],
        label: str | None = None,
        origin: Provenance | None = None,
    ) -> str:
        """Write the next version with ``write_fn``, commit it and return its path."""
        next_version = 1 + max(
            (version.number for version in self._started()), default=0
        )
        dir_name = (
            f"v{next_version:06d}" if label is None else f"v{next_version:06d}-{label}"
        )
        if not _VERSION_NAME_REGEX.fullmatch(dir_name):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        path = f"{self.path}/{dir_name}"
        write_fn(path)
        if origin:
            StoragePath(self._spark, f"{path}/{_PROVENANCE_FILE}").write_text(
                json.dumps(origin)
            )
        StoragePath(self._spark, f"{path}/{COMMIT_MARKER}").write_text()
        return path

    def require_origin(self, origin: Provenance) -> None:
        """Raise ``ValueError`` if the latest recorded provenance differs from ``origin``."""
        files = (
            StoragePath(self._spark, f"{v.path}/{_PROVENANCE_FILE}")
            for v in self._finished()
        )
        stored_origin = next(
            (json.loads(file.read_text()) for file in files if file.exists()), origin
        )
        if stored_origin != origin:
            raise ValueError(
                f"{self.path} was made from {stored_origin}, not from {origin}. Use another output folder."
            )

    def current(self, as_of: int | None = None) -> list[Version]:
        """Return the latest committed snapshot and the committed deltas after it, oldest first."""
        versions = []
        for version in self._finished():
            if as_of is None or version.number <= as_of:
                versions.append(version)
                if version.label is None:
                    break
        return versions[::-1]

    def has(self, label: str) -> bool:
        """Return whether a delta with this label has ever been committed."""
        return any(self._is_finished(v) for v in self._started() if v.label == label)

    def last_label(self) -> str | None:
        """Return the label of the latest committed delta, even if a snapshot has superseded it."""
        return next(
            (version.label for version in self._finished() if version.label), None
        )

    def _finished(self) -> Iterator[Version]:
        newest_first = sorted(self._started(), key=lambda version: -version.number)
        return filter(self._is_finished, newest_first)

    def _started(self) -> list[Version]:
        names = StoragePath(self._spark, self.path).names()
        matches = filter(None, map(_VERSION_NAME_REGEX.fullmatch, names))
        return [
            Version(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _is_finished(self, version: Version) -> bool:
        return StoragePath(self._spark, f"{version.path}/{COMMIT_MARKER}").exists()
