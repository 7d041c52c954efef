"""An atomic commit protocol for file systems without atomic rename.

Every write goes to a new folder, `<version>-<kind>-<attempt>`, and is committed by creating an empty
marker file next to it. An interrupted write leaves no marker and is ignored. Files are never
overwritten or deleted, so active readers are unaffected. Only one writer should run at a time:
a write fails if it detects a concurrent commit, but no lock is taken.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from wardlens.sources.files import join_path, list_names, touch

_MARKER_SUFFIX = ".committed"

NO_VERSION = -1

# Commit kind for a full snapshot, which supersedes all earlier commits.
FULL = "full"


class VersionConflict(RuntimeError):
    """Raised when a write conflicts with the current table version. The write is not committed."""


class Commit(NamedTuple):
    """A committed write covering versions `since` through `version`. The two differ only for compacted commits."""

    version: int
    kind: str
    folder: str
    since: int


class CommitLog:
    """The log of committed writes under a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        commits = []
        for entry in list_names(self.spark, self.folder):
            if entry.endswith(_MARKER_SUFFIX):
                name = entry.removesuffix(_MARKER_SUFFIX)
                version, kind, _, *since = name.split("-")
                commits.append(
                    Commit(
                        int(version),
                        kind,
                        join_path(self.folder, name),
                        int(since[0] if since else version),
                    )
                )
        return sorted(commits)

    def latest(self) -> int:
        """Return the latest committed version, or `NO_VERSION` if there are no commits."""
        return max((commit.version for commit in self.commits()), default=NO_VERSION)

    def in_effect(self, version: int | None = None) -> list[Commit]:
        """Return the commits active at `version` (the latest by default): the last full snapshot and those after it."""
        commits = [
            commit
            for commit in self.commits()
            if version is None or commit.version <= version
        ]
        active_commits: list[Commit] = []
        for commit in sorted(
            commits,
            key=lambda commit: (-commit.version, commit.kind != FULL, commit.since),
        ):
            if not active_commits or (
                active_commits[-1].kind != FULL
                and commit.version < active_commits[-1].since
            ):
                active_commits.append(commit)
        return active_commits[::-1]

    def superseded(self) -> list[Commit]:
        """Return the commits that the latest two versions do not need, which a retention policy may delete."""
        previous_version = self.latest() - 1
        retained = self.in_effect(previous_version)
        return [
            commit
            for commit in self.commits()
            if commit.version <= previous_version and commit not in retained
        ]

    @contextmanager
    def publishing(
        self, kind: str = FULL, version: int | None = None, since: int | None = None
    ) -> Iterator[str]:
        """Yield a new output folder and, on successful exit, commit it as `version` (the next by default)."""
        current_version = self.latest()
        version = current_version + 1 if version is None else version
        since_suffix = "" if since is None else f"-{since}"
        folder = join_path(
            self.folder, f"{version:010d}-{kind}-{uuid.uuid4().hex[:8]}{since_suffix}"
        )
        yield folder
        if self.latest() != current_version:
            raise VersionConflict(f"another job wrote to {self.folder} in the meantime")
        touch(self.spark, folder + _MARKER_SUFFIX)
