"""Atomic output commits.

Every write goes to a new numbered directory and is visible only once its marker file exists. Nothing is
renamed, overwritten or deleted, so commits are also atomic on object stores, an interrupted job leaves earlier
output readable, and concurrent reads are never disrupted. Each directory supports one writer at a time.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from fluebook.errors import InputError
from fluebook.operators.lineage import resolve_output_dir
from fluebook.sources.files import children, exists, touch

# Commit directories use Hive-style partition names, so Spark exposes the commit as a column that sorts chronologically.
COMMIT_COLUMN = "commit"

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Commit:
    """The label and output path of a single write."""

    label: str
    path: str


class CommitFolder:
    """An append-only directory of commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._known_finished: set[Commit] = set()

    def commits(self) -> list[Commit]:
        """Return the finished commits, oldest first."""
        all_commits = [
            Commit(name.split(".", 2)[2], f"{self.path}/{name}")
            for name in self._names()
        ]
        return [commit for commit in all_commits if self._is_finished(commit)]

    def find(self, label: str) -> Commit | None:
        """Return the latest finished commit with this label, or ``None``."""
        return next(
            (commit for commit in reversed(self.commits()) if commit.label == label),
            None,
        )

    def begin(self, label: str = "run") -> Commit:
        """Allocate the path for a new commit. Readers ignore it until :meth:`finish` is called."""
        if not re.fullmatch(r"[\w.-]+", label, re.ASCII):
            raise ValueError(
                f"A label is part of a folder name, so it cannot be {label!r}"
            )
        sequence_numbers = [
            int(name.partition("=")[2].partition(".")[0]) for name in self._names()
        ]
        name = f"{COMMIT_COLUMN}={max(sequence_numbers, default=0) + 1:08d}.{uuid.uuid4().hex[:8]}.{label}"
        return Commit(label, f"{self.path}/{name}")

    def finish(self, commit: Commit) -> None:
        """Write the marker file that makes a commit visible to readers."""
        touch(self.spark, f"{commit.path}/{_COMMIT_MARKER}")

    @contextmanager
    def writing(self, label: str = "run") -> Iterator[str]:
        """Yield the path of a new commit, and finish the commit unless the block raises."""
        commit = self.begin(label)
        yield commit.path
        self.finish(commit)

    def _is_finished(self, commit: Commit) -> bool:
        if commit not in self._known_finished and exists(
            self.spark, f"{commit.path}/{_COMMIT_MARKER}"
        ):
            self._known_finished.add(commit)
        return commit in self._known_finished

    def _names(self) -> list[str]:
        return [
            name
            for name in children(self.spark, self.path)
            if name.startswith(f"{COMMIT_COLUMN}=")
        ]


def atomic_publish(
    spark: SparkSession, out_dir: str | None
) -> AbstractContextManager[str]:
    """Return a context manager that yields a new output directory and commits it unless the block raises."""
    return CommitFolder(spark, resolve_output_dir(spark, out_dir)).writing()


def published(spark: SparkSession, out_dir: str) -> str:
    """Return the path of a job's latest committed output. A rerun supersedes earlier output."""
    commits = CommitFolder(spark, out_dir).commits()
    if not commits:
        raise InputError(f"Nothing has been published in {out_dir}")
    return commits[-1].path
