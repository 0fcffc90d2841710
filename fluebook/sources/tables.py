"""Parquet tables with atomic, idempotent writes of named batches."""

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    md5,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from fluebook.errors import InputError
from fluebook.operators.joins import lookup_join, anti_join
from fluebook.operators.lineage import MaterializedTable
from fluebook.operators.ranking import latest_per_key
from fluebook.sources.commits import COMMIT_COLUMN, Commit, CommitFolder
from fluebook.sources.files import exists, touch
from fluebook.sources.schemas import as_schema, extend_schema

# Tombstone flag in a KeyedTable: true for a delete, false for an upsert, null for a row of the initial snapshot.
DELETED_COLUMN = "is_deleted"

_SNAPSHOT, _COMPACTED = "snapshot", "compacted"

_N_BUCKETS = 4096
_BATCHES_PER_COMPACTION = 8

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32
# Keep buffers small: each open writer holds a row group and one dictionary per column on the heap.
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.dictionary.page.size": 64 << 10,
}


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def read_parts(
    folder: CommitFolder, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet directories from several commits as one DataFrame, which is empty if there are no paths."""
    schema = as_schema(schema)
    if not paths:
        null_columns = [
            f"CAST(null AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        ]
        return folder.spark.range(0).limit(0).selectExpr(*null_columns)
    return (
        folder.spark.read.schema(schema)
        .option("basePath", folder.path)
        .parquet(*paths)
        .select(schema.names)
    )


class AppendOnlyTable:
    """An append-only Parquet table with one commit per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self._folder = CommitFolder(spark, path)
        self._schema = as_schema(schema)
        self._partition_by = list(partition_by)

    def batches(self, before: str | None = None) -> list[Commit]:
        """Return the commits, oldest first, optionally stopping before the batch ``before``."""
        return list(
            takewhile(lambda commit: commit.label != before, self._folder.commits())
        )

    def has(self, batch_name: str) -> bool:
        """Return whether the batch has been committed."""
        return self._folder.find(batch_name) is not None

    def append(self, rows: DataFrame, batch_name: str) -> None:
        """Append the rows, unless the batch has already been committed."""
        if not self.has(batch_name):
            with self._folder.writing(batch_name) as path:
                _write_unsorted(
                    rows.select(self._schema.names), path, self._partition_by
                )

    def start_from(
        self, snapshot_df: DataFrame, source_fingerprint: str | None = None
    ) -> None:
        """Initialize the table from a snapshot, filling missing columns with nulls.

        Raises ``InputError`` if the table was initialized with different rows. ``source_fingerprint``
        identifies the snapshot's files. If it has been accepted before, the snapshot is not read again.
        """
        spark = self._folder.spark
        marker_path = f"{self._folder.path}/_origin-{source_fingerprint}"
        if source_fingerprint and exists(spark, marker_path):
            return
        aligned_df = (
            self.read_batches([])
            .unionByName(snapshot_df, allowMissingColumns=True)
            .select(self._schema.names)
        )
        if not self.batches():
            self.append(aligned_df, _SNAPSHOT)
        elif digest(aligned_df) != digest(self.snapshot()):
            raise InputError(
                f"{self._folder.path} was started from another snapshot; a new one needs a new folder"
            )
        if source_fingerprint:
            touch(spark, marker_path)

    def snapshot(self) -> DataFrame:
        """Read the initial snapshot."""
        return self.read_batches(
            [commit for commit in self.batches() if commit.label == _SNAPSHOT]
        ).drop(COMMIT_COLUMN)

    def read(self, before: str | None = None) -> DataFrame:
        """Read all rows, or only those committed before the batch ``before``."""
        return self.read_batches(self.batches(before)).drop(COMMIT_COLUMN)

    def read_last(self) -> DataFrame:
        """Read the latest batch."""
        return self.read_batches(self.batches()[-1:]).drop(COMMIT_COLUMN)

    def read_batches(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, including the column that identifies each row's commit."""
        schema = extend_schema(self._schema, f"{COMMIT_COLUMN} string")
        return read_parts(self._folder, [commit.path for commit in commits], schema)


class SortedLog:
    """An append-only table that supports looking up a few keys without a full scan.

    Rows are sorted by a hash bucket of their key, so Parquet statistics let readers skip other buckets' pages.
    Compaction is tiered: every 8th batch is merged with the previous 7, every 64th with the previous 63, and so on.
    The number of sorted runs to read and the write amplification thus grow logarithmically with the batch count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order_by: Sequence[str] = (),
    ):
        self._log = AppendOnlyTable(spark, path, f"{schema}, bucket bigint")
        self._bucket = pmod(xxhash64(*key), _N_BUCKETS)
        self._order = ["bucket", *key, *order_by]

    def append(self, rows: DataFrame, batch_name: str) -> None:
        """Append the rows, unless the batch has already been committed."""
        previous_commits = self._log.batches()
        commit_number = len(previous_commits) + 1
        runs_df = self._runs(
            previous_commits,
            after=commit_number - _count_batches_in_commit(commit_number),
        )
        self._log.append(
            runs_df.unionByName(rows.withColumn("bucket", self._bucket)).orderBy(
                self._order
            ),
            batch_name,
        )

    def read_near(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Read all rows in the hash buckets of the given keys, optionally only those before the batch ``before``."""
        buckets = ", ".join(
            f"{bucket}L"
            for (bucket,) in keys_df.select(self._bucket).distinct().collect()
        )
        return (
            self._runs(self._log.batches(before), after=0)
            .filter(f"bucket IN ({buckets or 'null'})")
            .drop("bucket")
        )

    def _runs(self, commits: Sequence[Commit], after: int) -> DataFrame:
        live_commits, commit_number = [], len(commits)
        while commit_number > after:
            live_commits.append(commits[commit_number - 1])
            commit_number -= _count_batches_in_commit(commit_number)
        return self._log.read_batches(live_commits).drop(COMMIT_COLUMN)


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key.

    Each batch writes only its own changes. The latest change by the ``newest_by`` columns wins, with ties
    going to the later batch. Deletes are kept as tombstones, so a late-arriving change cannot undo a
    newer one. The table is compacted every ``compact_after`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self._schema = as_schema(schema)
        self._log = AppendOnlyTable(
            spark,
            path,
            extend_schema(self._schema, f"{DELETED_COLUMN} boolean"),
            partition_by,
        )
        self._key = list(key)
        self._newest_by = list(newest_by)
        self._compact_after = compact_after

    def has(self, batch_name: str) -> bool:
        """Return whether the batch has been committed."""
        return self._log.has(batch_name)

    def start_from(
        self, snapshot_df: DataFrame, source_fingerprint: str | None = None
    ) -> None:
        """Store the initial snapshot, or verify it against the stored one. It may have duplicate keys or omit columns."""
        self._log.start_from(snapshot_df, source_fingerprint)

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._log.batches()

    def upsert(
        self, changes_df: DataFrame, batch_name: str, deleted: Column | bool = False
    ) -> None:
        """Replace all rows of each key with its change, or delete them where ``deleted`` is true.

        Without ``newest_by``, a batch must contain at most one change per key.
        """
        if self.has(batch_name):
            return
        if len(self._live_batches()) > self._compact_after:
            unchanged_df, latest_changes_df = self._state(self._live_batches(), None)
            self._log.append(
                unchanged_df.unionByName(latest_changes_df),
                f"{_COMPACTED}-before-{batch_name}",
            )
        self._log.append(
            changes_df.withColumn(DELETED_COLUMN, coalesce(lit(deleted), lit(False))),
            batch_name,
        )

    def read(
        self, keys: MaterializedTable | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the current state, or the state before the batch ``before``. ``keys`` filters rows before the merge."""
        unchanged_df, latest_changes_df = self._state(self._live_batches(before), keys)
        return unchanged_df.unionByName(
            latest_changes_df.filter(~col(DELETED_COLUMN))
        ).select(self._schema.names)

    def snapshot(self) -> DataFrame:
        """Read the initial snapshot."""
        return self._log.snapshot().drop(DELETED_COLUMN)

    def changes(self) -> DataFrame:
        """Return the latest change for each changed key, including deletes."""
        return self._changes(self._live_batches(), None).select(
            *self._schema.names, DELETED_COLUMN
        )

    def _live_batches(self, before: str | None = None) -> list[Commit]:
        live_commits = []
        for commit in self._log.batches(before):
            live_commits = (
                [commit]
                if commit.label.startswith(_COMPACTED)
                else [*live_commits, commit]
            )
        return live_commits

    def _scan(
        self, commits: Sequence[Commit], keys: MaterializedTable | None
    ) -> DataFrame:
        df = self._log.read_batches(commits)
        return lookup_join(df, keys, keys.frame.columns, "left_semi") if keys else df

    def _changes(
        self, commits: Sequence[Commit], keys: MaterializedTable | None
    ) -> DataFrame:
        df = self._scan(
            [commit for commit in commits if commit.label != _SNAPSHOT], keys
        )
        return latest_per_key(
            df.filter(col(DELETED_COLUMN).isNotNull()),
            self._key,
            [*self._newest_by, COMMIT_COLUMN],
        )

    def _state(
        self, commits: Sequence[Commit], keys: MaterializedTable | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the unchanged snapshot rows and the latest change for each changed key."""
        base_commits = [
            commit
            for commit in commits
            if commit.label.startswith((_SNAPSHOT, _COMPACTED))
        ]
        unchanged_df = self._scan(base_commits, keys).filter(
            col(DELETED_COLUMN).isNull()
        )
        latest_changes_df = self._changes(commits, keys)
        if base_commits and any(commit.label != _SNAPSHOT for commit in commits):
            unchanged_df = anti_join(unchanged_df, latest_changes_df.select(self._key))
        return unchanged_df, latest_changes_df


def digest(rows: DataFrame) -> str:
    """Return a checksum of the rows that is independent of row order and file layout."""
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    return rows.select(
        md5(concat_ws(",", count("*"), F.sum(row_hash.cast("decimal(38, 0)"))))
    ).first()[0]


def _write_unsorted(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write Parquet with concurrent partition writers, so that tasks do not sort and spill all their rows first."""
    if not partition_by:
        rows.write.parquet(path)
        return
    conf = rows.sparkSession.conf
    is_unset = conf.get(_OPEN_FILES_SETTING, None) is None
    if is_unset:
        conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        rows.write.options(**_SMALL_BUFFER_OPTIONS).partitionBy(*partition_by).parquet(
            path, compression="zstd"
        )
    finally:
        if is_unset:
            conf.unset(_OPEN_FILES_SETTING)


def _count_batches_in_commit(commit_number: int) -> int:
    """Return the number of batches compacted into the commit with this 1-based number."""
    return (
        1
        if commit_number % _BATCHES_PER_COMPACTION
        else _BATCHES_PER_COMPACTION
        * _count_batches_in_commit(commit_number // _BATCHES_PER_COMPACTION)
    )
