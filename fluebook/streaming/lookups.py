"""Keyed lookup tables for micro-batches, whose cost scales with the batch size rather than the table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lit, regexp_extract, struct
from pyspark.sql.streaming import DataStreamWriter

from fluebook.operators.joins import lookup_join, union_by_name
from fluebook.operators.ranking import latest_per_key
from fluebook.sources.commits import COMMIT_COLUMN
from fluebook.sources.files import make_folder
from fluebook.sources.schemas import as_schema
from fluebook.sources.tables import AppendOnlyTable
from fluebook.streaming.jobs import each_batch


class StateLookup:
    """A lookup table mirrored in Spark's state store. Only the latest entry for each ``key`` applies.

    The query streams ``table`` into an aggregation that keeps the latest entry per key. In update mode, an
    aggregation emits every key present in a batch, so unioning the incoming rows' keys into its input looks each
    of them up in the state store. Partial aggregation reduces a hot key to one row before the shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.table = AppendOnlyTable(spark, path, schema)
        self._spark = spark
        self._path = path
        self._schema = as_schema(schema)
        self._key = list(key)

    def each_batch(
        self,
        stream: DataFrame,
        key_stream: DataFrame,
        write_batch: Callable[[DataFrame, DataFrame, str], None],
    ) -> DataStreamWriter:
        """Call ``write_batch`` with each non-empty batch of ``stream``, its matching entries and the batch name.

        ``key_stream`` is the same stream before any stateful operator, which would otherwise run twice.
        ``write_batch`` may append to the table under the batch name. The entries predate the batch, even on a retry.
        """

        def process_batch(combined_df: DataFrame, batch_name: str) -> None:
            n_rows, latest_commit = combined_df.select(
                count("row"), F.max(f"entry.{COMMIT_COLUMN}")
            ).first()
            if n_rows:
                batch_df = combined_df.filter("row IS NOT NULL").select("row.*")
                batch_keys = batch_df.select(struct(*self._key).alias("key")).distinct()
                write_batch(
                    batch_df,
                    self._entries(
                        combined_df.join(batch_keys, "key"),
                        latest_commit or "",
                        batch_name,
                    ),
                    batch_name,
                )

        return each_batch(
            union_by_name(
                [stream.select(struct("*").alias("row")), self._answers(key_stream)]
            ),
            "update",
            process_batch,
        )

    def _answers(self, key_stream: DataFrame) -> DataFrame:
        """Stream the latest ``entry`` per ``key``. The null key is a sentinel that tracks the latest commit read."""
        make_folder(self._spark, self._path)
        table_stream = (
            self._spark.readStream.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(self._path)
        )
        commit = regexp_extract(
            "_metadata.file_path", f"{COMMIT_COLUMN}=([^/]+)/[^/]+$", 1
        ).alias(COMMIT_COLUMN)
        key = struct(*self._key).alias("key")
        value_columns = table_stream.drop(*self._key).columns
        combined = union_by_name(
            [
                table_stream.select(key, struct(commit, *value_columns).alias("entry")),
                key_stream.select(key),
            ]
        )
        with_sentinel = combined.withColumn("key", explode(array("key", lit(None))))
        return with_sentinel.groupBy("key").agg(F.max("entry").alias("entry"))

    def _entries(
        self, lookup_results: DataFrame, latest_commit: str, batch_name: str
    ) -> DataFrame:
        """Merge the lookup results with commits that are not yet in the state store, as during a long backfill."""
        entries = lookup_results.filter("entry IS NOT NULL").select("key.*", "entry.*")
        if unread_commits := [
            commit
            for commit in self.table.batches(before=batch_name)
            if commit.path.rpartition("=")[2] > latest_commit
        ]:
            newer_entries = lookup_join(
                self.table.read_batches(unread_commits),
                lookup_results.select("key.*"),
                self._key,
                "left_semi",
            )
            entries = latest_per_key(
                entries.unionByName(newer_entries), self._key, [COMMIT_COLUMN]
            )
        return entries.select(self._schema.names)
