"""Parquet tables that are bucketed by a key, so that joins and aggregations on it need no shuffle."""

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from fluebook.errors import InputError
from fluebook.sources.files import qualify_path

_CATALOG_LOCK = threading.Lock()


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table with ``n_buckets`` buckets and files sorted by ``key``. ``columns`` is a DDL schema string.

    It is always registered as an external table, so dropping or replacing the catalog entry deletes no files.
    """

    spark: SparkSession
    path: str
    columns: str
    key: Sequence[str]
    n_buckets: int

    @classmethod
    def written(
        cls, df: DataFrame, path: str, key: Sequence[str], n_buckets: int
    ) -> "BucketedTable":
        """Write a new table with one file per bucket, unless a bucket is large enough to be split across tasks."""
        table = cls(
            df.sparkSession, path, df.schema.toNullable().toDDL(), key, n_buckets
        )
        rebalanced = (
            df.withColumn("_bucket", table._bucket())
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
        with table._passing_name() as temp_name:
            rebalanced.write.bucketBy(n_buckets, *key).sortBy(*key).saveAsTable(
                temp_name, "parquet", path=table._location()
            )
        return table

    def read_files(self) -> DataFrame:
        """Read the files as plain Parquet, partitioned by size instead of by bucket."""
        return self.spark.read.schema(self.columns).parquet(self.path)

    def read(self) -> DataFrame:
        """Read the table with its bucketing preserved. The result does not depend on any catalog entry."""
        with self._passing_name() as temp_name:
            self.register(temp_name)
            return self.spark.table(temp_name)

    def register(self, name: str) -> None:
        """Register the table in the session catalog, replacing any external table with the same name."""
        key_sql = ", ".join(self.key)
        location = self._location().replace("\\", "\\\\").replace("'", "\\'")
        layout_sql = f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        with _CATALOG_LOCK:
            require_replaceable(self.spark, name)
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(
                f"CREATE TABLE {name} ({self.columns}) USING parquet {layout_sql}"
            )

    def bucket_sizes(self) -> tuple[int, float]:
        """Return the maximum and mean row count per bucket."""
        bucket_counts = self.read_files().groupBy(self._bucket()).count()
        max_rows, n_rows = bucket_counts.select(F.max("count"), F.sum("count")).first()
        return max_rows or 0, (n_rows or 0) / self.n_buckets

    def _location(self) -> str:
        # The catalog would resolve a relative path against the warehouse directory.
        return qualify_path(self.spark, self.path)

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.key), lit(self.n_buckets))

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        temp_name = f"fluebook_{uuid.uuid4().hex}"
        try:
            yield temp_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_name}")


def require_replaceable(spark: SparkSession, name: str) -> None:
    """Raise ``InputError`` if the name belongs to a view, or to a managed table whose files a drop would delete."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise InputError(
            f"The name {name} is taken by a view or a managed table; choose another"
        )
