"""File system utilities that work on any Hadoop-compatible file system."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

_SMALL_INPUT_MAX_BYTES = 32 * 1024 * 1024


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Return a hash of file metadata that changes when a file under the paths is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    combined_hash = (
        files_df.select(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        or 0
    )
    return combined_hash.to_bytes(8, signed=True).hex()


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input of a few small files so that expensive per-row work does not run in a single task.

    Larger inputs already have enough partitions and are returned unchanged.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        0 < len(paths) < n_cores
        and sum(_size(spark, path) for path in paths) < _SMALL_INPUT_MAX_BYTES
    )
    return df.repartition(n_cores, *keys) if is_small else df


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _size(spark: SparkSession, uri: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()
