"""Read input tables by name from the data directory and validate their required columns.

Any table can be supplied as ``<name>.parquet``. Three are also accepted in their raw download format:
``installation_years.csv``, ``region_shapes.geojson`` and the ``stat_files`` directory.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from fluebook.errors import InputError
from fluebook.sources.csv_files import read_csv_by_header
from fluebook.sources.files import exists, fingerprint
from fluebook.sources.geojson import read_feature_collection
from fluebook.sources.jsonstat import read_json_folder
from fluebook.sources.schemas import SCHEMAS

SNAPSHOT_TABLES = ("installations", "installation_years")

Reader = Callable[[SparkSession, str], DataFrame]

_RAW_FILE_READERS: dict[str, dict[str, Reader]] = {
    "installation_years": {"installation_years.csv": read_csv_by_header},
    "region_shapes": {"region_shapes.geojson": read_feature_collection},
    "stat_files": {"stat_files": read_json_folder},
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table and conform it to its declared schema."""
    return read_inputs(spark, data_dir, name)[0]


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, raising one ``InputError`` that lists all missing tables or all missing columns."""
    tables = {
        name: reader(spark, path)
        for name, (path, reader) in _locate_inputs(spark, data_dir, names).items()
    }
    missing_by_table = {
        name: missing_columns(df, SCHEMAS[name].names) for name, df in tables.items()
    }
    errors = [
        f"{name} lacks the columns {', '.join(columns)}"
        for name, columns in missing_by_table.items()
        if columns
    ]
    if errors:
        raise InputError(f"In {data_dir}: {'; '.join(errors)}")
    return [_conform_to_schema(df, name) for name, df in tables.items()]


def read_snapshot(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the installation register and its yearly reports."""
    return read_inputs(spark, data_dir, *SNAPSHOT_TABLES)


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the data directory contains the table. Use this to check for optional inputs."""
    return _find_input(spark, data_dir, name) is not None


def input_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint of the tables' files that identifies this version of the input."""
    return fingerprint(
        spark, [path for path, _ in _locate_inputs(spark, data_dir, names).values()]
    )


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns that are missing from the DataFrame, ignoring case."""
    present = {column.lower() for column in df.columns}
    return [column for column in required if column.lower() not in present]


def _find_input(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, Reader] | None:
    readers = {f"{name}.parquet": _read_parquet, **_RAW_FILE_READERS.get(name, {})}
    candidates = (
        (f"{data_dir}/{file_name}", reader) for file_name, reader in readers.items()
    )
    return next(
        ((path, reader) for path, reader in candidates if exists(spark, path)), None
    )


def _locate_inputs(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, tuple[str, Reader]]:
    sources = {name: _find_input(spark, data_dir, name) for name in names}
    missing_tables = [name for name, source in sources.items() if source is None]
    if missing_tables:
        raise InputError(f"Missing input in {data_dir}: {', '.join(missing_tables)}")
    return sources


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    if df.schema == SCHEMAS[name]:
        return df
    source_names = {column.lower(): column for column in df.columns}
    return df.select(
        [
            df[source_names[field.name]].cast(field.dataType).alias(field.name)
            for field in SCHEMAS[name]
        ]
    )
