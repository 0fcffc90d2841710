"""Public regional and national statistics: GDP, population and greenhouse gas inventories."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from fluebook.errors import CheckFailed
from fluebook.functions.columns import aliased_columns
from fluebook.functions.labels import to_registry_country_code
from fluebook.operators.lineage import materialize
from fluebook.scheme import (
    GDP_YEAR,
    INVENTORY_YEAR,
    POPULATION_YEAR,
    COUNTRY_TO_REGISTRY_CODE,
)
from fluebook.sources.commits import atomic_publish
from fluebook.sources.inputs import read_input
from fluebook.sources.jsonstat import extract_document_values, parse_documents
from fluebook.sources.tables import write_parquet

log = logging.getLogger(__name__)

GDP_FILE = f"gdp_{GDP_YEAR}.json"
POPULATION_FILE = f"pop_{POPULATION_YEAR}.json"
INVENTORY_FILE = f"ghg_{INVENTORY_YEAR}.json"
STATISTICS_FILES = (GDP_FILE, POPULATION_FILE, INVENTORY_FILE)


def indicators(stat_files: DataFrame, **file_names: str) -> DataFrame:
    """Pivot the named files into one row per ``geo`` code and one column per file. Missing values are null."""
    file_name_col = col("file_name")
    values = extract_document_values(
        parse_documents(stat_files.filter(file_name_col.isin(*file_names.values())))
    )
    pivot_aggs = {
        name: F.max(when(file_name_col == file_name, col("value")))
        for name, file_name in file_names.items()
    }
    return values.groupBy("geo").agg(*aliased_columns(pivot_aggs))


def parse_regional_statistics(stat_files: DataFrame) -> DataFrame:
    """Return ``(nuts2, gdp_meur, population)`` by exact code, with no imputation or fallback to a parent region."""
    return indicators(
        stat_files, gdp_meur=GDP_FILE, population=POPULATION_FILE
    ).withColumnRenamed("geo", "nuts2")


def parse_national_inventory(stat_files: DataFrame) -> DataFrame:
    """Return ``(country, inventory_mt)`` keyed by registry country code.

    If a remapped code collides with an existing one, the remapped row takes precedence.
    """
    countries = indicators(stat_files, inventory_mt=INVENTORY_FILE).filter(
        "length(geo) = 2"
    )
    is_remapped = col("geo").isin(*COUNTRY_TO_REGISTRY_CODE)
    return countries.groupBy(to_registry_country_code("geo").alias("country")).agg(
        max_by("inventory_mt", is_remapped).alias("inventory_mt")
    )


def validate_stat_files(stat_files: DataFrame, file_names: Sequence[str]) -> None:
    """Raise :class:`CheckFailed` if any of the given files is missing or invalid, listing each one."""
    documents = parse_documents(stat_files.filter(col("file_name").isin(*file_names)))
    parse_errors = dict(documents.groupBy("file_name").agg(F.max("problem")).collect())
    errors_by_file = {name: parse_errors.get(name, "missing") for name in file_names}
    if any(errors_by_file.values()):
        raise CheckFailed(
            ", ".join(
                f"{name} is {error}" for name, error in errors_by_file.items() if error
            )
        )


def load_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load JSON-stat files into one table of geo codes and values. Each rejected file yields one row with its error."""
    documents = materialize(parse_documents(read_input(spark, data_dir, "stat_files")))
    with atomic_publish(spark, out_dir) as publish_dir:
        values = write_parquet(
            extract_document_values(documents), f"{publish_dir}/indicators"
        )
        rejected_files = write_parquet(
            documents.select("file_name", "problem").dropna(),
            f"{publish_dir}/rejected_files",
        )
    if not rejected_files.isEmpty():
        log.warning(
            "Some statistics files were rejected; they are listed in %s/rejected_files",
            publish_dir,
        )
    return values.unionByName(
        rejected_files.withColumn("geo", lit("")), allowMissingColumns=True
    )
