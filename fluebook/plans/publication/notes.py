"""Provenance metadata for citing the results: source versions, licences and methodology notes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, struct

from fluebook.functions.columns import aliased_columns
from fluebook.operators.joins import union_by_name
from fluebook.plans.regions.statistics import STATISTICS_FILES
from fluebook.plans.sites.profile import get_geocoded_sites
from fluebook.scheme import (
    BASELINE_YEARS,
    HARD_TO_ABATE_SECTORS,
    NOT_REPORTED,
    SCHEME_YEARS,
    TRAJECTORY_YEARS,
)
from fluebook.sources.attribution import get_source_attributions, read_manifest
from fluebook.sources.commits import atomic_publish
from fluebook.sources.documents import as_list, assemble_document, write_document
from fluebook.sources.inputs import read_inputs
from fluebook.sources.jsonstat import extract_document_values, parse_documents

_SOURCE_TABLES = ("installations", "installation_years", "region_shapes")


def build_method_notes() -> Column:
    """Build a struct column of the methodology notes needed to interpret the results."""
    notes = {
        "years_covered": _format_year_range(SCHEME_YEARS),
        "trend_years": _format_year_range(TRAJECTORY_YEARS),
        "hard_to_abate_sectors": list(HARD_TO_ABATE_SECTORS),
        "baseline": f"The mean of a site's positive verified emissions in {_format_year_range(BASELINE_YEARS)}.",
        "not_reported": f"An amount of {NOT_REPORTED} was not reported. It is read as missing, never as zero.",
    }
    return struct(*aliased_columns({name: lit(note) for name, note in notes.items()}))


def get_source_versions(
    register: DataFrame, yearly: DataFrame, shapes: DataFrame, stat_files: DataFrame
) -> DataFrame:
    """Return the ``title``, ``version``, ``n_records`` and ``problem`` of each available ``source``."""
    documents = parse_documents(
        stat_files.filter(col("file_name").isin(*STATISTICS_FILES))
    )
    metadata_exprs = (
        "if(problem IS NULL, title, null) AS title",
        "if(problem IS NULL, period, null) AS version",
    )
    year_range_expr = "min(period_year) || '-' || max(period_year) AS version"
    partials = [
        register.selectExpr("'installations' AS source", "count(*) AS n_records"),
        get_geocoded_sites(register).selectExpr(
            "'installations' AS source", "max(as_of) AS version"
        ),
        yearly.selectExpr(
            "'installation_years' AS source", "count(*) AS n_records", year_range_expr
        ),
        shapes.selectExpr("'region_shapes' AS source", "count(*) AS n_records"),
        documents.selectExpr(
            "file_name AS source", "0L AS n_records", "problem", *metadata_exprs
        ),
        extract_document_values(documents).selectExpr(
            "file_name AS source", "1L AS n_records"
        ),
    ]
    agg_funcs = {"title": F.max, "version": F.max, "n_records": F.sum, "problem": F.max}
    return (
        union_by_name(partials)
        .groupBy("source")
        .agg(*[func(name).alias(name) for name, func in agg_funcs.items()])
    )


def build_source_notes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the source list with the methodology notes, and return it, including missing and invalid statistics.

    The document also includes each source's URL, licence and download date if a ``source_manifest`` provides them.
    """
    versions = get_source_versions(
        *read_inputs(spark, data_dir, *_SOURCE_TABLES, "stat_files")
    )
    sources = get_source_attributions(
        read_manifest(spark, data_dir), [*_SOURCE_TABLES, *STATISTICS_FILES]
    ).join(versions, "source", "left")
    missing_defaults = {
        "problem": expr("if(n_records IS NULL, 'missing', problem)"),
        "n_records": expr("nvl(n_records, 0)"),
    }
    document = assemble_document(
        {"sources": as_list(sources.withColumns(missing_defaults), ["source"])}
    )
    with atomic_publish(spark, out_dir) as folder:
        write_document(
            document.withColumn("notes", build_method_notes()), f"{folder}/source_notes"
        )
    published_document = spark.read.json(f"{folder}/source_notes", document.schema)
    return published_document.select(inline("sources")).select(versions.columns)


def _format_year_range(years: range) -> str:
    return f"{years[0]}-{years[-1]}"
