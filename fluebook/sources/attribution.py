"""Provenance and licence metadata for each source, read from the optional manifest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fluebook.operators.ranking import latest_per_key
from fluebook.sources.inputs import has_input, read_input
from fluebook.sources.schemas import SCHEMAS

MANIFEST = "source_manifest"


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manifest in ``data_dir``, or return an empty DataFrame if there is none."""
    if has_input(spark, data_dir, MANIFEST):
        return read_input(spark, data_dir, MANIFEST)
    return (
        spark.range(0)
        .limit(0)
        .selectExpr(*[f"string(null) AS {name}" for name in SCHEMAS[MANIFEST].names])
    )


def get_source_attributions(manifest: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return one row per source with its latest download in the manifest, or nulls if it is not listed."""
    requested_sources = manifest.sparkSession.tvf.explode(lit(list(sources))).toDF(
        "source"
    )
    latest_downloads = latest_per_key(manifest, ["source"], ["downloaded_on"])
    return requested_sources.join(latest_downloads, "source", "left").select(
        manifest.columns
    )
