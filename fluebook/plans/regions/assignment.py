"""Assign each site to a NUTS 2 statistical region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fluebook.operators.lineage import materialize
from fluebook.operators.polygons import PolygonIndex
from fluebook.plans.quality.checks import enforce_checks, reporting_failure, run_checks
from fluebook.plans.regions.shapes import extract_region_rings, parse_regions
from fluebook.plans.sites.profile import get_geocoded_sites
from fluebook.sources.commits import atomic_publish
from fluebook.sources.csv_files import read_optional_csv, write_csv
from fluebook.sources.files import repartition_small_input
from fluebook.sources.inputs import read_inputs

# Simplified coastlines leave some harbour sites offshore, so fall back to the nearest region within about 5 km.
FALLBACK_DEGREES = 0.05
FALLBACK_METHOD = "nearest_5km"

_ASSIGNMENT_SCHEMA = "id string, nuts2 string, nuts2_method string"


class RegionLocator:
    """Spatial index of the regions, built once and reused across DataFrames or streaming micro-batches."""

    def __init__(self, shapes: DataFrame, fallback_degrees: float = FALLBACK_DEGREES):
        self._index = PolygonIndex(
            extract_region_rings(parse_regions(shapes)), fallback_degrees
        )

    def __call__(self, points: DataFrame) -> DataFrame:
        """Add ``nuts2``, ``nuts2_method`` and ``n_containing`` to rows with ``lon`` and ``lat``.

        Each point is assigned its containing region, otherwise the nearest region within the fallback distance,
        otherwise null. ``nuts2_method`` only flags fallback matches; all other points are ``inside``, even if unmatched.
        """
        points_with_region = self._index.locate(points).selectExpr(
            "*",
            "coalesce(array_min(containing), nearest) AS nuts2",
            f"if(size(containing) = 0 AND nearest IS NOT NULL, '{FALLBACK_METHOD}', 'inside') AS nuts2_method",
            "size(containing) AS n_containing",
        )
        return points_with_region.drop("containing", "nearest")


def with_region(sites: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add region columns to a single DataFrame of sites; see :class:`RegionLocator`."""
    return RegionLocator(shapes)(repartition_small_input(sites, "installation_id"))


def region_assignment(sites: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return ``(id, nuts2, nuts2_method, n_containing)`` for every site."""
    return with_region(sites, shapes).selectExpr(
        "installation_id AS id", "nuts2", "nuts2_method", "n_containing"
    )


def check_region_overlap(sites_with_region: DataFrame) -> DataFrame:
    """Check that no site is inside multiple regions, since regional totals would then depend on a tie-break."""
    return run_checks(
        sites_with_region, single_region=expr("sum(greatest(n_containing - 1, 0))")
    )


def write_assignment(assignment: DataFrame, path: str) -> None:
    """Validate a materialized assignment and write it as CSV, sorted by ID."""
    enforce_checks(check_region_overlap(assignment))
    write_csv(assignment.drop("n_containing").orderBy("id"), path)


def read_assignment(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved region assignment. If none exists, all sites are treated as unassigned."""
    return read_optional_csv(spark, path, _ASSIGNMENT_SCHEMA)


def build_region_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each site's region. If the overlap check fails, log it and return the rows without publishing."""
    register, shapes = read_inputs(spark, data_dir, "installations", "region_shapes")
    assignment = materialize(region_assignment(get_geocoded_sites(register), shapes))
    with reporting_failure(spark), atomic_publish(spark, out_dir) as publish_dir:
        write_assignment(assignment, f"{publish_dir}/region_assignment")
    return assignment.drop("n_containing")
