"""Key metrics for polygons drawn on the map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluebook.functions.columns import aliased_columns
from fluebook.operators.joins import union_by_name
from fluebook.operators.lineage import materialize
from fluebook.operators.polygons import aggregate_points_in_rings
from fluebook.plans.sites.figures import IS_EMITTER, resolve_leader_id, with_leader_key
from fluebook.plans.sites.profile import ALLOCATION, TONNES, load_sites
from fluebook.scheme import YEAR
from fluebook.sources.inputs import read_input

_AREA_SUM_EXPRS = {
    "n_sites": "1L",
    "n_emitting": f"bigint({IS_EMITTER})",
    "n_closed": "bigint(closed)",
    TONNES: TONNES,
    "allocated_t": ALLOCATION,
}


def compute_area_metrics(areas: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each area's site, emitter and closure counts, tonnes, allocation and largest site. Areas may overlap."""
    site_metrics = materialize(
        sites.select("installation_id", "lon", "lat", *aliased_columns(_AREA_SUM_EXPRS))
    )
    emitters = with_leader_key(site_metrics)
    points = union_by_name(
        [emitters, site_metrics.filter(f"({IS_EMITTER}) IS NOT TRUE")]
    )
    area_aggregates = aggregate_points_in_rings(
        areas,
        "area_id",
        points,
        {**dict.fromkeys(_AREA_SUM_EXPRS, F.sum), "leader": F.min},
    )
    all_areas = (
        areas.select("area_id")
        .join(area_aggregates, "area_id", "left")
        .fillna(0, list(_AREA_SUM_EXPRS))
    )
    return resolve_leader_id(all_areas, emitters, "largest_site")


def drawn_area_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the key metrics for every area drawn on the map."""
    return compute_area_metrics(
        read_input(spark, data_dir, "drawn_areas"), load_sites(spark, data_dir, [YEAR])
    )
