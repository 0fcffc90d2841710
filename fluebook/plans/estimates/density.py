"""Approximate neighbour counts per emitter, at a cost that does not grow with local site density."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fluebook.functions.columns import parse_exprs
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import materialize
from fluebook.operators.proximity import AXES, snap_to_grid, aggregate_within_radius
from fluebook.plans.nearby.neighbours import NEIGHBOUR_KM, select_with_xyz
from fluebook.plans.sites.figures import filter_emitters
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.scheme import YEAR


def estimate_neighbour_density(
    sites: DataFrame, radius_km: float = NEIGHBOUR_KM, error_km: float = 3.0
) -> DataFrame:
    """Estimate the count and total tonnes of other emitters within ``radius_km`` of each emitter.

    Includes all emitters within ``radius_km - error_km`` and none beyond ``radius_km + error_km``. Sites are
    snapped to a grid, which bounds the number of positions in a neighbourhood regardless of its site count.
    """
    points = snap_to_grid(
        select_with_xyz(filter_emitters(sites), ["installation_id", TONNES]), error_km
    )
    points = materialize(points.withColumn("n", lit(1).cast("bigint")))
    neighbour_totals = aggregate_within_radius(
        points, radius_km, {"n": F.sum, TONNES: F.sum}
    )
    sum_exprs = parse_exprs("sum(n) AS all_n", f"sum({TONNES}) AS all_tonnes")
    position_totals = (
        neighbour_totals.unionByName(points.drop("installation_id"))
        .groupBy(*AXES)
        .agg(*sum_exprs)
    )
    return lookup_join(points, position_totals, AXES).selectExpr(
        "installation_id",
        TONNES,
        "all_n - n AS n_nearby",
        f"all_tonnes - {TONNES} AS nearby_tonnes",
    )


def approx_neighbour_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nearby emitters and emissions per emitter, for inputs too dense for an exact pairwise join."""
    return estimate_neighbour_density(load_sites(spark, data_dir, [YEAR]))
