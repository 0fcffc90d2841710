"""Radius searches around each site. Sites with invalid coordinates are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number

from fluebook.functions.columns import parse_exprs, aliased_columns
from fluebook.functions.globe import to_cartesian, is_valid_coordinate
from fluebook.operators.joins import lookup_join, union_by_name
from fluebook.operators.proximity import (
    AXES,
    find_top_k_within_radius,
    find_pairs_within_radius,
    aggregate_within_radius,
)
from fluebook.operators.ranking import with_sort_position
from fluebook.plans.sites.figures import (
    IS_EMITTER,
    order_by_tonnes_desc,
    resolve_leader_id,
)
from fluebook.plans.sites.profile import TONNES, get_geocoded_sites, load_sites
from fluebook.scheme import YEAR
from fluebook.sources.inputs import read_input

NEIGHBOUR_KM = 25.0

# Each site's contribution to the sums computed for its neighbours.
_NEIGHBOUR_SUM_EXPRS = {
    "n_neighbours": "1L",
    "n_emitting": f"if({IS_EMITTER}, 1L, 0L)",
    "neighbour_tonnes": f"coalesce({TONNES}, 0)",
}


def select_with_xyz(sites: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` plus Cartesian ``x``, ``y`` and ``z`` for sites with valid coordinates."""
    return (
        sites.filter(is_valid_coordinate())
        .withColumns(to_cartesian())
        .select(*columns, *AXES)
    )


def aggregate_neighbourhoods(sites: DataFrame, km: float = NEIGHBOUR_KM) -> DataFrame:
    """Compute each site's neighbour count, emitting neighbour count, neighbour emissions and largest neighbour.

    The surrounding sites are aggregated once per location. Each site then adds the other sites at its own
    location, which requires only that location's sums and its two largest emitters.
    """
    # Compare emitters by a numeric sort key, so that the many pairs can use hash rather than sort aggregation.
    ranked = with_sort_position(
        select_with_xyz(sites, ["installation_id", TONNES]),
        order_by_tonnes_desc(),
        "position",
    )
    contributions = aliased_columns(
        {**_NEIGHBOUR_SUM_EXPRS, "leader": f"if({IS_EMITTER}, position, null)"}
    )
    points = ranked.select("installation_id", "position", *AXES, *contributions)
    emitters = points.filter("leader IS NOT NULL")

    rank_in_location = row_number().over(Window.partitionBy(*AXES).orderBy("leader"))
    partials = [
        aggregate_within_radius(
            points, km, {**dict.fromkeys(_NEIGHBOUR_SUM_EXPRS, F.sum), "leader": F.min}
        ),
        points.select(*AXES, *_NEIGHBOUR_SUM_EXPRS),
        emitters.select(*AXES, "leader", rank_in_location.alias("place")).filter(
            "place <= 2"
        ),
    ]
    # collect_list holds at most three values per location: the largest surrounding emitter and the location's top two.
    aggregations = parse_exprs(
        *[f"sum({name}) AS all_{name}" for name in _NEIGHBOUR_SUM_EXPRS],
        "collect_list(leader) AS leaders",
    )
    neighbour_stats = lookup_join(
        points, union_by_name(partials).groupBy(*AXES).agg(*aggregations), AXES
    ).selectExpr(
        "installation_id",
        *[f"all_{name} - {name} AS {name}" for name in _NEIGHBOUR_SUM_EXPRS],
        "array_min(array_remove(leaders, position)) AS leader",
    )
    return resolve_leader_id(neighbour_stats, points, "largest_neighbour")


def find_largest_neighbours(
    sites: DataFrame, k: int = 5, km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Return the ``k`` largest other emitters within ``km`` of each site, with their rank (``place``) and distance.

    Fetches ``k + 1`` candidates per location, so that ``k`` remain after each site excludes itself.
    """
    ranked = with_sort_position(
        select_with_xyz(sites, ["installation_id", "installation_name", TONNES]),
        order_by_tonnes_desc(),
        "rank",
    )
    emitters = ranked.filter(IS_EMITTER)
    origins = ranked.withColumnRenamed("rank", "own_rank")
    candidates = find_top_k_within_radius(
        origins, emitters, km, k + 1, carry=["installation_id", "own_rank"]
    )
    # A site that outranks a neighbour is itself an earlier candidate, so removing it moves that neighbour up by one.
    neighbours = candidates.filter("rank != own_rank").withColumn(
        "place", expr("place - int(own_rank < rank)")
    )
    emitter_details = emitters.selectExpr(
        "rank", "installation_id AS neighbour_id", "installation_name AS name", TONNES
    )
    top_neighbours = neighbours.filter(f"place <= {k}").join(
        emitter_details.hint("merge"), "rank"
    )
    return top_neighbours.select(
        "installation_id", "place", "neighbour_id", "name", TONNES, "km"
    )


def find_neighbour_pairs(sites: DataFrame, km: float = NEIGHBOUR_KM) -> DataFrame:
    """Return each unordered pair of sites at most ``km`` apart, with its distance and a cross-border flag."""
    points = select_with_xyz(
        sites.withColumnRenamed("installation_id", "id"), ["id", "country"]
    )
    pairs = find_pairs_within_radius(points, km)
    return pairs.selectExpr(
        "id AS id_a", "at_id AS id_b", "km", "country != at_country AS cross_border"
    )


def neighbour_totals(
    spark: SparkSession, data_dir: str, km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Count every site's neighbours and sum their emissions."""
    return aggregate_neighbourhoods(load_sites(spark, data_dir, [YEAR]), km)


def site_largest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, km: float = NEIGHBOUR_KM
) -> DataFrame:
    """List the largest emitters near every site, with their distance, for the site's detail card."""
    return find_largest_neighbours(load_sites(spark, data_dir, [YEAR]), k, km)


def neighbour_pairs(
    spark: SparkSession, data_dir: str, km: float = NEIGHBOUR_KM
) -> DataFrame:
    """List all pairs of neighbouring sites."""
    return find_neighbour_pairs(
        get_geocoded_sites(read_input(spark, data_dir, "installations")), km
    )
