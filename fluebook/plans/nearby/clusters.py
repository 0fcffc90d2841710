"""Spatial aggregation of emitters: distance-based clustering and hexagonal binning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fluebook.functions.columns import aliased_columns
from fluebook.functions.globe import to_mercator
from fluebook.operators.hexagons import NEIGHBOUR_OFFSETS, with_hexagon
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import materialize
from fluebook.operators.proximity import with_spatial_cluster
from fluebook.plans.nearby.neighbours import select_with_xyz
from fluebook.plans.sites.figures import (
    filter_emitters,
    largest_site,
    resolve_leader_id,
    with_leader_key,
)
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.scheme import YEAR

LINK_KM = 2.0

# Width in Mercator units, about 20 km on the ground at latitude 45. The projection is clipped at latitude 85.
HEXAGON_WIDTH = 28.0
MAP_LATITUDE_LIMIT = 85


def clusters(sites: DataFrame, km: float = LINK_KM) -> DataFrame:
    """Assign emitters to single-linkage clusters, linking any two that are at most ``km`` apart.

    ``cluster_id`` is the smallest installation id in the cluster, and ``anchor_id`` is its largest emitter.
    """
    points = materialize(
        select_with_xyz(filter_emitters(sites), ["installation_id", TONNES])
    )
    clustered = with_spatial_cluster(points, km)
    cluster_stats = clustered.groupBy("component").agg(
        F.min("installation_id").alias("cluster_id"),
        count("*").alias("cluster_sites"),
        F.sum(TONNES).alias("cluster_tonnes"),
        largest_site().alias("anchor_id"),
    )
    return lookup_join(
        clustered.select("installation_id", "component"), cluster_stats, ["component"]
    ).drop("component")


def compute_hotspots(sites: DataFrame, width: float = HEXAGON_WIDTH) -> DataFrame:
    """Compute each non-empty hexagon's emitter count and emissions, and the total emissions of its six neighbours."""
    in_bounds = filter_emitters(sites).filter(
        f"abs(lat) <= {MAP_LATITUDE_LIMIT} AND abs(lon) <= 180"
    )
    points = with_leader_key(
        in_bounds.select("installation_id", TONNES, *aliased_columns(to_mercator()))
    )
    aggregations = {
        "n_sites": count("*"),
        TONNES: F.sum(TONNES),
        "leader": F.min("leader"),
    }
    hexagons = (
        with_hexagon(points, width)
        .groupBy("q", "r")
        .agg(*aliased_columns(aggregations))
    )

    # Replicate each hexagon's aggregates to its own cell and its six neighbours to avoid a self-join.
    target_cells = ", ".join(
        f"q + {dq}, r + {dr}, {(dq, dr) == (0, 0)}"
        for dq, dr in ((0, 0), *NEIGHBOUR_OFFSETS)
    )
    own_cell_aggs = aliased_columns(
        {name: f"max({name}) FILTER (WHERE is_own)" for name in aggregations}
    )
    occupied_cells = (
        hexagons.selectExpr(
            *aggregations,
            f"stack({len(NEIGHBOUR_OFFSETS) + 1}, {target_cells}) AS (q, r, is_own)",
        )
        .groupBy("q", "r")
        .agg(
            *own_cell_aggs, expr(f"sum(if(is_own, 0, {TONNES})) AS surrounding_tonnes")
        )
        .filter("n_sites > 0")
    )
    return resolve_leader_id(occupied_cells, points, "largest_site")


def industrial_clusters(
    spark: SparkSession, data_dir: str, km: float = LINK_KM
) -> DataFrame:
    """Group nearby emitters into industrial clusters."""
    return clusters(load_sites(spark, data_dir, [YEAR]), km)


def hexagon_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate emitters into map hexagons to show industrial hotspots."""
    return compute_hotspots(load_sites(spark, data_dir, [YEAR]))
