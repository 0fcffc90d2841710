"""Detect closed sites that continue operating at the same location under a new permit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from fluebook.operators.graphs import resolve_chain_ends
from fluebook.operators.lineage import materialize
from fluebook.operators.proximity import AXES, find_nearest_within_radius
from fluebook.plans.nearby.neighbours import select_with_xyz
from fluebook.plans.sites.profile import load_sites

MAX_SUCCESSOR_KM = 0.5


def build_successor_chains(sites: DataFrame, km: float = MAX_SUCCESSOR_KM) -> DataFrame:
    """Find the direct successor and the final site in the chain for each closed site that ever emitted.

    A successor is the nearest site in the same sector within ``km`` whose first emitting year directly follows
    the closed site's last. Years strictly increase along a chain, so cycles are impossible.
    """
    # Pack the status into the node id to avoid another join for the final site's status.
    keyed_sites = sites.filter("last_year IS NOT NULL").withColumn(
        "id", struct("installation_id", "status")
    )
    points = materialize(
        select_with_xyz(
            keyed_sites, ["id", "sector", "closed", "first_year", "last_year"]
        )
    )
    closures = points.filter("closed").selectExpr(
        "id AS node", "sector", "bigint(last_year) + 1 AS handover", *AXES
    )
    openings = points.selectExpr(
        "id", "sector", "bigint(first_year) AS handover", *AXES
    )

    successors = find_nearest_within_radius(
        closures, openings, km, by=["sector", "handover"]
    )
    edges = materialize(successors.selectExpr("node", "nearest AS next"))
    return edges.join(
        resolve_chain_ends(edges.filter("next IS NOT NULL")), "node", "left"
    ).selectExpr(
        "node.installation_id",
        "next.installation_id AS successor_id",
        "coalesce(`end`, node).installation_id AS final_id",
        "coalesce(`end`, node).status AS final_status",
        "coalesce(hops, 0) AS hops",
    )


def site_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish actual closures from sites that continue under a new permit."""
    return build_successor_chains(load_sites(spark, data_dir))
