"""Site classification by sector and status, and emitter rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from fluebook.operators.ranking import with_row_number, with_running_total
from fluebook.plans.sites.figures import (
    IS_EMITTER,
    filter_emitters,
    order_by_tonnes_desc,
)
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.scheme import YEAR


def with_rank(sites: DataFrame) -> DataFrame:
    """Add the ``rank`` among emitters (null for other sites) and order the rows by tonnes descending.

    All input columns are materialized, so select only the required ones first.
    """
    return with_row_number(sites, order_by_tonnes_desc(), "rank").withColumn(
        "rank", expr(f"if({IS_EMITTER}, rank, null)")
    )


def compute_peer_ranks(sites: DataFrame) -> DataFrame:
    """Compute each emitter's rank and peer count overall, within its country and within its sector.

    Only one sort is needed: the rank within a group is the group's running count ordered by overall rank.
    """
    one = lit(1)
    ranked = filter_emitters(sites).select(
        "installation_id", "country", "sector", TONNES
    )
    base_columns = ranked.columns
    ranked = with_row_number(
        ranked, order_by_tonnes_desc(), "overall_rank", totals={"overall_peers": one}
    )
    for group in ("country", "sector"):
        ranked = with_running_total(
            ranked,
            one,
            f"{group}_rank",
            "overall_rank",
            by=[group],
            total=f"{group}_peers",
        )
    return ranked.select(
        *base_columns,
        "overall_rank",
        "country_rank",
        "sector_rank",
        "overall_peers",
        "country_peers",
        "sector_peers",
    )


def classify_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's sector, status, revocation year and rank among emitters."""
    sites = load_sites(spark, data_dir).select(
        "installation_id", "sector", "status", "revoked_year", TONNES
    )
    return with_rank(sites).drop(TONNES)


def peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every emitter overall, within its country and within its sector."""
    return compute_peer_ranks(load_sites(spark, data_dir, [YEAR]))
