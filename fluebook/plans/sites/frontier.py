"""The Pareto frontier of sites by emissions, emissions growth and allowance shortfall."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fluebook.operators.lineage import materialize
from fluebook.operators.skyline import compute_skyline
from fluebook.plans.sites.profile import ALLOCATION, TONNES, load_sites
from fluebook.scheme import CHANGE_YEARS

_MEASURES = (TONNES, "chg_pct", "shortfall_t")


def compute_pareto_frontier(sites: DataFrame) -> DataFrame:
    """Return the sites that are not dominated within their sector on tonnes, change and shortfall.

    Sites with a null change are excluded. ``overall`` flags sites that are not dominated in any sector.
    The overall frontier is a subset of the sector frontiers, so it is computed from those alone.
    """
    shortfall_sql = f"{TONNES} - coalesce({ALLOCATION}, 0) AS shortfall_t"
    site_metrics = sites.selectExpr(
        "installation_id", "sector", TONNES, "change AS chg_pct", shortfall_sql
    ).dropna()
    sector_frontier = materialize(
        compute_skyline(materialize(site_metrics), _MEASURES, by=["sector"])
    )
    overall_frontier = compute_skyline(sector_frontier, _MEASURES).select(
        "installation_id", lit(True).alias("overall")
    )
    return sector_frontier.join(overall_frontier, "installation_id", "left").fillna(
        {"overall": False}
    )


def site_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Pareto-optimal sites by emissions, growth and shortfall, per sector and overall."""
    return compute_pareto_frontier(load_sites(spark, data_dir, CHANGE_YEARS))
