"""Reports on the concentration of emissions among the largest sites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from fluebook.functions.columns import parse_exprs
from fluebook.functions.numbers import to_megatonnes, percent, round_half_away_from_zero
from fluebook.operators.lineage import materialize
from fluebook.operators.ranking import top_k_rows, with_row_number, with_running_total
from fluebook.plans.sites.figures import filter_emitters, order_by_tonnes_desc
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.scheme import CHANGE_YEARS, YEAR

TOP_N_CUTOFFS = (20, 100, 500, 1000, 2000, 4000)
N_TOP_EMITTERS = 20


def compute_top_n_shares(
    sites: DataFrame, cutoffs: Sequence[int] = TOP_N_CUTOFFS
) -> DataFrame:
    """Compute the ``top_n`` largest sites' share of all positive emissions, per cutoff. ``sites`` is scanned twice."""
    top_sites = top_k_rows(
        filter_emitters(sites).select(TONNES), [desc(TONNES)], max(cutoffs), "rank"
    )
    return compute_top_n_shares_from_ranked(top_sites, sites, cutoffs)


def compute_top_n_shares_from_ranked(
    top_sites: DataFrame, sites: DataFrame, cutoffs: Sequence[int] = TOP_N_CUTOFFS
) -> DataFrame:
    """Like :func:`compute_top_n_shares`, given the ``rank`` and tonnes of the top sites up to the largest cutoff."""
    total_tonnes = F.sum(col(TONNES).cast("double"))
    within_cutoff = top_sites.withColumn("top_n", explode(lit(list(cutoffs)))).filter(
        "rank <= top_n"
    )
    cutoff_totals = within_cutoff.groupBy("top_n").agg(total_tonnes.alias("held"))
    share = percent("held", filter_emitters(sites).select(total_tonnes).scalar())
    return cutoff_totals.select(
        "top_n", round_half_away_from_zero(share, 1).alias("share_pct")
    ).orderBy("top_n")


def compute_cumulative_curve(
    sites: DataFrame, head: int = 20, step: int = 50
) -> DataFrame:
    """Compute the cumulative share of emissions against the share of emitters, largest first.

    The curve is downsampled to the first ``head`` ranks, where it is steepest, every ``step``-th rank and the last rank.
    """
    tonnes = col(TONNES).cast("double")
    emitters = filter_emitters(sites).select("installation_id", TONNES)
    ranked = with_row_number(
        emitters,
        order_by_tonnes_desc(),
        "rank",
        totals={"n": lit(1), "all_tonnes": tonnes},
    )
    points = with_running_total(ranked, tonnes, "so_far", "rank").filter(
        f"rank <= {head} OR rank % {step} = 0 OR rank = n"
    )
    return points.select(
        "rank",
        round_half_away_from_zero(percent("rank", "n"), 2).alias("pct_installations"),
        round_half_away_from_zero(percent("so_far", "all_tonnes"), 2).alias("pct_co2"),
    )


def get_top_emitters(
    sites: DataFrame, k: int = N_TOP_EMITTERS, more: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` emitters in order, with operator, location, change from baseline and the extra columns in ``more``."""
    return top_k_rows(filter_emitters(sites), order_by_tonnes_desc(), k, "rank").select(
        *parse_exprs(
            "rank",
            "installation_name AS name",
            "account_holder AS holder",
            "country",
            "city",
            "sector",
        ),
        to_megatonnes(TONNES, 2).alias(f"mt_{YEAR}"),
        round_half_away_from_zero("change", 1).alias("chg"),
        "lat",
        "lon",
        *more,
    )


def concentration_shares(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = TOP_N_CUTOFFS
) -> DataFrame:
    """Compute the share of emissions from the top N sites for each cutoff (20, 100, 500 and so on)."""
    return compute_top_n_shares(
        materialize(
            filter_emitters(load_sites(spark, data_dir, [YEAR])).select(TONNES)
        ),
        cutoffs,
    )


def lorenz_curve(
    spark: SparkSession, data_dir: str, head: int = 20, step: int = 50
) -> DataFrame:
    """Compute the cumulative share of emissions against the share of sites."""
    return compute_cumulative_curve(
        load_sites(spark, data_dir, [YEAR]), head, step
    ).orderBy("rank")


def top_emitters(
    spark: SparkSession, data_dir: str, k: int = N_TOP_EMITTERS
) -> DataFrame:
    """List the largest emitters."""
    return get_top_emitters(load_sites(spark, data_dir, CHANGE_YEARS), k)
