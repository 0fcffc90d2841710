"""Bootstrap confidence intervals showing how sensitive the change from baseline is to a few large sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from fluebook.functions.columns import aliased_columns
from fluebook.functions.numbers import percent_change
from fluebook.operators.bootstrap import compute_bootstrap_sums
from fluebook.operators.joins import spread
from fluebook.operators.lineage import measure
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.scheme import CHANGE_YEARS

ALL_SECTORS = "*"

# With this many draws, the Monte Carlo error of each tail probability is about 0.45 percentage points.
N_DRAWS = 1200

_SITES_PER_TASK = 200_000


def bootstrap_change_intervals(
    sites: DataFrame, confidence: float = 0.95, n_draws: int = N_DRAWS, seed: int = 0
) -> DataFrame:
    """Compute the change from baseline and its percentile bootstrap interval, per sector and overall.

    Sites with a null ``change`` and empty resamples are excluded. Results are deterministic for the same sites
    and ``seed``.
    """
    if not 0 < confidence < 1 or n_draws < 1:
        raise ValueError(
            "The confidence lies between 0 and 1, and there is at least one draw."
        )
    comparable_sites = measure(
        sites.filter("change IS NOT NULL").select(
            "installation_id", "sector", TONNES, "baseline"
        )
    )
    repartitioned = spread(comparable_sites, _SITES_PER_TASK, "installation_id")
    draws = compute_bootstrap_sums(
        repartitioned, "installation_id", "sector", [TONNES, "baseline"], n_draws, seed
    ).filter("n > 0")
    n_sites = "max(n) FILTER (WHERE draw = 0)"
    observed_change = "max(change) FILTER (WHERE draw = 0)"
    quantile = f"if({n_sites} = 1, {observed_change}, percentile(change, {{}}D) FILTER (WHERE draw > 0))".format
    tail_prob = (1 - confidence) / 2
    return (
        draws.withColumn("change", percent_change(TONNES, "baseline"))
        .groupBy(coalesce("sector", lit(ALL_SECTORS)).alias("sector"))
        .agg(
            *aliased_columns(
                {
                    "n": n_sites,
                    "chg_pct": observed_change,
                    "low_pct": quantile(tail_prob),
                    "high_pct": quantile(1 - tail_prob),
                }
            )
        )
    )


def change_intervals(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute 95% confidence intervals for the change from baseline, overall and per sector."""
    return bootstrap_change_intervals(
        load_sites(spark, data_dir, CHANGE_YEARS), seed=seed
    )
