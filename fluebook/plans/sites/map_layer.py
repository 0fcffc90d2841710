"""The map layer: one row per site with display-ready labels and rounded values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, desc, isnull, lit, when

from fluebook.functions.labels import (
    sector_display_label,
    status_display_label,
    rank_tier,
)
from fluebook.functions.numbers import to_megatonnes, round_half_away_from_zero
from fluebook.operators.lineage import materialize
from fluebook.operators.ranking import top_k_rows
from fluebook.plans.quality.checks import enforce_checks, check_row_count_parity
from fluebook.plans.sites.figures import filter_emitters, order_by_tonnes_desc
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.scheme import BASELINE_YEARS, PREVIOUS_YEAR, YEAR
from fluebook.sources.commits import atomic_publish
from fluebook.sources.tables import write_parquet

TIER_THRESHOLDS = (20, 100, 500)

# Site profile columns required to build the layer.
LAYER_INPUT_COLUMNS = (
    *(
        "installation_id",
        "installation_name",
        "account_holder",
        "country",
        "city",
        "activity",
        "coord_source",
    ),
    *(
        "lat",
        "lon",
        "sector",
        "status",
        "revoked_year",
        "last_year",
        "last_tonnes",
        "n_positive_reports",
    ),
    *(TONNES, f"tonnes_{PREVIOUS_YEAR}", "baseline", "change"),
)

_BASELINE_PERIOD = f"{BASELINE_YEARS[0]}-{BASELINE_YEARS[-1] % 100}"

# Display label for each column on the map.
DISPLAY_LABELS = {
    "installation_id": "Installation ID",
    "installation_name": "Installation",
    "account_holder": "Account holder",
    "country": "Country",
    "city": "City",
    "sector": "Sector",
    "activity": "ETS activity",
    "emitter_rank": "Emitter rank",
    "status": "Status",
    "last_year": "Last year reported",
    "revoked_year": "Permit revoked (year)",
    "mt_last": "CO2 last year (Mt)",
    f"mt_{YEAR}": f"CO2 {YEAR} (Mt)",
    f"mt_{PREVIOUS_YEAR}": f"CO2 {PREVIOUS_YEAR} (Mt)",
    "mt_base": f"CO2 baseline {_BASELINE_PERIOD} (Mt)",
    "change_pct": f"CO2 change vs {_BASELINE_PERIOD} (%)",
    "years_reporting": "Years reporting",
    "coord_source": "Coordinate source",
    "latitude": "latitude",
    "longitude": "longitude",
}

# The default view: mid-sized, currently reporting plants in three sectors.
DEFAULT_FACETS = {
    "sector": ("Power & heat (combustion)", "Cement & lime", "Chemicals"),
    "emitter_rank": ("Top 100", "Top 500", f"Other emitter {YEAR}"),
    "status": (f"Reporting in {YEAR}",),
    "country": (),
    "account_holder": (),
}
DEFAULT_RANGES = {f"mt_{YEAR}": (0.05, 5.0)}


def map_layer(
    sites: DataFrame, tier_thresholds: Sequence[int] = TIER_THRESHOLDS
) -> DataFrame:
    """Build the map layer, with one row per site.

    Labels are assigned before rounding, so a 400-tonne site shows 0.0 Mt but is still labelled as reporting.
    Tiers need only the top few hundred ranks, so ``sites`` is scanned twice to avoid a global sort.
    """
    emissions = filter_emitters(sites).select("installation_id", TONNES)
    top_emitters = top_k_rows(
        emissions, order_by_tonnes_desc(), max(tier_thresholds), "rank"
    )
    display_columns = {
        "sector": when(isnull("last_year"), "No reported emissions").otherwise(
            sector_display_label("sector")
        ),
        "emitter_rank": rank_tier("rank", TONNES, tier_thresholds),
        "status": status_display_label("status"),
        "mt_last": to_megatonnes(coalesce("last_tonnes", lit(0)), 3),
        f"mt_{YEAR}": to_megatonnes(TONNES, 3),
        f"mt_{PREVIOUS_YEAR}": to_megatonnes(f"tonnes_{PREVIOUS_YEAR}", 3),
        "mt_base": to_megatonnes("baseline", 3),
        "change_pct": round_half_away_from_zero("change", 1),
        "years_reporting": col("n_positive_reports").cast("int"),
        "latitude": col("lat"),
        "longitude": col("lon"),
    }
    return (
        sites.join(broadcast(top_emitters), emissions.columns, "left")
        .withColumns(display_columns)
        .select(*DISPLAY_LABELS)
    )


def write_map_layer(layer: DataFrame, extract: DataFrame, path: str) -> DataFrame:
    """Write the layer with display labels as column names, largest emitter first, and read it back.

    The written row count is validated against ``extract``.
    """
    labelled = layer.orderBy(desc("mt_last"), "installation_id").toDF(
        *DISPLAY_LABELS.values()
    )
    written = write_parquet(labelled, path)
    enforce_checks(check_row_count_parity("map_row_parity", extract, written))
    return written.toDF(*DISPLAY_LABELS)


def filter_by_facets(
    layer: DataFrame,
    facets: Mapping[str, Sequence[str]],
    ranges: Mapping[str, tuple[float, float]],
) -> DataFrame:
    """Keep the rows that match a listed label in every facet and fall within every range (inclusive).

    Facets with no labels are ignored.
    """
    for column, labels in facets.items():
        if labels:
            layer = layer.filter(col(column).isin(*labels))
    for column, (low, high) in ranges.items():
        layer = layer.filter(col(column).between(low, high))
    return layer


def build_map_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the map layer, with display labels for sector, emitter tier and status."""
    sites = materialize(load_sites(spark, data_dir).select(*LAYER_INPUT_COLUMNS))
    with atomic_publish(spark, out_dir) as publish_dir:
        return write_map_layer(map_layer(sites), sites, f"{publish_dir}/map_layer")


def filter_map_layer(
    spark: SparkSession,
    data_dir: str,
    facets: Mapping[str, Sequence[str]] = DEFAULT_FACETS,
    ranges: Mapping[str, tuple[float, float]] = DEFAULT_RANGES,
) -> DataFrame:
    """List the map layer sites that match the given facet and range filters."""
    sites = materialize(load_sites(spark, data_dir).select(*LAYER_INPUT_COLUMNS))
    filtered = filter_by_facets(map_layer(sites), facets, ranges)
    return filtered.select(
        "installation_id",
        "account_holder",
        "country",
        "sector",
        "emitter_rank",
        "status",
        f"mt_{YEAR}",
    )
