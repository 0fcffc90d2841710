"""The downloadable site table, and the detail cards and map points derived from the same columns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    lit,
    sqrt,
)

from fluebook.functions.columns import parse_exprs
from fluebook.functions.numbers import (
    clamp,
    parse_decimal,
    to_megatonnes,
    percent,
    positive_or_null,
    percent_change_if_positive,
    round_half_away_from_zero,
)
from fluebook.operators.joins import union_by_name
from fluebook.operators.lineage import materialize
from fluebook.plans.regions.assignment import read_assignment, with_region
from fluebook.plans.sites.classes import with_rank
from fluebook.plans.sites.figures import filter_emitters, order_by_tonnes_desc
from fluebook.plans.sites.profile import (
    ALLOCATION,
    TONNES,
    get_geocoded_sites,
    load_sites,
    trajectory,
    with_reports,
)
from fluebook.scheme import ALLOCATION_YEARS, PREVIOUS_YEAR, TRAJECTORY_YEARS, YEAR
from fluebook.sources.commits import atomic_publish
from fluebook.sources.csv_files import write_csv
from fluebook.sources.geojson import read_points, write_points
from fluebook.sources.inputs import has_input, read_input, read_snapshot

MT = f"mt_{YEAR}"

# On the map, percent changes are clamped to +/- this limit, and the sentinel means "no baseline".
CHANGE_LIMIT = 50.0
MISSING_CHANGE_SENTINEL = -999.0

POINT_PROPERTIES = ("n", "h", "c", "mt", "r", "chg")

_IDENTITY_COLUMNS = (
    "installation_id AS id",
    "installation_name AS name",
    "account_holder AS holder",
    "holder_lei AS lei",
    "country",
    "nuts2",
    "city",
    "postal_code",
    "activity",
    "activity_code",
    "nace",
    "permit_id",
    "sector",
    "status",
)


def select_site_columns(ranked_sites: DataFrame, *leading_exprs: str) -> DataFrame:
    """Select ``leading_exprs`` and the 45 published columns from site profiles with ``nuts2`` and ``rank``.

    Megatonnes keep six decimal places, because rounding to kilotonnes would turn small emitters into zeros.
    Integer tonnes divided by a million need no explicit rounding.
    """
    return ranked_sites.select(
        *parse_exprs(*leading_exprs, *_IDENTITY_COLUMNS, "rank"),
        declared_first_year(),
        *parse_exprs(
            "last_year",
            "revoked_year",
            "int(n_positive_reports) AS n_years",
            "last_tonnes / 1e6 AS mt_last",
        ),
        *parse_exprs(
            *[f"tonnes_{year} / 1e6 AS mt_{year}" for year in (YEAR, PREVIOUS_YEAR)]
        ),
        to_megatonnes("baseline", 6).alias("mt_base"),
        round_half_away_from_zero("change", 1).alias("chg"),
        expr(f"{ALLOCATION} / 1e6 AS alloc_{YEAR}"),
        *parse_exprs(
            *[f"allocation_{year} / 1e6 AS a{year}" for year in ALLOCATION_YEARS[:-1]],
            f"excluded_{YEAR}",
        ),
        round_half_away_from_zero("lat", 5).alias("lat"),
        round_half_away_from_zero("lon", 5).alias("lon"),
        *parse_exprs(*[f"tonnes_{year} / 1e6 AS y{year}" for year in TRAJECTORY_YEARS]),
    )


def site_table(sites: DataFrame, assignment: DataFrame | None = None) -> DataFrame:
    """Build the site table, ordered by emissions descending.

    The region comes from ``assignment`` if given, otherwise from the sites' ``nuts2`` column, or null if it is absent.
    """
    # Assign regions first: the range shuffle samples its input, which would compute the published columns twice.
    sites_with_region = (
        sites if assignment is None else _with_assigned_regions(sites, assignment)
    )
    unranked = select_site_columns(
        _with_null_placeholders(sites_with_region), "installation_id", TONNES
    )
    return (
        with_rank(unranked.drop("rank"))
        .select(unranked.columns)
        .drop("installation_id", TONNES)
    )


def point_features(table: DataFrame) -> DataFrame:
    """Return a site table's emitters with a radius ``r`` that makes circle area proportional to emissions.

    A coordinate of exactly zero is a placeholder, so those sites are excluded. ``table`` is scanned twice.
    """
    visible_sites = table.filter(f"{MT} > 0 AND lat != 0 AND lon != 0")
    return visible_sites.select(
        *parse_exprs(
            "id",
            "lon",
            "lat",
            "name AS n",
            "holder AS h",
            "country AS c",
            f"{MT} AS mt",
        ),
        sqrt(col(MT) / visible_sites.select(F.max(MT)).scalar()).alias("r"),
        coalesce(
            clamp("chg", -CHANGE_LIMIT, CHANGE_LIMIT), lit(MISSING_CHANGE_SENTINEL)
        ).alias("chg"),
    )


def build_site_cards(sites: DataFrame) -> DataFrame:
    """Build each site's detail card: identity, recent change, allocation balance and trajectory."""
    allocated = coalesce(ALLOCATION, lit(0))
    emitted = positive_or_null(TONNES)
    previous_year_col = f"tonnes_{PREVIOUS_YEAR}"
    return sites.select(
        "installation_id",
        col("installation_name").alias("name"),
        col("account_holder").alias("holder"),
        *("city", "postal_code", "activity", "activity_code", "nace", "permit_id"),
        declared_first_year(),
        col("n_positive_reports").cast("int").alias("n_years"),
        *("revoked_year", f"excluded_{YEAR}", TONNES, previous_year_col),
        percent_change_if_positive(TONNES, previous_year_col).alias(
            f"vs_{PREVIOUS_YEAR}_pct"
        ),
        col("change").alias("vs_baseline_pct"),
        col(ALLOCATION).alias("allocated_t"),
        percent(allocated, emitted).alias("coverage_pct"),
        (allocated - emitted).alias("balance_t"),
        trajectory().alias("trajectory"),
    )


def build_site_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    assignment_path: str | None = None,
) -> DataFrame:
    """Publish the 45-column site table as CSV.

    Regions come from the assignment at ``assignment_path`` if given, otherwise from the region shapes.
    If the chosen source is missing, ``nuts2`` is null.
    """
    register, yearly = read_snapshot(spark, data_dir)
    sites = get_geocoded_sites(register)
    assignment = read_assignment(spark, assignment_path) if assignment_path else None
    if assignment is None and has_input(spark, data_dir, "region_shapes"):
        # Assign regions before the join's shuffle, because the ranking's sampling pass recomputes everything after it.
        sites = with_region(sites, read_input(spark, data_dir, "region_shapes"))
    table = site_table(with_reports(sites, yearly), assignment)
    with atomic_publish(spark, out_dir) as publish_dir:
        write_csv(table, f"{publish_dir}/site_table")
    return table


def build_point_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one GeoJSON point per emitter, with a relative size and a clamped change for rendering."""
    table = select_site_columns(
        _with_null_placeholders(filter_emitters(load_sites(spark, data_dir)))
    )
    features = point_features(
        materialize(
            table.select("id", "lon", "lat", "name", "holder", "country", MT, "chg")
        )
    )
    with atomic_publish(spark, out_dir) as publish_dir:
        write_points(features, f"{publish_dir}/point_features", POINT_PROPERTIES)
    return read_points(
        spark,
        f"{publish_dir}/point_features",
        features.select(*POINT_PROPERTIES).schema,
    )


def site_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail card for every site."""
    return build_site_cards(load_sites(spark, data_dir))


def _with_assigned_regions(sites: DataFrame, assignment: DataFrame) -> DataFrame:
    """Add ``nuts2`` from ``assignment``, reusing the ranking's range shuffle so wide rows are shuffled only once."""
    key_columns = [TONNES, "installation_id"]
    site_keys = sites.select(key_columns).repartition("installation_id").distinct()
    regions = site_keys.join(
        assignment.selectExpr("id AS installation_id", "struct(nuts2) AS _region"),
        "installation_id",
    )
    unioned = union_by_name([sites.drop("nuts2"), regions]).repartitionByRange(
        *order_by_tonnes_desc()
    )
    with_region_list = unioned.withColumn(
        "_regions", collect_list("_region").over(Window.partitionBy(key_columns))
    )
    sites_with_region = with_region_list.filter("_region IS NULL").withColumn(
        "nuts2", explode_outer("_regions.nuts2")
    )
    return sites_with_region.drop("_region", "_regions")


def _with_null_placeholders(sites: DataFrame) -> DataFrame:
    """Add ``nuts2`` and ``rank`` as typed null columns if they are missing."""
    placeholders = {"nuts2": expr("string(null)"), "rank": expr("bigint(null)")}
    return sites.withColumns(
        {
            name: placeholder
            for name, placeholder in placeholders.items()
            if name not in sites.columns
        }
    )


def declared_first_year() -> Column:
    """Return the register's declared ``first_year`` of emissions, rounded, or null if it is not numeric."""
    return (
        F.round(parse_decimal("year_first_emissions"))
        .try_cast("int")
        .alias("first_year")
    )
