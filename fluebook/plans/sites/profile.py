"""The site profile: one row per site with its aggregated yearly reports. This is the input to most jobs.

A *site* is a stationary installation with numeric latitude and longitude. Its *tonnes* for a year are
the maximum verified emissions reported for that year, and it is an *emitter* if they are positive. Its
*allocation* is the maximum positive number of free allowances.

The yearly table is by far the largest input. A single hash aggregation reduces it to one row per
installation before any shuffle, and Spark prunes the measures that a job does not use.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from fluebook.functions.columns import parse_exprs
from fluebook.functions.labels import extract_year, sector, status
from fluebook.functions.numbers import (
    parse_decimal,
    positive_or_null,
    percent_change_if_positive,
    null_if_unreported,
)
from fluebook.operators.joins import splittable_join
from fluebook.scheme import (
    BASELINE_YEARS,
    CHANGE_YEARS,
    FIRST_YEAR,
    SCHEME_YEARS,
    TRAJECTORY_YEARS,
    YEAR,
)
from fluebook.sources.inputs import read_snapshot
from fluebook.sources.schemas import INSTALLATION_KEY

TONNES = f"tonnes_{YEAR}"
ALLOCATION = f"allocation_{YEAR}"

# Maps each text column in the register to its published name.
_REGISTER_TEXT_COLUMNS = {
    "installation_id": "installation_id",
    "registry_code": "country",
    "installation_name": "installation_name",
    "activity_type_code": "activity_code",
    "activity_type": "activity",
    "permit_identifier": "permit_id",
    "permit_revocation_date": "permit_revocation_date",
    "city": "city",
    "postal_code": "postal_code",
    "year_of_first_emissions": "year_first_emissions",
    "year_of_last_emissions": "year_last_emissions",
    "account_holder_name": "account_holder",
    "holder_lei": "holder_lei",
    "nace_actividad": "nace",
    "coord_source": "coord_source",
    "as_of": "as_of",
    "fuente_base": "source_base",
}

# Orders reports by year, then by tonnes. A struct key is equivalent but would force a sort-based aggregation.
_YEAR_TONNES_SORT_KEY = "year * 10000000000000000000BD + tonnes"

_LIFETIME_MEASURES = (
    "min(year) FILTER (WHERE tonnes > 0) AS first_year",
    "max(year) FILTER (WHERE tonnes > 0) AS last_year",
    f"max_by(tonnes, {_YEAR_TONNES_SORT_KEY}) FILTER (WHERE tonnes > 0) AS last_tonnes",
    "count_if(tonnes > 0) AS n_positive_reports",
    "max(year) FILTER (WHERE excluded) AS last_excluded_year",
    f"bool_or(excluded) FILTER (WHERE year = {YEAR}) AS excluded_{YEAR}",
)


def get_stationary_installations(register: DataFrame) -> DataFrame:
    """Return the register excluding aircraft and ships. Unparseable ``lat`` and ``lon`` values become null."""
    text_exprs = [
        f"{source} AS {name}" for source, name in _REGISTER_TEXT_COLUMNS.items()
    ]
    return register.filter("universo_estacionarias").select(
        *INSTALLATION_KEY,
        *parse_exprs(*text_exprs),
        parse_decimal("lat_ets_verified").alias("lat"),
        parse_decimal("lon_ets_verified").alias("lon"),
    )


def get_geocoded_sites(register: DataFrame) -> DataFrame:
    """Return stationary installations that have coordinates, adding ``sector``, ``closed`` and ``revoked_year``."""
    derived_columns = {
        "sector": sector("activity_code"),
        "closed": isnotnull("permit_revocation_date"),
        "revoked_year": extract_year("permit_revocation_date"),
    }
    return (
        get_stationary_installations(register)
        .filter("lat IS NOT NULL AND lon IS NOT NULL")
        .withColumns(derived_columns)
    )


def clean_reports(yearly: DataFrame, years: Collection[int] | None = None) -> DataFrame:
    """Normalize reports to ``year``, ``tonnes`` (null if unreported), positive ``allocation`` and ``excluded``."""
    if years is not None:
        yearly = yearly.filter(f"period_year IN ({', '.join(map(str, years))})")
    return yearly.select(
        *INSTALLATION_KEY,
        col("period_year").alias("year"),
        null_if_unreported("verified_emissions").alias("tonnes"),
        positive_or_null("allocation").alias("allocation"),
        "excluded",
    )


def build_site_profiles(
    register: DataFrame,
    yearly: DataFrame,
    years: Collection[int] | None = None,
    more: Iterable[Column] = (),
) -> DataFrame:
    """Join the register's geocoded sites to their aggregated reports. See :func:`with_reports`."""
    return with_reports(get_geocoded_sites(register), yearly, years, more)


def with_reports(
    sites: DataFrame,
    yearly: DataFrame,
    years: Collection[int] | None = None,
    more: Iterable[Column] = (),
    co_located: bool = False,
    may_be_skewed: bool = True,
) -> DataFrame:
    """Add ``tonnes_<year>`` and ``allocation_<year>`` to the sites, reading only the given ``years``.

    If ``years`` covers the baseline period and the current year, also add ``baseline`` (the mean of
    that period's positive reports) and the percent ``change`` from it. If ``years`` is None, all
    reports are read, which also adds ``status``, ``first_year``, ``last_year``, ``last_tonnes``,
    ``n_positive_reports``, ``last_excluded_year`` and the current year's exclusion flag.

    ``more`` holds additional per-installation aggregates over :func:`clean_reports`. Set ``co_located``
    if both tables are evenly bucketed by installation, to join them without a shuffle. Set
    ``may_be_skewed=False`` if the site keys are known not to be skewed, so the join reuses the
    aggregation's partitioning instead of shuffling the reports again.
    """
    is_lifetime = years is None
    measures = [
        f"max({amount}) FILTER (WHERE year = {year}) AS {amount}_{year}"
        for amount in ("tonnes", "allocation")
        for year in (TRAJECTORY_YEARS if is_lifetime else sorted(set(years)))
    ]
    derived_columns = {}
    if is_lifetime or set(CHANGE_YEARS) <= set(years):
        in_baseline_period = (
            f"year BETWEEN {BASELINE_YEARS[0]} AND {BASELINE_YEARS[-1]}"
        )
        measures.append(
            f"avg(tonnes) FILTER (WHERE tonnes > 0 AND {in_baseline_period}) AS baseline"
        )
        derived_columns["change"] = percent_change_if_positive(TONNES, "baseline")
    if is_lifetime:
        measures += _LIFETIME_MEASURES
        derived_columns["n_positive_reports"] = expr("coalesce(n_positive_reports, 0)")
        derived_columns["status"] = status("closed", TONNES, isnotnull("last_year"))

    per_installation = (
        clean_reports(yearly, years)
        .groupBy(INSTALLATION_KEY)
        .agg(*parse_exprs(*measures), *more)
    )
    join_fn = splittable_join if may_be_skewed and not co_located else type(sites).join
    return join_fn(sites, per_installation, INSTALLATION_KEY, "left").withColumns(
        derived_columns
    )


def build_histories(yearly: DataFrame, **measures: str) -> DataFrame:
    """Build a ``history`` array per installation, with the aggregated ``measures`` for each ``year`` in order.

    Reports are first grouped by ``era``, a block of years the same length as the scheme. Nearly all fall
    in the scheme's own era, so about one row per installation is shuffled and out-of-range years are still kept.
    """
    era_length = len(SCHEME_YEARS)
    fields_template = ", ".join(
        f"{sql} FILTER (WHERE slot = {{0}}) AS {name}" for name, sql in measures.items()
    )
    year_structs = ", ".join(
        f"struct(era + {slot} AS year, {fields_template.format(slot)})"
        for slot in range(era_length)
    )
    return (
        clean_reports(yearly)
        .withColumn("slot", expr(f"pmod(bigint(year) - {FIRST_YEAR}, {era_length})"))
        .withColumn("era", expr("year - slot"))
        .groupBy(*INSTALLATION_KEY, "era")
        .agg(expr(f"array({year_structs}) AS years"))
        .groupBy(INSTALLATION_KEY)
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(era, years))).years) AS history"
            )
        )
    )


def load_sites(
    spark: SparkSession, data_dir: str, years: Collection[int] | None = None
) -> DataFrame:
    """Read the snapshot in ``data_dir`` and build its site profiles."""
    return build_site_profiles(*read_snapshot(spark, data_dir), years)


def unpivot_years(years: Iterable[int], *names: str, **formulas: str) -> Column:
    """Unpivot a wide row into one row per ``year``.

    Each of ``names`` is read from the column ``<name>_<year>``. Each of ``formulas`` is a SQL template
    with ``{year}`` and ``{previous}`` placeholders for the year and the preceding year.
    """
    columns = {
        "year": "{year}",
        **{name: name + "_{year}" for name in names},
        **formulas,
    }
    fields_template = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    year_structs = ", ".join(
        f"struct({fields_template.format(year=year, previous=year - 1)})"
        for year in years
    )
    return expr(f"inline(array({year_structs}))")


def trajectory(years: Iterable[int] = TRAJECTORY_YEARS) -> Column:
    """Return a site's tonnes as an array in year order, with nulls for unreported years."""
    return expr(f"array({', '.join(f'tonnes_{year}' for year in years)})")
