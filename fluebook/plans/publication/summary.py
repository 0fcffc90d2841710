"""Build the summary document, which holds all headline metrics so that none has to be entered manually."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from fluebook.functions.columns import aliased_columns
from fluebook.operators.concurrency import run_concurrently
from fluebook.operators.joins import has_hot_keys, lookup_join
from fluebook.operators.lineage import materialize, measure
from fluebook.plans.publication.notes import build_method_notes
from fluebook.plans.reports.allocation import allocation_totals, sector_allocations
from fluebook.plans.reports.breakdown import ReportSpec, compute_reports
from fluebook.plans.reports.change import (
    compute_overall_change,
    sector_changes,
    sector_group_change,
)
from fluebook.plans.reports.closures import (
    exit_reasons,
    sites_by_last_emitting_year,
    revocations_by_year,
)
from fluebook.plans.reports.concentration import (
    TOP_N_CUTOFFS,
    N_TOP_EMITTERS,
    compute_cumulative_curve,
    get_top_emitters,
    compute_top_n_shares_from_ranked,
)
from fluebook.plans.reports.totals import (
    leading_countries,
    sector_shares,
    sites_by_status,
    totals,
)
from fluebook.plans.reports.trend import report_sum_expressions, series, emissions_trend
from fluebook.plans.sites.figures import filter_emitters
from fluebook.plans.sites.profile import (
    ALLOCATION,
    TONNES,
    get_geocoded_sites,
    with_reports,
)
from fluebook.scheme import PREVIOUS_YEAR, YEAR
from fluebook.sources.commits import atomic_publish
from fluebook.sources.documents import (
    as_list,
    as_object,
    assemble_document,
    cells_sql,
    read_long_document,
    write_long_document,
)
from fluebook.sources.inputs import read_snapshot
from fluebook.sources.schemas import INSTALLATION_KEY

# Small emitters could opt out after this year, which looks like a spike in closures but is not one.
OPT_OUT_YEAR = 2020

# The only section whose size grows with the register.
_CURVE_SECTION = "lorenz_curve"

_PROFILE_COLUMNS = (
    *INSTALLATION_KEY,
    *(
        "installation_id",
        "installation_name",
        "account_holder",
        "country",
        "city",
        "lat",
        "lon",
        "as_of",
    ),
    *(
        "sector",
        "status",
        "closed",
        "revoked_year",
        "last_year",
        "last_tonnes",
        "last_excluded_year",
    ),
    *(TONNES, f"tonnes_{PREVIOUS_YEAR}", ALLOCATION, "baseline", "change"),
)

# Columns required for the rankings, the Lorenz curve and the median change. Only emitters have a change value.
_EMITTER_COLUMNS = (
    *(
        "installation_id",
        "installation_name",
        "account_holder",
        "country",
        "city",
        "sector",
        "lat",
        "lon",
    ),
    *(TONNES, "baseline", "change"),
)


@dataclass(frozen=True)
class _Section:
    """A bounded-size report: a list sorted by ``leading`` and then ``key``, or a single row if there is no key."""

    rows: DataFrame
    key: str | None = None
    leading: Column | None = None

    def nested(self) -> DataFrame:
        if self.key is None:
            return as_object(self.rows)
        return as_list(
            self.rows, [self.key] if self.leading is None else [self.leading, self.key]
        )

    def cells(self, name: str, entries_sql: str) -> str:
        fields = [field for field in self.rows.schema if field.name != self.key]
        return cells_sql(
            name, entries_sql, fields, f"string(entry.{self.key})" if self.key else "''"
        )


def build_summary_profiles(register: DataFrame, yearly_reports: DataFrame) -> DataFrame:
    """Build site profiles that include the yearly report aggregates required by the summary."""
    is_skewed = has_hot_keys(register, INSTALLATION_KEY)
    return with_reports(
        get_geocoded_sites(register),
        yearly_reports,
        more=aliased_columns(report_sum_expressions()),
        may_be_skewed=is_skewed,
    )


def write_summary(sites: DataFrame, path: str) -> DataFrame:
    """Write the summary document and read it back as one row per metric value.

    ``sites`` is the materialized output of :func:`build_summary_profiles`.
    """
    sections, curve = _build_sections(sites)
    document = assemble_document(
        {name: section.nested() for name, section in sections.items()}
    )
    write_long_document(
        document.withColumn("notes", build_method_notes()),
        _CURVE_SECTION,
        curve,
        "rank",
        path,
    )

    header, curve_points = read_long_document(
        sites.sparkSession, path, document.schema, curve.schema
    )
    cell_exprs = [
        section.cells(name, name if section.key else f"array({name})")
        for name, section in sections.items()
    ]
    curve_cells_sql = _Section(curve, "rank").cells(_CURVE_SECTION, "array(struct(*))")
    return header.selectExpr(f"inline(concat({', '.join(cell_exprs)}))").union(
        curve_points.selectExpr(f"inline({curve_cells_sql})")
    )


def build_summary_document(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the summary document, computing all sections from a single read of the inputs."""
    sites = materialize(
        build_summary_profiles(*read_snapshot(spark, data_dir)).select(
            *_PROFILE_COLUMNS, *report_sum_expressions()
        )
    )
    with atomic_publish(spark, out_dir) as publish_dir:
        return write_summary(sites, f"{publish_dir}/summary")


def _build_sections(sites: DataFrame) -> tuple[dict[str, _Section], DataFrame]:
    """Return the bounded-size sections and the Lorenz curve."""
    section_specs = {
        "source": (ReportSpec({"extract_as_of": "max(as_of)"}),),
        "headline_totals": (totals(),),
        "sector_breakdown": (sector_shares(), "sector", desc(f"mt_{YEAR}")),
        "top_countries": (leading_countries(), "country", desc(f"mt_{YEAR}")),
        "closures_by_year": (revocations_by_year(), "year"),
        "last_year_histogram": (sites_by_last_emitting_year(), "year"),
        "exit_cohorts": (exit_reasons(range(OPT_OUT_YEAR, OPT_OUT_YEAR + 1)), "year"),
        "status_counts": (sites_by_status(), "status", desc("n")),
        "allocation_summary": (allocation_totals(),),
        "allocation_by_sector": (sector_allocations(), "sector", desc("em_mt")),
        "long_run_trend": (emissions_trend(),),
        "hard_to_abate_core": (sector_group_change(),),
        "change_by_sector": (sector_changes(), "sector", asc("delta_mt")),
    }
    emitters = materialize(filter_emitters(sites).select(*_EMITTER_COLUMNS))
    reports, overall_change, curve, top_emitters, installation_sums = run_concurrently(
        sites.sparkSession,
        lambda: compute_reports(
            sites, {name: spec for name, (spec, *_) in section_specs.items()}
        ),
        lambda: compute_overall_change(emitters),
        lambda: compute_cumulative_curve(emitters),
        lambda: materialize(
            get_top_emitters(
                emitters, max(N_TOP_EMITTERS, *TOP_N_CUTOFFS), more=[TONNES]
            )
        ),
        lambda: _deduplicate_installation_sums(sites),
    )
    sections = {
        **{
            name: _Section(reports[name], *sort_keys)
            for name, (_, *sort_keys) in section_specs.items()
        },
        "change_summary": _Section(overall_change),
        "yearly_series": _Section(series(installation_sums), "year"),
        "concentration_shares": _Section(
            compute_top_n_shares_from_ranked(top_emitters, emitters), "top_n"
        ),
        "top_emitters": _Section(
            top_emitters.filter(col("rank") <= N_TOP_EMITTERS).drop(TONNES), "rank"
        ),
    }
    return sections, curve


def _deduplicate_installation_sums(sites: DataFrame) -> DataFrame:
    """Return one row of report sums per installation key. Only the sums of duplicate keys are shuffled."""
    sums = sites.select(*INSTALLATION_KEY, *report_sum_expressions())
    duplicate_keys = measure(
        sites.groupBy(INSTALLATION_KEY).count().filter("count > 1").drop("count")
    )
    if not duplicate_keys.n_rows:
        return sums
    duplicate_rows = lookup_join(sums, duplicate_keys, INSTALLATION_KEY, "left_semi")
    return lookup_join(sums, duplicate_keys, INSTALLATION_KEY, "left_anti").unionByName(
        duplicate_rows.distinct()
    )
