"""Build the one-page report data for each saved selection, as one JSON document per selection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, isnull, sort_array, struct

from fluebook.functions.columns import aliased_columns
from fluebook.functions.numbers import percent
from fluebook.operators.joins import union_by_name
from fluebook.operators.lineage import materialize, materialize_as_table
from fluebook.plans.selections import answers
from fluebook.plans.selections.comparison import (
    get_comparison_pairs,
    compare_key_figures,
)
from fluebook.plans.selections.members import load_selections, members
from fluebook.plans.sites.profile import TONNES
from fluebook.sources.commits import atomic_publish
from fluebook.sources.documents import cells_sql
from fluebook.sources.inputs import read_input

BARS_PER_CHART = 10

_ID = "selection_id"


@dataclass(frozen=True)
class _Section:
    """A report section with a few rows per selection, identified and sorted by the ``key`` columns.

    A section without a key has exactly one row per selection.
    """

    rows: DataFrame
    key: tuple[str, ...] = ()

    def nested(self, name: str) -> DataFrame:
        entry = struct(*self.rows.drop(_ID).columns)
        if not self.key:
            return self.rows.select(_ID, entry.alias(name))
        nulls_last_keys = [
            sort_key for column in self.key for sort_key in (isnull(column), column)
        ]
        entries = sort_array(
            collect_list(struct(*nulls_last_keys, entry.alias("entry")))
        )["entry"]
        return self.rows.groupBy(_ID).agg(entries.alias(name))

    def cells(self, name: str) -> str:
        value_schema = self.rows.drop(_ID, *self.key).schema
        if not self.key:
            return cells_sql(name, f"array({name})", value_schema)
        return cells_sql(
            name,
            name,
            value_schema,
            " || ':' || ".join(f"nvl(string(entry.{k}), 'rest')" for k in self.key),
        )


def build_page_breakdowns(
    member_sites: DataFrame, n_bars: int = BARS_PER_CHART
) -> DataFrame:
    """Return the top ``n_bars`` bars per chart, aggregating the rest into one bar with null ``label`` and ``place``."""
    chart_key = [_ID, "dimension"]
    top_n_columns = {
        name: expr(f"if(place <= {n_bars}, {name}, null)")
        for name in ("place", "label")
    }
    bars = answers.compute_breakdowns(member_sites).withColumns(top_n_columns)
    bar_totals = bars.groupBy(*chart_key, *top_n_columns).agg(
        *aliased_columns({name: F.sum(name) for name in ("n_sites", TONNES)})
    )
    return bar_totals.withColumn(
        "share_pct", percent(TONNES, F.sum(TONNES).over(Window.partitionBy(chart_key)))
    )


def build_selection_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_bars: int = BARS_PER_CHART,
) -> DataFrame:
    """Publish a report for each saved selection and read the reports back as one row per value.

    Membership is resolved once and shared by all sections. Each document is written to ``reports/selection=<id>``.
    """
    columns = (
        *answers.KEY_METRIC_COLUMNS,
        *answers.TIMELINE_COLUMNS,
        "installation_name",
        "as_of",
    )
    selections, sites = load_selections(spark, data_dir, columns)
    sites = materialize(sites)
    stat_files = read_input(spark, data_dir, "stat_files")
    member_sites = materialize_as_table(members(selections, sites))
    metrics = materialize(
        answers.compute_key_metrics(selections, member_sites, sites, stat_files)
    )
    comparisons = compare_key_figures(
        get_comparison_pairs(selections), metrics, member_sites
    ).withColumnRenamed("b_selection_id", _ID)
    sections = {
        "selection_kpis": _Section(metrics),
        "compare_selections": _Section(comparisons, ("measure",)),
        "selection_extents": _Section(
            answers.compute_selection_extents(selections, member_sites)
        ),
        "selection_timelines": _Section(
            answers.compute_timelines(selections, member_sites), ("year",)
        ),
        "selection_breakdowns": _Section(
            build_page_breakdowns(member_sites, n_bars), ("dimension", "place")
        ),
        "selection_largest_sites": _Section(
            answers.get_top_members(member_sites), ("place",)
        ),
    }
    reports = _build_documents(selections, sites, sections)
    with atomic_publish(spark, out_dir) as publish_dir:
        writer = reports.withColumn("selection", col(_ID)).write.partitionBy(
            "selection"
        )
        writer.json(f"{publish_dir}/reports", ignoreNullFields=False)
    cell_exprs = ", ".join(section.cells(name) for name, section in sections.items())
    return spark.read.json(f"{publish_dir}/reports", reports.schema).selectExpr(
        _ID, f"inline(concat({cell_exprs}))"
    )


def _build_documents(
    selections: DataFrame, sites: DataFrame, sections: dict[str, _Section]
) -> DataFrame:
    section_rows = union_by_name(
        [
            section.nested(name)
            for name, section in {"filters": _Section(selections), **sections}.items()
        ]
    )
    section_aggs = {
        name: f"any_value({name}, true)" for name in section_rows.drop(_ID).columns
    }
    array_aggs = {
        name: f"nvl({section_aggs[name]}, array())"
        for name, section in sections.items()
        if section.key
    }
    return (
        section_rows.groupBy(_ID)
        .agg(*aliased_columns(section_aggs | array_aggs))
        .withColumn("as_of", sites.select(F.max("as_of")).scalar())
    )
