"""Aggregate-only reports, declared as specs so that several can share a scan of the sites."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, grouping, when

from fluebook.functions.columns import aliased_columns
from fluebook.operators.joins import union_by_name
from fluebook.operators.lineage import materialize


@dataclass(frozen=True)
class ReportSpec:
    """A report's aggregates, optional low-cardinality grouping column (``by``) and post-processing step."""

    figures: Mapping[str, Column | str]
    by: str | None = None
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    def of(self, sites: DataFrame) -> DataFrame:
        """Compute this report for the given sites."""
        return self.finish(
            sites.groupBy([self.by] if self.by else []).agg(
                *aliased_columns(self.figures)
            )
        )


def compute_reports(
    sites: DataFrame, reports: Mapping[str, ReportSpec]
) -> dict[str, DataFrame]:
    """Compute several reports, keyed by name, from one global aggregation and one over grouping sets."""

    def build_agg_exprs(is_grouped: bool) -> list[Column]:
        specs = {
            name: report
            for name, report in reports.items()
            if bool(report.by) == is_grouped
        }
        return aliased_columns(
            {
                f"{name}_{metric}": expr
                for name, spec in specs.items()
                for metric, expr in spec.figures.items()
            }
        )

    group_columns = list(
        dict.fromkeys(report.by for report in reports.values() if report.by)
    )
    grouping_label = coalesce(
        *[when(grouping(column) == 0, column) for column in group_columns]
    ).alias("by")
    grouped = sites.groupingSets(
        [[column] for column in group_columns], *group_columns
    ).agg(grouping_label, *build_agg_exprs(True))
    aggregated = materialize(
        union_by_name([sites.agg(*build_agg_exprs(False)), grouped])
    ).coalesce(1)

    def extract_report(name: str, report: ReportSpec) -> DataFrame:
        metric_columns = aliased_columns(
            {metric: f"{name}_{metric}" for metric in report.figures}
        )
        return report.finish(
            aggregated.filter(col("by").eqNullSafe(report.by)).select(
                *filter(None, [report.by]), *metric_columns
            )
        )

    return {name: extract_report(name, report) for name, report in reports.items()}
