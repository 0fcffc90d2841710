"""Map each job to its reference SQL query."""

import pyarrow as pa

from fluebook.sql import load_sql
from tests.comparing import run_sql

# A query has the same name as its job unless overridden here.
_JOB_SQL_NAMES = {
    "build_context_document": "context_entries",
    "build_extract": "site_extract",
    "build_map_layer": "map_layer",
    "build_map_tiles": "tile_index",
    "build_point_features": "point_features",
    "build_provisional_year": "provisional_figures",
    "build_region_assignment": "region_assignment",
    "build_selection_reports": "selection_report_figures",
    "build_site_table": "site_table",
    "build_snapshot_tables": "snapshot_contents",
    "build_source_notes": "source_list",
    "build_summary_document": "summary_figures",
    "check_report_files": "report_file_checks",
    "classify_sites": "site_classes",
    "compare_breakdowns": "compared_breakdowns",
    "compare_selections": "compared_figures",
    "export_selections": "selection_exports",
    "filter_map_layer": "filtered_map_layer",
    "ingest_report_files": "report_file_lines",
    "load_indicators": "indicators",
    "load_region_shapes": "region_measures",
    "merge_register_updates": "merged_register",
    "merge_report_filings": "merged_reports",
    "rebuild_all": "reconciliation",
    "refresh_extract": "refreshed_extract",
    "search_catalog": "search_results",
    "select_sites": "selection_members",
    "site_year_table": "yearly_standings",
    "stream_current_reports": "live_reports",
    "stream_daily_filings": "daily_filings",
    "stream_filings_after_revocation": "filings_after_revocation",
    "stream_region_assignment": "region_moves",
    "stream_revision_alerts": "revision_alerts",
    "stream_screen_filings": "screened_filings",
    "stream_sector_totals": "refiled_sector_totals",
}


def get_reference_sql(job_name: str) -> str:
    """Return the reference SQL that defines a job's expected result."""
    return load_sql(_JOB_SQL_NAMES.get(job_name, job_name))


def compute_expected_result(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL on the inputs in ``data_dir`` and return the result."""
    return run_sql(get_reference_sql(job_name), data_dir)
