"""Incrementally refresh a published extract, recomputing only the sites affected by the feeds."""

from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, struct

from fluebook.operators.joins import lookup_join, union_by_name
from fluebook.operators.lineage import (
    MaterializedTable,
    materialize,
    measure,
    resolve_output_dir,
)
from fluebook.plans.quality.checks import enforce_checks, reporting_failure
from fluebook.plans.sites.extract import build_extract_checks, build_extract_table
from fluebook.plans.sites.profile import TONNES, get_geocoded_sites, build_site_profiles
from fluebook.plans.updates.feeds import (
    NOT_REMOVED,
    NOT_WITHDRAWN,
    get_latest_filings,
    get_latest_updates,
    filter_valid_filings,
)
from fluebook.plans.updates.merges import StoredRegister, StoredReports
from fluebook.scheme import PREVIOUS_YEAR, YEAR
from fluebook.sources.inputs import SNAPSHOT_TABLES, input_fingerprint, read_inputs
from fluebook.sources.schemas import (
    INSTALLATION_KEY,
    REGISTER_COLUMNS,
    REPORT_KEY,
    YEARLY_COLUMNS,
)
from fluebook.sources.tables import AppendOnlyTable, KeyedTable

_FEEDS = ("register_updates", "report_filings")

# Extract columns compared between snapshots, mapped to their source profile columns.
_COMPARED_COLUMNS = {
    "account_holder": "account_holder",
    "activity_code": "activity_code",
    f"em_{PREVIOUS_YEAR}_t": f"tonnes_{PREVIOUS_YEAR}",
    f"em_{YEAR}_t": TONNES,
    "em_last_year": "last_year",
    "installation_name": "installation_name",
    "lat": "lat",
    "lon": "lon",
    "permit_revocation_date": "permit_revocation_date",
}


@dataclass(frozen=True)
class AffectedSites:
    """The installation IDs affected by the feeds, and the site profiles for those IDs before and after the merge."""

    ids: MaterializedTable
    before: DataFrame
    after: DataFrame


def compute_affected_sites(
    register: DataFrame, yearly: DataFrame, updates: DataFrame, filings: DataFrame
) -> AffectedSites:
    """Apply both feeds to only the affected register entries, using all yearly rows of those entries."""
    latest_updates = materialize(get_latest_updates(updates))
    latest_filings = materialize(get_latest_filings(filings))
    refiled_entries = lookup_join(
        register,
        latest_filings.select(INSTALLATION_KEY).distinct(),
        INSTALLATION_KEY,
        "left_semi",
    )
    affected_ids = measure(
        latest_updates.select("installation_id")
        .union(refiled_entries.select("installation_id"))
        .distinct()
    )

    old_entries = materialize(
        lookup_join(register, affected_ids, ["installation_id"], "left_semi")
    )
    unchanged_entries = old_entries.join(latest_updates, "installation_id", "left_anti")
    new_entries = unchanged_entries.unionByName(
        latest_updates.filter(NOT_REMOVED).select(REGISTER_COLUMNS)
    )

    affected_keys = (
        old_entries.select(INSTALLATION_KEY)
        .union(latest_updates.select(INSTALLATION_KEY))
        .distinct()
    )
    old_reports = lookup_join(yearly, affected_keys, INSTALLATION_KEY, "left_semi")
    unchanged_reports = lookup_join(
        old_reports, latest_filings.select(REPORT_KEY), REPORT_KEY, "left_anti"
    )
    new_reports = unchanged_reports.unionByName(
        latest_filings.filter(NOT_WITHDRAWN).select(YEARLY_COLUMNS)
    )
    return AffectedSites(
        affected_ids,
        build_site_profiles(old_entries, old_reports),
        build_site_profiles(new_entries, new_reports),
    )


def diff_profiles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the sites that were ``added``, ``dropped`` or ``changed`` between two sets of profiles."""
    old, new = (
        df.select(
            "installation_id", struct("status", *_COMPARED_COLUMNS.values()).alias(name)
        )
        for df, name in ((before, "old"), (after, "new"))
    )
    changed_fields_sql = ", ".join(
        f"if(old.{column} <=> new.{column}, null, '{name}')"
        for name, column in _COMPARED_COLUMNS.items()
    )
    compared = old.join(new, "installation_id", "full").selectExpr(
        "installation_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' ELSE 'changed' END AS change_kind",
        f"if(old IS NULL OR new IS NULL, array(), array_compact(array({changed_fields_sql}))) AS changed_fields",
        "old.status AS old_status",
        "new.status AS new_status",
        f"old.{TONNES} AS old_tonnes",
        f"new.{TONNES} AS new_tonnes",
        f"coalesce(new.{TONNES}, 0) - coalesce(old.{TONNES}, 0) AS delta_t",
    )
    return compared.filter("change_kind != 'changed' OR size(changed_fields) > 0")


class StoredExtract:
    """The extract table, along with the merged register and reports used to recompute its sites."""

    def __init__(
        self,
        path: str,
        register: DataFrame,
        yearly: DataFrame,
        snapshot_fingerprint: str | None = None,
    ):
        """Store the snapshot and its extract, or verify that the existing tables were initialized from this snapshot."""
        spark = register.sparkSession
        initial_extract = build_extract_table(build_site_profiles(register, yearly))
        self.table = KeyedTable(
            spark, f"{path}/extract", initial_extract.schema, ["installation_id"]
        )
        self._register = StoredRegister(spark, f"{path}/register")
        self._reports = StoredReports(spark, path)
        key_schema = register.select("installation_id", *INSTALLATION_KEY).schema
        self._touched = AppendOnlyTable(spark, f"{path}/touched", key_schema)
        self._register.table.start_from(register, snapshot_fingerprint)
        self._reports.table.start_from(yearly, snapshot_fingerprint)
        if self.table.is_new():
            self.table.start_from(initial_extract)

    def merge(
        self, updates: DataFrame, filings: DataFrame, delivery_id: str
    ) -> tuple[MaterializedTable, DataFrame]:
        """Merge both feeds and return the IDs of stale entries along with their recomputed extract rows.

        Includes entries from earlier deliveries that missed the extract due to an interrupted run or a failed check.
        """
        affected_keys = union_by_name(
            [
                updates.select("installation_id"),
                filter_valid_filings(filings).select(INSTALLATION_KEY),
            ]
        )
        self._touched.append(affected_keys.distinct(), delivery_id)
        self._register.apply(updates, delivery_id)
        self._reports.apply(filings, delivery_id)

        stale_keys = self._stale(delivery_id)
        refiled_entries = lookup_join(
            self._register.read(),
            stale_keys.select(INSTALLATION_KEY).distinct(),
            INSTALLATION_KEY,
        )
        stale_ids = measure(
            union_by_name([stale_keys, refiled_entries])
            .select("installation_id")
            .dropna()
            .distinct()
        )
        entries = materialize(self._register.table.read(stale_ids))
        reports = self._reports.table.read(
            measure(get_geocoded_sites(entries).select(INSTALLATION_KEY).distinct())
        )
        return stale_ids, materialize(
            build_extract_table(build_site_profiles(entries, reports))
        )

    def _stale(self, delivery_id: str) -> DataFrame:
        """Return the IDs and keys logged for this delivery and all those after the last one applied to the extract."""
        batches = self._touched.batches()
        pending = list(
            takewhile(lambda batch: not self.table.has(batch.label), reversed(batches))
        )
        return self._touched.read_batches(
            [
                batch
                for batch in batches
                if batch in pending or batch.label == delivery_id
            ]
        )


def refresh_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the extract from the snapshot if needed, then upsert or delete the sites affected by the feeds.

    Deliveries to the same ``out_dir`` accumulate, and may repeat or omit earlier rows. A changed snapshot
    raises ``InputError``. The refreshed rows are validated before writing. If a check fails, the failure is
    logged and the rows are returned without updating the stored extract.
    """
    register, yearly, updates, filings = read_inputs(
        spark, data_dir, *SNAPSHOT_TABLES, *_FEEDS
    )
    snapshot_fingerprint = input_fingerprint(spark, data_dir, *SNAPSHOT_TABLES)
    store = StoredExtract(
        resolve_output_dir(spark, out_dir), register, yearly, snapshot_fingerprint
    )
    delivery_id = input_fingerprint(spark, data_dir, *_FEEDS)
    if store.table.has(delivery_id):
        return store.table.read()

    stale_ids, recomputed_sites = store.merge(updates, filings, delivery_id)
    refreshed = lookup_join(
        store.table.read(), stale_ids, ["installation_id"], "left_anti"
    ).unionByName(recomputed_sites)
    ids_to_delete = stale_ids.frame.join(
        recomputed_sites, "installation_id", "left_anti"
    )
    with reporting_failure(spark):
        enforce_checks(build_extract_checks(refreshed))
        store.table.upsert(
            union_by_name([recomputed_sites, ids_to_delete]),
            delivery_id,
            deleted=isnull("lat"),
        )
    return refreshed


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List what changed for each site between the published snapshot and the refreshed one."""
    affected = compute_affected_sites(
        *read_inputs(spark, data_dir, *SNAPSHOT_TABLES, *_FEEDS)
    )
    return diff_profiles(affected.before, affected.after)
