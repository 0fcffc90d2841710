"""Tests for the business rules, using cases small enough to verify by hand."""

import pytest

from fluebook.plans.history.anomalies import find_outliers, find_reporting_gaps
from fluebook.plans.history.site_years import (
    compute_theil_sen_trends,
    compute_running_balances,
)
from fluebook.plans.holders.identities import resolve_operator_identities
from fluebook.plans.holders.portfolios import compute_phaseout_exposure
from fluebook.plans.nearby.lineages import build_successor_chains
from fluebook.plans.nearby.neighbours import aggregate_neighbourhoods
from fluebook.plans.quality.audits import count_rounded_to_zero
from fluebook.plans.quality.geocodes import suggest_geocode_repairs
from fluebook.plans.regions.assignment import region_assignment
from fluebook.plans.regions.statistics import parse_national_inventory
from fluebook.plans.reports.allocation import allocation_totals, project_allocation
from fluebook.plans.reports.change import compute_overall_change
from fluebook.plans.reports.closures import exit_reasons
from fluebook.plans.reports.concentration import (
    compute_cumulative_curve,
    compute_top_n_shares,
)
from fluebook.plans.sites.classes import with_rank
from fluebook.plans.sites.map_layer import map_layer
from fluebook.plans.sites.profile import build_site_profiles
from fluebook.plans.sites.site_table import point_features, site_table
from tests.building import (
    installation,
    region,
    report,
    reports,
    square,
    jsonstat_file,
    table,
)
from tests.comparing import collect_by_key

ID = "installation_id"


@pytest.fixture
def profiles(spark):
    """Return a factory that builds site profiles from yearly rows. Unspecified installations default to power plants."""

    def build_profiles(yearly, *entries):
        ids = {
            f"{row['registry_code']}_{row['installation_identifier']}" for row in yearly
        }
        entries_by_id = {site_id: installation(site_id) for site_id in ids} | {
            entry[ID]: entry for entry in entries
        }
        installations = table(spark, "installations", list(entries_by_id.values()))
        return build_site_profiles(
            installations, table(spark, "installation_years", yearly)
        )

    return build_profiles


def current_year_reports(*emissions):
    """Return one 2025 report per emissions value, for sites AA_1, AA_2 and so on."""
    return [
        report(f"AA_{number}", 2025, tonnes)
        for number, tonnes in enumerate(emissions, start=1)
    ]


def test_reports_join_on_registry_and_identifier_not_installation_id(profiles):
    nonstandard_id_site = {**installation("DE_1"), ID: "DE-1"}
    sites = profiles(
        [report("DE_1", 2025, 100), report("PL_1", 2025, 7)], nonstandard_id_site
    )
    assert collect_by_key(sites, ID, "tonnes_2025") == {
        "DE_1": 100,
        "DE-1": 100,
        "PL_1": 7,
    }


def test_sites_include_only_stationary_installations_with_numeric_coordinates(profiles):
    entries = [
        installation(f"AA_{number}", lat=lat)
        for number, lat in enumerate(("1,5", "NaN", None, 950))
    ]
    entries += [
        installation(f"BB_{n}", universo_estacionarias=flag)
        for n, flag in enumerate((False, None))
    ]
    assert collect_by_key(profiles([], *entries), ID, "lat") == {"AA_3": 950.0}


def test_baseline_skips_years_without_emissions(profiles):
    site = profiles(reports("AA_1", {2021: 100, 2022: 0, 2023: -1, 2025: 80})).first()
    assert (site.baseline, site.change, site.n_positive_reports) == (100.0, -20.0, 2)


def test_duplicate_reports_resolve_to_max_but_all_count_toward_baseline(profiles):
    emissions = [
        (2021, 10),
        (2021, 10),
        (2022, 40),
        (2025, 2**62),
        (2025, 2**62 + 1),
        (2025, 5),
    ]
    site = profiles(
        [report("AA_1", year, tonnes) for year, tonnes in emissions]
    ).first()
    assert (site.baseline, site.tonnes_2025, site.last_tonnes) == (
        20.0,
        2**62 + 1,
        2**62 + 1,
    )


def test_site_with_zero_current_emissions_is_stopped_with_null_change(profiles):
    site = site_table(profiles(reports("AA_1", {2023: 50, 2025: 0}))).first()
    assert (site.status, site.last_year, site.mt_last, site.y2025) == (
        "stopped",
        2023,
        0.00005,
        0.0,
    )
    assert (site.chg, site.rank, site.nuts2) == (None, None, None)


def test_any_revocation_date_closes_site_but_preserves_rank(profiles):
    revocation_dates = {"AA_1": "2025-06-30", "AA_2": "n/a"}
    entries = [
        installation(site_id, permit_revocation_date=date)
        for site_id, date in revocation_dates.items()
    ]
    assert collect_by_key(
        with_rank(profiles(current_year_reports(50, 50, 60, -1), *entries)),
        ID,
        "status",
        "revoked_year",
        "rank",
    ) == {
        "AA_1": ("closed", 2025, 2),
        "AA_2": ("closed", None, 3),
        "AA_3": ("reporting", None, 1),
        "AA_4": ("never", None, None),
    }


def test_small_emitter_is_classified_before_rounding(profiles):
    assert collect_by_key(
        map_layer(profiles(current_year_reports(400, 0))),
        ID,
        "mt_last",
        "sector",
        "status",
        "emitter_rank",
    ) == {
        "AA_1": (0.0, "Power & heat (combustion)", "Reporting in 2025", "Top 20"),
        "AA_2": (0.0, "No reported emissions", "Never reported", "No 2025 emissions"),
    }


def test_map_points_scale_by_area_and_clamp_change(profiles):
    sites = profiles(
        [*current_year_reports(400, 100, 900), report("AA_1", 2022, 1)],
        installation("AA_3", lon=0.000001),
    )
    assert collect_by_key(point_features(site_table(sites)), "id", "r", "chg") == {
        "AA_1": (1.0, 50.0),
        "AA_2": (0.5, -999.0),
    }


def test_concentration_counts_only_positive_emissions(profiles):
    sites = profiles(current_year_reports(30, 60, 10, -5))
    assert collect_by_key(
        compute_top_n_shares(sites, [1, 20]), "top_n", "share_pct"
    ) == {1: 60.0, 20: 100.0}
    curve = collect_by_key(
        compute_cumulative_curve(sites), "pct_installations", "pct_co2"
    )
    assert curve == {33.33: 60.0, 66.67: 90.0, 100.0: 100.0}


def test_change_thresholds_are_inclusive(profiles):
    baselines = [report(f"AA_{number}", 2022, 100) for number in range(1, 6)]
    assert tuple(
        compute_overall_change(
            profiles(current_year_reports(80, 90, 100, 110, 0) + baselines)
        ).first()
    ) == (4, -5.0, -5.0, 50.0, 25.0)


def test_exit_reasons_are_mutually_exclusive(profiles):
    yearly = [report(f"AA_{number}", 2020, 5, excluded=True) for number in (1, 2, 3)]
    yearly += [
        report("AA_1", 2021, -1, excluded=True),
        report("AA_2", 2023, -1, excluded=True),
    ]
    cohorts = exit_reasons(range(2019, 2021)).of(
        profiles(yearly, installation("AA_1", permit_revocation_date=""))
    )
    assert [tuple(row) for row in cohorts.collect()] == [
        (2019, 0, 0, 0, 0),
        (2020, 3, 1, 1, 1),
    ]


def test_surplus_requires_emissions_and_strictly_larger_allocation(profiles):
    cases = [(11, 10), (10, 10), (5, 0), (0, 10)]
    yearly = [
        report(f"AA_{n}", 2025, tonnes, allocation=allowances)
        for n, (allowances, tonnes) in enumerate(cases)
    ]
    assert tuple(allocation_totals().of(profiles(yearly)).first()) == (0.0, 3, 1)


def test_phaseout_applies_only_to_covered_sectors(profiles):
    yearly = [
        report("AA_1", 2025, 715, allocation=1000),
        report("AA_2", 2025, 0, allocation=200),
    ]
    cement_plant = installation(
        "AA_1", account_holder_name="H", activity_type_code="29"
    )
    sites = profiles(
        yearly, cement_plant, installation("AA_2", account_holder_name="H")
    )
    projection = collect_by_key(
        project_allocation(sites, []).groupBy("year").sum("projected_t"),
        "year",
        "sum(projected_t)",
    )
    assert (projection[2026], projection[2030], projection[2034]) == pytest.approx(
        (1175, 715, 200)
    )
    assert collect_by_key(
        compute_phaseout_exposure(sites), "holder", "first_short_year"
    ) == {"H": 2031}


def test_region_assignment_excludes_holes_and_borders_and_falls_back_to_nearest_within_5km(
    spark, profiles
):
    shapes = [
        region("AA11", [square(0, 0, 4, 4), square(1, 1, 2, 2)]),
        region("AA12", [square(4, 0, 8, 4)], [square(9, 9, 10, 10)]),
    ]
    expected_by_point = {
        (3, 3): ("AA11", "inside"),
        (9.5, 9.5): ("AA12", "inside"),
        (1.5, 1.5): (None, "inside"),
        (4, 2): ("AA11", "nearest_5km"),
        (-0.04, 3): ("AA11", "nearest_5km"),
        (-0.06, 3): (None, "inside"),
    }
    sites = profiles(
        [],
        *[
            installation(f"AA_{number}", *point)
            for number, point in enumerate(expected_by_point)
        ],
    )
    actual = collect_by_key(
        region_assignment(sites, table(spark, "region_shapes", shapes)),
        "id",
        "nuts2",
        "nuts2_method",
    )
    assert actual == {
        f"AA_{number}": expected
        for number, expected in enumerate(expected_by_point.values())
    }


def test_geocode_repair_is_suggested_only_for_sites_outside_their_country(
    spark, profiles
):
    points = [(1, 3), (6, 1), (1, -3), (50, 50)]
    sites = profiles(
        [],
        *[installation(f"GR_{number}", *point) for number, point in enumerate(points)],
    )
    repairs = suggest_geocode_repairs(
        sites, table(spark, "region_shapes", [region("EL11", [square(0, 0, 4, 8)])])
    )
    assert collect_by_key(repairs, ID, "repair", "lon", "lat") == {
        "GR_1": ("swap", 1, 6),
        "GR_2": ("negate_lat", 1, 3),
    }


def test_kilotonne_precision_rounds_emissions_below_500_tonnes_to_zero(profiles):
    losses = collect_by_key(
        count_rounded_to_zero(profiles(current_year_reports(1, 499, 500, 0))),
        "places",
        "n_emitting",
        "n_erased",
        "erased_t",
    )
    assert (losses[3], losses[6]) == ((3, 2, 500), (3, 0, 0))


def test_inventory_country_codes_are_mapped_to_registry_codes(spark):
    inventory = jsonstat_file(
        "ghg_2023.json", {"EL": 1.0, "GR": 9.0, "UK": 2.0, "DE": None, "ALL_2020": 3.0}
    )
    actual = collect_by_key(
        parse_national_inventory(table(spark, "stat_files", [inventory])),
        "country",
        "inventory_mt",
    )
    assert actual == {"GR": 1.0, "GB": 2.0, "DE": None}


def test_largest_neighbour_excludes_site_itself(profiles):
    points = [(179.95, 0), (179.95, 0), (-179.95, 0), (-179.95, 0.22), (-179.95, 0.45)]
    sites = profiles(
        current_year_reports(90, 80, 70, -3, 1),
        *[installation(f"AA_{n}", *point) for n, point in enumerate(points, 1)],
    )
    assert collect_by_key(
        aggregate_neighbourhoods(sites),
        ID,
        "n_neighbours",
        "n_emitting",
        "neighbour_tonnes",
        "largest_neighbour",
    ) == {
        "AA_1": (2, 2, 150, "AA_2"),
        "AA_2": (2, 2, 160, "AA_1"),
        "AA_3": (3, 2, 167, "AA_1"),
        "AA_4": (1, 1, 70, "AA_3"),
        "AA_5": (0, 0, 0, None),
    }


def test_shared_names_and_leis_resolve_transitively_to_one_identity(profiles):
    holders = [
        ("Acme  É", None),
        (" ACME E", "L1"),
        ("Borg", " L1"),
        (None, "L1"),
        (" ", ""),
        ("", None),
    ]
    entries = [
        installation(f"AA_{number}", account_holder_name=name, holder_lei=lei)
        for number, (name, lei) in enumerate(holders)
    ]
    actual = collect_by_key(
        resolve_operator_identities(profiles([], *entries)),
        ID,
        "identity_id",
        "n_sites",
        "n_spellings",
    )
    assert actual == {
        **{f"AA_{n}": ("AA_0", 4, 3) for n in range(4)},
        "AA_4": ("AA_4", 1, 1),
        "AA_5": ("AA_5", 1, 1),
    }


def test_successor_chain_traverses_only_closed_sites(profiles):
    yearly = [report(f"AA_{year}", year, 5) for year in range(2020, 2024)]
    closed_sites = [
        installation(f"AA_{year}", permit_revocation_date="")
        for year in (2020, 2021, 2023)
    ]
    assert collect_by_key(
        build_successor_chains(profiles(yearly, *closed_sites)),
        ID,
        "successor_id",
        "final_id",
        "final_status",
        "hops",
    ) == {
        "AA_2020": ("AA_2021", "AA_2022", "stopped", 2),
        "AA_2021": ("AA_2022", "AA_2022", "stopped", 1),
        "AA_2023": (None, "AA_2023", "closed", 0),
    }


def test_single_unit_error_is_flagged_as_outlier_and_does_not_affect_trend(
    spark, profiles
):
    yearly = reports(
        "AA_1",
        {2019: 100, 2020: 110, 2021: 120_000, 2022: 130, 2023: 140, 2024: 150, 2025: 0},
    )
    sites = profiles(yearly)
    assert collect_by_key(
        compute_theil_sen_trends(sites), ID, "n_years", "median_t", "slope_t_per_year"
    ) == {"AA_1": (6, 135.0, 10.0)}
    assert collect_by_key(
        find_outliers(sites, table(spark, "installation_years", yearly)),
        "year",
        "direction",
    ) == {2021: "high"}


def test_reporting_gap_can_span_years_outside_scheme(spark, profiles):
    yearly = [
        *reports("AA_1", {1950: 7, 2024: 8, 2025: 9, 2026: 0}),
        report("AA_1", 2006, 0, excluded=True),
    ]
    gaps = find_reporting_gaps(
        profiles(yearly), table(spark, "installation_years", yearly)
    ).collect()
    assert [tuple(row) for row in gaps] == [("AA_1", 1951, 2023, 1, True, 7, 8)]


def test_running_balance_peak_uses_earliest_year_on_tie(profiles):
    yearly = [
        report("AA_1", 2014, 10, allocation=30),
        report("AA_1", 2016, 25),
        report("AA_1", 2017, -9, allocation=2),
    ]
    assert tuple(compute_running_balances(profiles(yearly)).first()) == (
        "AA_1",
        32,
        35,
        -3,
        20,
        2014,
        2016,
        1,
    )
