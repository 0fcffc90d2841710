-- The 26 columns of the extract.
-- Uses: sites
SELECT installation_id, country, installation_name,
    activity_type_code AS activity_code, activity_type AS activity, nace_actividad AS nace,
    permit_identifier AS permit_id, permit_revocation_date, city, postal_code,
    year_of_first_emissions AS year_first_emissions, year_of_last_emissions AS year_last_emissions,
    holder AS account_holder, holder_lei, lat, lon, coord_source,
    tonnes_2024::DOUBLE AS em_2024_t, tonnes::DOUBLE AS em_2025_t,
    last_year AS em_last_year, last_tonnes::DOUBLE AS em_last_value_t, n_positive AS n_years_with_emissions,
    baseline AS em_base_2021_23_t, change AS change_vs_2021_23_pct, fuente_base AS source_base, as_of
FROM sites
