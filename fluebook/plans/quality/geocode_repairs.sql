-- The repairs that bring a misplaced site back into its country.
-- Uses: located_sites, region_countries, repaired_regions
SELECT installation_id, country, repair, repaired.lat, repaired.lon, repaired.nuts2
FROM located_sites AS given
JOIN repaired_regions AS repaired USING (installation_id)
SEMI JOIN region_countries AS after ON after.nuts2 = repaired.nuts2 AND after.owner = country
ANTI JOIN region_countries AS before ON before.nuts2 = given.nuts2 AND before.owner = country
