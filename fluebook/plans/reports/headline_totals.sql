-- Sites, emitters and their megatonnes.
-- Uses: sites
SELECT count(*) AS installations, count(last_year) AS with_any_reported_emission, count(rank) AS emitting_2025,
    round(sum(tonnes) / 1e6 * 1e1) / 1e1 AS mt_2025
FROM sites
