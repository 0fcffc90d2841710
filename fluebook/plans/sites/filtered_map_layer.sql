-- The sites of the map's default view.
-- Uses: map_layer
SELECT installation_id, account_holder, country, sector, emitter_rank, status, mt_2025
FROM map_layer
WHERE sector IN ('Power & heat (combustion)', 'Cement & lime', 'Chemicals')
    AND emitter_rank IN ('Top 100', 'Top 500', 'Other emitter 2025')
    AND status = 'Reporting in 2025'
    AND mt_2025 BETWEEN 5e-2 AND 5
