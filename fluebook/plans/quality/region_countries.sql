-- The country of each region, as the register spells it.
SELECT nuts_id AS nuts2, CASE cntr_code WHEN 'EL' THEN 'GR' WHEN 'UK' THEN 'GB' ELSE cntr_code END AS owner
FROM region_shapes
