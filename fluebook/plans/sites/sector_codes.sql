-- The activity codes of each sector.
SELECT sector, unnest(codes)::VARCHAR AS activity_type_code
FROM (VALUES
    ('Power & heat', [1, 20]),
    ('Refineries & coke', [2, 3, 21, 22]),
    ('Iron, steel & metals', [4, 5, 23, 24, 25, 26, 27, 28]),
    ('Cement & lime', [6, 29, 30]),
    ('Glass, ceramics & minerals', [7, 8, 31, 32, 33, 34]),
    ('Pulp & paper', [9, 35, 36]),
    ('Chemicals', [37, 38, 39, 40, 41, 42, 43, 44])
) AS listed(sector, codes)
