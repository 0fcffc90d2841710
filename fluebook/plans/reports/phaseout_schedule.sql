-- The share of free allocation that the law leaves in each year.
SELECT unnest(range(2026, 2035))::INTEGER AS year,
    unnest([0.975, 0.95, 0.90, 0.775, 0.515, 0.39, 0.265, 0.14, 0.0]) AS remaining
