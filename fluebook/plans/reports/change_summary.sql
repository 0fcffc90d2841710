-- How the sites compare with their own baselines.
-- Uses: sites
SELECT count(*) AS installations,
    round(1e2 * (sum(tonnes) - sum(baseline)) / sum(baseline) * 1e1) / 1e1 AS aggregate_pct,
    round(quantile_cont(change, 0.5) * 1e1) / 1e1 AS median_pct,
    round(1e2 * count_if(change <= -10) / nullif(count(*), 0) * 1e1) / 1e1 AS pct_down_10,
    round(1e2 * count_if(change >= 10) / nullif(count(*), 0) * 1e1) / 1e1 AS pct_up_10
FROM sites
WHERE change IS NOT NULL
