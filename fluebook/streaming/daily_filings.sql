-- Filing activity per registry and UTC day.
SELECT registry_code, make_timestamp(epoch_us(filed_at))::DATE AS filed_on, count(*) AS n_filings,
    count(DISTINCT installation_identifier) AS n_installations, count(*) FILTER (withdrawn) AS n_withdrawn,
    count(*) FILTER (delay > 86400) AS n_late, floor(max(delay))::BIGINT AS max_delay_s
FROM (SELECT DISTINCT *, (epoch_us(received_at) - epoch_us(filed_at)) / 1e6 AS delay FROM report_filings)
GROUP BY ALL
