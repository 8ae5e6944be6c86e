SELECT
    country_code, currency,
    count(*) AS row_count,
    min(snapshot_date) AS first_date,
    max(snapshot_date) AS last_date
FROM ${stage_prices}
GROUP BY ALL
