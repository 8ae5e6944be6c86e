WITH winners AS (
    SELECT DISTINCT ON (snapshot_date, country_code, sku) *, upper(trim(currency, ' ')) AS code
    FROM ${clean_updates}
    WHERE snapshot_date IS NOT NULL
    ORDER BY record_source DESC NULLS FIRST, delivered_at DESC, update_id DESC
)
SELECT
    snapshot_date,
    count(*) AS row_count,
    avg(effective_price_local * coalesce(to_usd_rate, if(code = 'USD', 1, NULL))) AS avg_price_usd
FROM winners
LEFT JOIN fx_rates ON code = upper(trim(currency_code, ' '))
GROUP BY snapshot_date
