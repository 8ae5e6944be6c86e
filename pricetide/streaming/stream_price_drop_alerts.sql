WITH baselines AS (
    SELECT
        country_code, sku, currency_code,
        max(snapshot_date) AS baseline_date,
        arg_max(price, snapshot_date) AS baseline_price
    FROM ${priced_rows}
    GROUP BY ALL
)
SELECT
    update_id, country_code, sku, currency_code, snapshot_date,
    effective_price_local AS new_price, baseline_date, baseline_price
FROM (SELECT *, upper(trim(currency, ' ')) AS currency_code FROM ${clean_updates})
JOIN baselines USING (country_code, sku, currency_code)
WHERE snapshot_date > baseline_date AND new_price > 0 AND 5 * new_price <= 4 * baseline_price
