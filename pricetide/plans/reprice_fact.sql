WITH fresh AS (
    SELECT upper(trim(currency_code, ' ')) AS currency_code, max(to_usd_rate) AS to_usd_rate
    FROM ${refresh_exchange_rates}
    GROUP BY 1
),
rated AS (
    SELECT *, coalesce(to_usd_rate, if(currency_code = 'USD', 1, NULL)) AS rate
    FROM (SELECT *, upper(trim(currency, ' ')) AS currency_code FROM ${stage_prices})
    LEFT JOIN fresh USING (currency_code)
)
SELECT
    country_code, currency_code,
    count(*) AS row_count,
    sum(effective_price_usd) AS old_total_usd,
    sum(effective_price_local * rate) AS new_total_usd,
    sum(price_local * rate - effective_price_local * rate) AS new_discount_usd
FROM rated
GROUP BY ALL
