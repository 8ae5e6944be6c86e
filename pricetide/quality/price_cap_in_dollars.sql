WITH coded AS (
    SELECT upper(trim(currency, ' ')) AS code, typed_price
    FROM ${screened_feed}
    WHERE verdict <> 'malformed' AND typed_price IS NOT NULL
),
usable AS (
    SELECT upper(trim(currency_code, ' ')) AS code, max(to_usd_rate) AS greatest_rate
    FROM fx_rates
    WHERE to_usd_rate > 0 AND isfinite(to_usd_rate)
    GROUP BY code
),
rated AS (
    SELECT
        code,
        coalesce(greatest_rate, if(code = 'USD', 1, NULL)) AS to_usd_rate,
        typed_price * to_usd_rate AS dollars,
        typed_price < 100000 AS under_local,
        if(to_usd_rate IS NULL, under_local, dollars < 100000) AS under_dollars
    FROM coded LEFT JOIN usable USING (code)
)
SELECT
    code AS currency_code, to_usd_rate,
    100000 * to_usd_rate AS local_cap_usd,
    count(*) AS row_count,
    count(*) FILTER (under_local) AS local_kept_rows,
    count(*) FILTER (under_dollars) AS dollar_kept_rows,
    avg(dollars) FILTER (under_local) AS local_kept_avg_usd,
    avg(dollars) FILTER (under_dollars) AS dollar_kept_avg_usd
FROM rated
GROUP BY code, to_usd_rate
