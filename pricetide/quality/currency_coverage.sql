WITH used AS (
    SELECT
        upper(trim(currency, ' ')) AS currency_code,
        count(*) AS observation_count,
        count(DISTINCT currency) AS spelling_count,
        count(DISTINCT country_code) AS country_count
    FROM ${dedup_observations}
    GROUP BY ALL
)
SELECT
    used.*,
    count(rates.currency_code) AS matching_rates,
    CASE
        WHEN matching_rates > 1 THEN 'ambiguous'
        WHEN max(to_usd_rate) = 0 THEN 'zero_rate'
        WHEN count(to_usd_rate) = 1 THEN 'rated'
        WHEN used.currency_code = 'USD' THEN 'usd_fallback'
        ELSE 'no_rate'
    END AS status
FROM used
LEFT JOIN fx_rates AS rates ON used.currency_code = upper(trim(rates.currency_code, ' '))
GROUP BY 1, 2, 3, 4
