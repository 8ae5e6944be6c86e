WITH markets AS (
    SELECT country_code, count(*) AS row_count, avg(effective_price_usd) AS avg_price_usd
    FROM ${price_report}
    WHERE country_code IS NOT NULL
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY avg_price_usd DESC NULLS LAST, country_code)::INT AS price_rank,
    *
FROM markets
