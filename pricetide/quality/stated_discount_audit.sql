WITH gaps AS (
    SELECT
        *,
        100 * (price_local - least(price_local, sale_price_local)) / price_local AS implied,
        round(discount_pct - implied, 6) AS gap
    FROM ${coerce_numeric}
    WHERE price_local > 0 AND discount_pct IS NOT NULL
)
SELECT
    country_code, record_source,
    count(*) AS row_count,
    count(*) FILTER (gap > 1) AS overstated_rows,
    count(*) FILTER (gap < -1) AS understated_rows,
    count(*) FILTER (sale_price_local > price_local) AS sale_above_list_rows
FROM gaps
GROUP BY ALL
