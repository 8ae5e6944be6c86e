-- Staging and the marts, with their sizes and dollar totals.
SELECT
    'stage_prices' AS relation_name, 'view' AS relation_kind, 16 AS column_count,
    count(*) AS row_count, sum(effective_price_usd) AS usd_total
FROM ${stage_prices}
UNION ALL SELECT 'dim_product', 'table', 6, count(*), NULL FROM ${dim_product}
UNION ALL SELECT 'dim_geography', 'table', 3, count(*), NULL FROM ${dim_geography}
UNION ALL
SELECT 'fct_daily_prices', 'table', 13, count(*), sum(effective_price_usd) FROM ${fct_daily_prices}
