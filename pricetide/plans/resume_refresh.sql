WITH fx_rates AS ${refresh_exchange_rates},
tasks (task_name, finished_in_attempt, row_count, usd_total) AS (
    SELECT 'rates', 1, count(*), NULL::DOUBLE FROM fx_rates
    UNION ALL SELECT 'ingest', 1, count(*), NULL FROM raw_prices
    UNION ALL SELECT 'dim_product', 1, count(*), NULL FROM ${dim_product}
    UNION ALL SELECT 'dim_geography', 1, count(*), NULL FROM ${dim_geography}
    UNION ALL
    SELECT 'fct_daily_prices', 2, count(*), sum(effective_price_usd) FROM ${fct_daily_prices}
    UNION ALL SELECT 'quality_report', 2, count(*), NULL FROM ${quality_report}
)
SELECT * FROM tasks
