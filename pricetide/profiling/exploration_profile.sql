WITH texts AS (
    UNPIVOT (SELECT count(COLUMNS('price_local|discount_pct|size_count')) FROM raw_prices)
    ON COLUMNS(*) INTO NAME column_name VALUE text_count
),
numbers AS (
    UNPIVOT (SELECT COLUMNS('price_local|discount_pct|size_count') FROM ${coerce_numeric})
    ON COLUMNS(*) INTO NAME column_name VALUE number
)
SELECT
    column_name,
    count(number) AS number_count,
    (SELECT count(*) FROM raw_prices) - text_count AS null_count,
    text_count - count(number) AS unparsable_count,
    min(number) AS min_value,
    max(number) AS max_value,
    quantile_cont(number, 0.95) AS p95,
    quantile_cont(number, 0.98) AS p98
FROM texts
LEFT JOIN numbers USING (column_name)
GROUP BY column_name, text_count
