WITH box_values AS (
    SELECT
        *,
        price_local AS value,
        quantile_cont(price_local, 0.25) OVER label AS q1,
        quantile_cont(price_local, 0.75) OVER label AS q3
    FROM ${coerce_numeric}
    WHERE gender_segment IS NOT NULL AND price_local IS NOT NULL
    WINDOW label AS (PARTITION BY gender_segment)
)
SELECT snapshot_date, country_code, sku, gender_segment, currency, price_local, side
FROM ${boxed_values}
WHERE side IS NOT NULL
