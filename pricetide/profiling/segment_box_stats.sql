WITH box_values AS (
    SELECT
        gender_segment AS grp,
        price_local AS value,
        quantile_cont(price_local, 0.25) OVER label AS q1,
        quantile_cont(price_local, 0.5) OVER label AS q2,
        quantile_cont(price_local, 0.75) OVER label AS q3
    FROM ${coerce_numeric}
    WHERE gender_segment IS NOT NULL AND price_local IS NOT NULL
    WINDOW label AS (PARTITION BY gender_segment)
)
SELECT * RENAME (grp AS gender_segment) FROM ${box_summary}
