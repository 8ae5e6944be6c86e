WITH marked AS (
    SELECT
        *,
        effective_price_local < price_local AS on_sale,
        lag(on_sale) OVER listing AND snapshot_date - lag(snapshot_date) OVER listing <= 14
            AS continues,
        NOT lead(on_sale) OVER listing AND lead(snapshot_date) OVER listing - snapshot_date <= 14
            AS goes_back
    FROM ${keyed_observations}
    WHERE price_local > 0 AND effective_price_local > 0
    WINDOW listing AS (PARTITION BY country_code, sku ORDER BY snapshot_date)
),
numbered AS (
    SELECT
        *,
        count_if(continues IS NOT TRUE) OVER (PARTITION BY country_code, sku ORDER BY snapshot_date)
            AS episode
    FROM marked
    WHERE on_sale
)
SELECT
    country_code, sku,
    min(snapshot_date) AS start_date,
    max(snapshot_date) AS end_date,
    count(*) AS snapshot_count,
    max((price_local - effective_price_local) / price_local) AS max_depth,
    arg_max(goes_back IS TRUE, snapshot_date) AS back_to_list
FROM numbered
GROUP BY country_code, sku, episode
