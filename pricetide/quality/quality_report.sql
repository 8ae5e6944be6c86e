WITH staged AS ${stage_prices},
products AS ${dim_product},
places AS ${dim_geography},
facts AS ${fct_daily_prices},
cells AS (
    SELECT 'stage_prices' AS relation_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staged)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_product', 'product_key', product_key FROM products
    UNION ALL SELECT 'dim_geography', 'geography_key', geography_key FROM places
    UNION ALL SELECT 'fct_daily_prices', 'fact_key', fact_key FROM facts
    UNION ALL SELECT 'fct_daily_prices', 'product_key', product_key FROM facts
    UNION ALL SELECT 'fct_daily_prices', 'geography_key', geography_key FROM facts
),
declared (relation_name, column_name, check_name) AS (
    VALUES
        ('stage_prices', 'observation_id', 'unique'),
        ('stage_prices', 'observation_id', 'not_null'),
        ('stage_prices', 'snapshot_date', 'not_null'),
        ('stage_prices', 'country_code', 'not_null'),
        ('stage_prices', 'sku', 'not_null'),
        ('stage_prices', 'price_local', 'not_null'),
        ('stage_prices', 'effective_price_local', 'not_null'),
        ('stage_prices', 'currency', 'not_null'),
        ('stage_prices', 'gender', 'accepted_values'),
        ('stage_prices', 'effective_price_local', 'non_negative'),
        ('dim_product', 'product_key', 'unique'),
        ('dim_product', 'product_key', 'not_null'),
        ('dim_geography', 'geography_key', 'unique'),
        ('dim_geography', 'geography_key', 'not_null'),
        ('fct_daily_prices', 'fact_key', 'unique'),
        ('fct_daily_prices', 'fact_key', 'not_null'),
        ('fct_daily_prices', 'product_key', 'not_null'),
        ('fct_daily_prices', 'geography_key', 'not_null'),
        ('fct_daily_prices', 'product_key', 'relationships'),
        ('fct_daily_prices', 'geography_key', 'relationships')
),
counted AS (
    SELECT
        *,
        count(*) AS n,
        bool_or(relation_name LIKE 'dim%') OVER (PARTITION BY column_name, cell) AS has_parent
    FROM cells
    GROUP BY relation_name, column_name, cell
)
SELECT
    relation_name, column_name, check_name,
    sum(CASE
        WHEN check_name = 'unique' AND cell IS NOT NULL AND n > 1 THEN 1
        WHEN check_name = 'not_null' AND cell IS NULL AND n > 0 THEN n
        WHEN check_name = 'accepted_values'
            AND cell NOT IN ('MEN', 'WOMEN', 'UNISEX', 'KIDS', 'OTHER') THEN 1
        WHEN check_name = 'non_negative' AND cell LIKE '-%' THEN n
        WHEN check_name = 'relationships' AND NOT has_parent THEN n
        ELSE 0
    END)::BIGINT AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM declared
LEFT JOIN counted USING (relation_name, column_name)
GROUP BY relation_name, column_name, check_name
