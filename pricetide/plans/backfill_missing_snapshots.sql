WITH slices AS (
    SELECT
        snapshot_date AS date_day, country_code, origin,
        count(*) AS row_count,
        avg(effective_price_usd) AS avg_price_usd
    FROM (
        SELECT *, 'stored' AS origin FROM ${stage_prices}
        UNION ALL
        (WITH raw_prices AS (SELECT * FROM price_updates) SELECT *, 'added' FROM ${stage_prices})
    )
    WHERE snapshot_date IS NOT NULL AND country_code IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT ON (date_day, country_code) * FROM slices ORDER BY origin = 'added'
