WITH files AS (WITH raw_prices AS ${read_raw_csv} SELECT * FROM ${keyed_observations}),
classed AS (
    SELECT
        snapshot_date, country_code,
        CASE
            WHEN feed.sku IS NULL THEN 'file'
            WHEN files.sku IS NULL THEN 'feed'
            WHEN files.price_local IS DISTINCT FROM feed.price_local THEN 'differing'
            WHEN files.sale_price_local IS DISTINCT FROM feed.sale_price_local THEN 'differing'
            ELSE 'equal'
        END AS class
    FROM files
    FULL JOIN ${keyed_observations} AS feed USING (snapshot_date, country_code, sku)
)
SELECT
    snapshot_date, country_code,
    count(*) FILTER (class = 'equal') AS equal_skus,
    count(*) FILTER (class = 'differing') AS differing_skus,
    count(*) FILTER (class = 'file') AS file_only_skus,
    count(*) FILTER (class = 'feed') AS feed_only_skus
FROM classed
SEMI JOIN files USING (snapshot_date, country_code)
GROUP BY ALL
