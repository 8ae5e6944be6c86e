WITH priced AS (
    SELECT *, dense_rank() OVER (PARTITION BY country_code ORDER BY snapshot_date) AS date_no
    FROM ${priced_rows}
),
links AS (
    SELECT
        country_code, later.snapshot_date,
        count(earlier.price) AS matched_count,
        coalesce(geomean(later.price / earlier.price), 1) AS link_ratio
    FROM priced AS later
    LEFT JOIN (SELECT * REPLACE (date_no + 1 AS date_no) FROM priced) AS earlier
        USING (country_code, sku, currency_code, date_no)
    GROUP BY ALL
)
SELECT
    *,
    100 * product(link_ratio) OVER (PARTITION BY country_code ORDER BY snapshot_date) AS price_index
FROM links
