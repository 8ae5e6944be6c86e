WITH snapshots AS (
    SELECT country_code, snapshot_date, list(sku) AS skus, count(*) FILTER (is_new) AS new_skus
    FROM (
        SELECT *, snapshot_date = min(snapshot_date) OVER (PARTITION BY country_code, sku) AS is_new
        FROM ${keyed_observations}
    )
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(skus, 1, []) OVER (PARTITION BY country_code ORDER BY snapshot_date) AS earlier
    FROM snapshots
)
SELECT
    country_code, snapshot_date, len(skus) AS listed_skus, new_skus,
    len(skus) - len(list_intersect(skus, earlier)) - new_skus AS returned_skus,
    len(earlier) - len(list_intersect(skus, earlier)) AS dropped_skus
FROM compared
