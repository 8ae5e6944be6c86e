WITH contenders AS (
    SELECT * EXCLUDE (observation_id) FROM ${dedup_observations}
    UNION ALL BY NAME
    SELECT * FROM ${clean_updates}
)
SELECT
    * EXCLUDE (delivered_at),
    CASE
        WHEN update_id IS NULL THEN 'kept'
        WHEN bool_or(update_id IS NULL) OVER same_key THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM contenders
WINDOW same_key AS (PARTITION BY snapshot_date, country_code, sku)
QUALIFY 1 = row_number() OVER (
    same_key ORDER BY record_source DESC NULLS FIRST, delivered_at DESC NULLS LAST, update_id DESC
)
