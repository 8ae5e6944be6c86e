WITH counts AS (
    SELECT
        country_code,
        count(*) AS raw_rows,
        count(*) FILTER (verdict = 'malformed') AS malformed_rows,
        count(*) FILTER (verdict = 'sentinel') AS sentinel_rows,
        count(*) FILTER (verdict = 'capped') AS capped_rows,
        count(*) FILTER (verdict = 'clean') AS clean_rows,
        count(DISTINCT (typed_date, sku)) FILTER (verdict = 'clean') AS kept_rows
    FROM ${screened_feed}
    GROUP BY country_code
)
SELECT * EXCLUDE (clean_rows, kept_rows), clean_rows - kept_rows AS duplicate_rows, kept_rows
FROM counts
