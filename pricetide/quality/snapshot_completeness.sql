WITH weekly AS (
    SELECT
        country_code, date_trunc('week', snapshot_date)::DATE AS week_start,
        count(DISTINCT sku) AS skus
    FROM ${keyed_observations}
    GROUP BY ALL
),
expected AS (
    SELECT
        country_code,
        list_sort(list(skus))[(count(*) + 1) // 2] AS usual_sku_count,
        (SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY) FROM weekly)
            AS weeks
    FROM weekly
    GROUP BY country_code
)
SELECT
    country_code, week_start, coalesce(skus, 0) AS sku_count, usual_sku_count,
    CASE
        WHEN sku_count = 0 THEN 'missing'
        WHEN 2 * sku_count < usual_sku_count THEN 'thin'
        ELSE 'complete'
    END AS status
FROM (SELECT *, unnest(weeks)::DATE AS week_start FROM expected)
LEFT JOIN weekly USING (country_code, week_start)
