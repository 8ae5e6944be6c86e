WITH selected AS (
    SELECT *, max(date_day) OVER (PARTITION BY categories, genders) AS latest
    FROM (SELECT DISTINCT categories, genders FROM filter_requests)
    LEFT JOIN (
        SELECT date_day, country_code, category, gender, effective_price_usd AS price
        FROM ${price_report}
    ) ON (categories IS NULL OR list_position(categories, category) > 0)
        AND (genders IS NULL OR list_position(genders, gender) > 0)
),
answers AS (
    SELECT
        [categories, genders] AS selection,
        count(gender) AS total_records,
        avg(price) AS avg_price_usd,
        count(DISTINCT category) AS category_count,
        count(DISTINCT country_code) AS country_count,
        max(date_day) AS latest_date,
        avg(price) FILTER (date_day = latest) AS latest_avg_price_usd
    FROM selected
    GROUP BY categories, genders
)
SELECT request_id, answers.* EXCLUDE (selection)
FROM filter_requests
JOIN answers ON selection IS NOT DISTINCT FROM [categories, genders]
