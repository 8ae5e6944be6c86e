WITH points AS (
    SELECT
        country_code, category, date_day,
        date_day - max(date_day) OVER (PARTITION BY country_code, category) AS days,
        ln(avg(effective_price_usd)) AS level
    FROM ${price_report}
    WHERE date_day IS NOT NULL AND country_code IS NOT NULL AND category IS NOT NULL
        AND effective_price_usd > 0
    GROUP BY country_code, category, date_day
),
trends AS (
    SELECT
        country_code, category,
        count(*) AS point_count,
        max(date_day) AS last_date,
        regr_slope(level, days) AS slope,
        regr_intercept(level, days) AS intercept,
        unnest([7, 14, 21, 28]) AS ahead
    FROM points
    GROUP BY country_code, category
    HAVING point_count >= 8
)
SELECT
    country_code, category, last_date + ahead AS forecast_date, point_count,
    exp(intercept + slope * ahead) AS forecast_price_usd
FROM trends
