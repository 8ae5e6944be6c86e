WITH priced AS (SELECT *, date_trunc('week', snapshot_date)::DATE AS week FROM ${priced_rows}),
calendar AS (
    SELECT
        country_code, sku, currency_code,
        unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start
    FROM priced
    GROUP BY country_code, sku, currency_code
)
SELECT
    calendar.*,
    priced.snapshot_date AS observed_date,
    price AS effective_price_local,
    week < week_start AS is_filled
FROM calendar
ASOF JOIN priced
    ON calendar.country_code = priced.country_code AND calendar.sku = priced.sku
    AND calendar.currency_code = priced.currency_code AND week_start + 6 >= priced.snapshot_date
WHERE week_start - week <= 28
