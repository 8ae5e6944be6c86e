-- Everything on the dashboard page but its sample, for the selection of facet_filter.
WITH selected AS ${facet_filter},
raw_prices AS (
    SELECT * FROM main.raw_prices AS feed SEMI JOIN selected ON feed.sku IS NOT DISTINCT FROM selected.sku
),
figures AS (
    SELECT COLUMNS(* EXCLUDE (leader_category, top_gender, latest_date))::DOUBLE
    FROM ${dashboard_summary}
)
SELECT 'dashboard_summary' AS panel, label, NULL::VARCHAR AS gender, value
FROM figures UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
UNION ALL SELECT 'price_trend', date_day::VARCHAR, NULL, avg_price_usd FROM ${price_trend}
UNION ALL SELECT 'market_ranking', country_code, NULL, avg_price_usd FROM ${market_ranking}
UNION ALL SELECT 'top_products', product_name, NULL, max_price_usd FROM ${top_products}
UNION ALL SELECT 'gender_share', gender, NULL, row_share FROM ${gender_share}
UNION ALL SELECT 'price_box_stats', category, gender, q2 FROM ${price_box_stats}
UNION ALL
SELECT 'category_gender_prices', category, gender, avg_price_usd FROM ${category_gender_prices}
