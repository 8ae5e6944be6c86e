SELECT latest_date, latest_avg_price_usd FROM ${dashboard_summary}
