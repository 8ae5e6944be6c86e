SELECT total_records, avg_price_usd, category_count FROM ${dashboard_summary}
