SELECT avg_discount_usd FROM ${dashboard_summary}
