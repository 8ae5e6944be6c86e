SELECT price_stddev_usd FROM ${dashboard_summary}
