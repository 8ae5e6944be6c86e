SELECT fact_key, count(*) AS row_count FROM ${fct_daily_prices} GROUP BY ALL HAVING row_count > 1
