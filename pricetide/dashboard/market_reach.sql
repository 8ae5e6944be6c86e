SELECT country_count FROM ${dashboard_summary}
