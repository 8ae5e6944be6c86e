SELECT number_count AS value_count, p95, p98
FROM ${exploration_profile}
WHERE column_name = 'price_local' AND number_count > 0
