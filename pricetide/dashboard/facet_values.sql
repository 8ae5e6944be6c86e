SELECT DISTINCT unnest(['category', 'gender']) AS facet, unnest([category, gender]) AS facet_value
FROM ${price_report}
