WITH box_values AS ${prices_with_quartiles}
SELECT grp[1] AS category, grp[2] AS gender, * EXCLUDE (grp) FROM ${box_summary}
