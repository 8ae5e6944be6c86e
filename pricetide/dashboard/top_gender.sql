SELECT top_gender, top_gender_rows FROM ${dashboard_summary} WHERE top_gender IS NOT NULL
