SELECT leader_category FROM ${dashboard_summary} WHERE leader_category IS NOT NULL
