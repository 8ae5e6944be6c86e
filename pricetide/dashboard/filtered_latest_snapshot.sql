SELECT * FROM ${facet_filter} QUALIFY date_day = max(date_day) OVER ()
