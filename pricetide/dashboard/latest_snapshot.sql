SELECT * FROM ${price_report} QUALIFY date_day = max(date_day) OVER ()
