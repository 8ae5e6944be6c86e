SELECT * EXCLUDE (list_name) FROM ${subcategory_extremes} WHERE list_name = 'bottom'
