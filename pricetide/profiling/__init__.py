"""Profile raw data before modelling. Every profile covers all rows, without sampling."""
