"""Warehouse models: staging, exchange rates and the star schema."""
