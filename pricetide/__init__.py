"""Retail price monitoring on Spark: from raw market snapshots to a tested star schema."""

__version__ = "0.1.0"
