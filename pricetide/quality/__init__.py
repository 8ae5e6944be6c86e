"""Declarative data quality tests for the warehouse and audits of feed staging."""
