"""Readers and writers for input tables, CSV files, the warehouse, databases and scratch storage."""
