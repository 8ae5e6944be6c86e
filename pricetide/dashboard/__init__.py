"""Metrics and chart tables for the price dashboard. Only final results leave the cluster."""
