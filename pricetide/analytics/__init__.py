"""Time-series and cross-market price analytics."""
