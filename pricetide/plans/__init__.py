"""Multi-step jobs that load, refresh, update and export a warehouse."""
