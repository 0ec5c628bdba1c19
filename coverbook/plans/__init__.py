"""Multi-step jobs that populate and maintain a warehouse: load, rebuild, refresh, merge and incremental update."""
