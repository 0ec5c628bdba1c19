"""Job output storage: the warehouse for results and the shared scratch directory for intermediate data."""
