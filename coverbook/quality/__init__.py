"""Data quality reports: flagged rows, duplicates, orphan records, plausibility checks and reconciliation of totals."""
