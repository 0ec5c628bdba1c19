"""Staging layer: normalized raw rows flagged with data quality issues, current records, and policy history."""
