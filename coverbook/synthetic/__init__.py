"""Deterministic synthetic test data at any scale, with known defect rates."""
