"""Estimates with error bounds: sketches of counts and distributions, and bootstrap confidence intervals."""
