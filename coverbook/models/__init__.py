"""Models for the book of business: lapse, claim frequency and severity, rating factors, forecasts and model points."""
