"""A life insurance data warehouse on Spark: ingestion, data quality, loss-ratio marts and actuarial studies."""

__version__ = "0.1.0"
