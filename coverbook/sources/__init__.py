"""Warehouse sources and sinks: ingestion of delivered files, and exports to files and database tables."""
