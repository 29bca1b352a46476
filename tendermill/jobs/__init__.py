"""Restartable pipeline stages that write multiple outputs: ingestion, cleaning and publishing."""
