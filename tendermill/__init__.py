"""Spark jobs that turn scraped tender pages into cleaned tables, anomaly flags and procurement reports."""

__version__ = "0.1.0"
