"""Readers and writers for stored tables, captured pages, export files and batch-partitioned outputs."""
