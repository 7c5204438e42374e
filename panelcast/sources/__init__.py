"""Readers and writers for input tables, CSV files, shared storage and upsert tables."""
