"""Ingestion of delivered CSV files: parsing, quarantine, schema reports and merging into the store."""
