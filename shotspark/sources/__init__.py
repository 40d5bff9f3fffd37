"""Readers and writers for input tables, raw CSV folders, persisted outputs and profile pages."""
