"""Readers for the raw tables, files, landing zones and replayed streams."""
