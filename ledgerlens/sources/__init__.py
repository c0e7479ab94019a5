"""Readers that load stored extracts into the report's typed columns."""
