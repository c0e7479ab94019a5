"""Incremental versions of the report that stay current while invoice lines arrive."""
