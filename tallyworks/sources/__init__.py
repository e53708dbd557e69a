"""Readers for tables, files and databases, and the persistent tables that load jobs write to."""
