"""Warehouse maintenance: audits, reconciliation, transfers and migration."""
