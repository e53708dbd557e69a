"""Shared test utilities: sample tables, reference job implementations and result comparison helpers."""
