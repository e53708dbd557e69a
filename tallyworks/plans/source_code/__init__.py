"""Auditing and converting C source trees with embedded SQL."""
