"""Stocks: price and company report ingestion, and daily return statistics."""
