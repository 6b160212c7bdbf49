"""Ingestion, repair and daily reporting for the gold and coin price history."""
