"""Flattening, cleaning and data quality audits for raw events."""
