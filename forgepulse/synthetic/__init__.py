"""Reproducible synthetic event logs of any size."""
