"""Forecasting, classification and recommendation models trained on the event log."""
