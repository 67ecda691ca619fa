"""Readers and writers for event logs, hourly archives, account records, results and tables."""
