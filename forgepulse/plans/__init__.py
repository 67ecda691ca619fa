"""Idempotent batch jobs that read, transform and publish data."""
