"""Trend analytics for the activity logs of a code-hosting site, built on PySpark."""

__version__ = "0.1.0"
