"""Cleaning and audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.events import audits, cleaning
from forgepulse.sources.tables import read_table


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten every row of the event log."""
    return cleaning.flatten_events(read_table(spark, data_dir, "repo_events"))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean events with ``event_year``, used as input to the analyses."""
    return cleaning.clean_events(flatten_events(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event log rows that cleaning retains and drops."""
    return cleaning.cleaning_report(flatten_events(spark, data_dir))


def event_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty values in the event log per year and analysed field."""
    return audits.event_field_completeness(read_table(spark, data_dir, "repo_events"))


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing files, malformed lines and duplicate events per archive hour."""
    return audits.archive_coverage(read_table(spark, data_dir, "archive_lines"))
