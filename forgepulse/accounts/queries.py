"""Run the account analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.accounts import lookups, profiles, reconciliation
from forgepulse.events.queries import clean_events
from forgepulse.sources.account_records import read_account_tables
from forgepulse.sources.tables import read_table


def account_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ten most common languages."""
    return profiles.account_languages(read_table(spark, data_dir, "account_repos"))


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ten most common recent event types."""
    return profiles.account_activity(read_table(spark, data_dir, "account_events"))


def account_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ten most starred repositories."""
    return profiles.account_top_repos(read_table(spark, data_dir, "account_repos"))


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's stars, forks, favorite language and primary activity."""
    repos = read_table(spark, data_dir, "account_repos")
    return profiles.account_summary(
        repos, read_table(spark, data_dir, "account_events")
    )


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested profile per account."""
    return profiles.account_profiles(*read_account_tables(spark, data_dir))


def account_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile summary or error status for each lookup."""
    return lookups.account_lookup_outcomes(
        read_table(spark, data_dir, "lookup_replies")
    )


def profile_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's repositories with its activity in the event log."""
    users, repos, _ = read_account_tables(spark, data_dir)
    return reconciliation.profile_reconciliation(
        users, repos, clean_events(spark, data_dir)
    )
