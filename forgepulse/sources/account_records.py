"""Readers for saved account records: users, their repository listings and their recent events."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from forgepulse import schemas
from forgepulse.sources.storage import child_path, read_or_empty
from forgepulse.sources.tables import read_table


class AccountRecords(NamedTuple):
    """Account tables. ``username`` in ``repos`` and ``events`` references ``users.login``."""

    users: DataFrame
    repos: DataFrame
    events: DataFrame


def read_accounts(spark: SparkSession, folder: str) -> AccountRecords:
    """Read the JSON Lines folders ``users``, ``repos`` and ``events`` under ``folder``.

    A missing ``repos`` or ``events`` folder yields an empty DataFrame. ``users`` is required.
    """
    return AccountRecords(
        spark.read.schema(schemas.ACCOUNT_USER).json(child_path(folder, "users")),
        read_or_empty(
            spark, child_path(folder, "repos"), schemas.TABLES["account_repos"], "json"
        ),
        read_or_empty(
            spark,
            child_path(folder, "events"),
            schemas.TABLES["account_events"],
            "json",
        ),
    )


def read_account_tables(spark: SparkSession, data_dir: str) -> AccountRecords:
    """Like :func:`read_accounts`, but read the Parquet tables in ``data_dir``."""
    return AccountRecords(
        read_table(spark, data_dir, "account_users"),
        read_table(spark, data_dir, "account_repos", optional=True),
        read_table(spark, data_dir, "account_events", optional=True),
    )
