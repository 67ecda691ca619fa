"""Entry points that run the batch jobs on the tables in a data folder.

Each job writes its output to scratch space and returns a DataFrame based on that output.
"""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.events.cleaning import flatten_events
from forgepulse.plans.account_records_merge import (
    list_records,
    merge_lookups,
    initialize_record_tables,
)
from forgepulse.plans.dashboard_refresh import refresh_dashboard
from forgepulse.plans.event_lake import describe_lake, load_event_lake
from forgepulse.plans.event_log_merge import (
    event_table,
    merge_archives,
    initialize_event_table,
)
from forgepulse.plans.ranking_refresh import (
    read_ranking,
    refresh_ranking,
    store_ranking,
)
from forgepulse.plans.trend_report import publish_report
from forgepulse.sources.account_records import read_account_tables
from forgepulse.sources.storage import child_path, create_scratch_folder
from forgepulse.sources.tables import read_table


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trend report, refresh the dashboard views from it, and summarize the views."""
    folder = create_scratch_folder(spark, "dashboard")
    publish_report(
        read_table(spark, data_dir, "repo_events"), child_path(folder, "results")
    )
    return refresh_dashboard(
        spark, child_path(folder, "results"), child_path(folder, "views")
    )


def event_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log into the lake and quarantine tables, and count rows by outcome and year."""
    folder = create_scratch_folder(spark, "lake")
    load_event_lake(read_table(spark, data_dir, "repo_events"), folder)
    return describe_lake(spark, folder)


def account_records_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the account tables, merge in the lookup responses, and list the records."""
    folder = create_scratch_folder(spark, "accounts")
    initialize_record_tables(read_account_tables(spark, data_dir), folder)
    merge_lookups(read_table(spark, data_dir, "lookup_replies"), folder)
    return list_records(spark, folder)
