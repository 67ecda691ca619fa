"""Run the streaming jobs over the tables in a data folder until all input is processed.

Each function returns the output its job wrote to a scratch folder. The event log is read in batches
of bounded size. Archive lines are read in a single batch because their files may not be in hour
order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.sources.storage import create_scratch_folder
from forgepulse.sources.tables import stream_table
from forgepulse.streaming import log_jobs
from forgepulse.streaming.fork_conversion import FORK_TO_PULL_REQUEST
from forgepulse.streaming.hourly_activity import (
    read_hourly_activity,
    start_hourly_activity,
)
from forgepulse.streaming.live_events import read_rejected_lines
from forgepulse.streaming.sessions import ACTOR_SESSIONS
from forgepulse.streaming.trending_topics import (
    read_trending_topics,
    start_trending_topics,
)

LOG_FILES_PER_BATCH = 2000


def stream_language_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full event log and return the yearly language ranking."""
    events = stream_table(spark, data_dir, "repo_events", LOG_FILES_PER_BATCH)
    folder = create_scratch_folder(spark, "ranking")
    log_jobs.start_language_popularity(events, folder).awaitTermination()
    return log_jobs.read_language_popularity(spark, folder)


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and return the deduplicated clean events."""
    events = stream_table(spark, data_dir, "repo_events", LOG_FILES_PER_BATCH)
    folder = create_scratch_folder(spark, "clean")
    log_jobs.start_clean_events(events, folder).awaitTermination()
    return log_jobs.read_clean_events(spark, folder).drop(
        "forks", "open_issues", "topics"
    )


def stream_repo_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and return the latest snapshot for each repository."""
    events = stream_table(spark, data_dir, "repo_events", LOG_FILES_PER_BATCH)
    folder = create_scratch_folder(spark, "repos")
    log_jobs.start_repo_snapshots(events, folder).awaitTermination()
    return log_jobs.read_repo_snapshots(spark, folder)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archives and return event and commit counts per hour and event type."""
    lines = stream_table(spark, data_dir, "archive_lines")
    folder = create_scratch_folder(spark, "hourly")
    start_hourly_activity(lines, folder).awaitTermination()
    return read_hourly_activity(spark, folder)


def stream_set_aside_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly activity job and count its rejected lines by archive file and reason."""
    lines = stream_table(spark, data_dir, "archive_lines")
    folder = create_scratch_folder(spark, "hourly")
    start_hourly_activity(lines, folder).awaitTermination()
    by_reason = read_rejected_lines(spark, folder).groupBy("file_name", "reason")
    return by_reason.agg(F.count("*").alias("line_count"))


def stream_trending_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archives and return the top topics for each six-hour sliding window."""
    lines = stream_table(spark, data_dir, "archive_lines")
    folder = create_scratch_folder(spark, "topics")
    start_trending_topics(lines, folder).awaitTermination()
    return read_trending_topics(spark, folder)


def stream_actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archives and return each user's activity sessions."""
    lines = stream_table(spark, data_dir, "archive_lines")
    folder = create_scratch_folder(spark, "sessions")
    ACTOR_SESSIONS.start(lines, folder).awaitTermination()
    return ACTOR_SESSIONS.read(spark, folder).drop("is_open")


def stream_fork_to_pull_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archives and return each fork with its next pull request within a day, if any."""
    lines = stream_table(spark, data_dir, "archive_lines")
    folder = create_scratch_folder(spark, "forks")
    FORK_TO_PULL_REQUEST.start(lines, folder).awaitTermination()
    return FORK_TO_PULL_REQUEST.read(spark, folder).drop("is_open")
